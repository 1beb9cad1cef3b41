"""Fitted models: ratings, uncertainty, nearest neighbours, styles and predictions."""

import sys

from pyspark import cloudpickle

from moundwork.models.arsenals import discover_pitcher_arsenals
from moundwork.models.count_values import count_on_base_values
from moundwork.models.neighbours import similar_pitchers
from moundwork.models.next_opener import predict_opening_pitch
from moundwork.models.pitch_naming import impute_unnamed_pitches
from moundwork.models.ratings import adjusted_first_strike_ratings
from moundwork.models.styles import cluster_opening_styles
from moundwork.models.swings import first_pitch_swing_model
from moundwork.models.uncertainty import (
    bootstrap_share_intervals,
    shrunken_bucket_shares,
)

__all__ = [
    "adjusted_first_strike_ratings",
    "bootstrap_share_intervals",
    "cluster_opening_styles",
    "count_on_base_values",
    "discover_pitcher_arsenals",
    "first_pitch_swing_model",
    "impute_unnamed_pitches",
    "predict_opening_pitch",
    "shrunken_bucket_shares",
    "similar_pitchers",
]

# Pickle the numeric helpers used in tasks by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

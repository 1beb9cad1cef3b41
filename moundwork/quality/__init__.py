"""Data quality checks for the feed, the roster and the published files."""

from moundwork.quality.feed import (
    count_sequence_errors,
    pitch_key_conflicts,
    tracking_outages,
)
from moundwork.quality.names import (
    resolve_pitch_name,
    roster_name_collisions,
    suggest_pitch_codes,
)
from moundwork.quality.outputs import archived_file_audit, published_pair_audit
from moundwork.quality.refetch import output_freshness, refetch_changes
from moundwork.quality.season_job import (
    filter_funnel,
    first_inning_relievers,
    missing_bucket_reasons,
    roster_coverage,
)

__all__ = [
    "archived_file_audit",
    "count_sequence_errors",
    "filter_funnel",
    "first_inning_relievers",
    "missing_bucket_reasons",
    "output_freshness",
    "pitch_key_conflicts",
    "published_pair_audit",
    "refetch_changes",
    "resolve_pitch_name",
    "roster_coverage",
    "roster_name_collisions",
    "suggest_pitch_codes",
    "tracking_outages",
]

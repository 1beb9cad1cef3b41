"""On-base probability for each pitcher and ball-strike count.

A plate appearance is modelled as an absorbing Markov chain over counts that ends on base or out.
Spark aggregates each pitcher's transitions into a 12 by 14 matrix, regardless of their number of
pitches. The resulting small linear systems are solved in batches.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    floor,
    lead,
    pandas_udf,
    posexplode,
    struct,
    when,
)

from moundwork.functions.outcomes import is_valid_count, reached_base
from moundwork.plans.feed import Feed
from moundwork.schema import APPEARANCE_KEY
from moundwork.season import ALL_REGULAR_SEASONS

# States 0 to 11 encode the count as 3 * balls + strikes. Two absorbing states end the appearance.
_NUM_COUNTS = 12
_ON_BASE, _RETIRED = 12, 13
_NUM_STATES = 14


def count_on_base_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pitcher's probability of allowing the batter to reach base from every count.

    The difference between 1-0 and 0-1 is the value of a first-pitch strike.
    """
    columns = [
        "pitch_number",
        "game_date",
        "game_type",
        "balls",
        "strikes",
        "pa_result",
    ]
    pitches_df = Feed(spark, data_dir).current(*APPEARANCE_KEY, *columns)
    return compute_on_base_probabilities(
        count_transitions(pitches_df.where(ALL_REGULAR_SEASONS.covers()))
    )


def count_transitions(pitches_df: DataFrame) -> DataFrame:
    """Count each pitcher's state transitions from ``origin`` to ``target``.

    A pitch is skipped unless it ends its plate appearance or is followed by the next pitch number.
    """
    window = Window.partitionBy(*APPEARANCE_KEY).orderBy("pitch_number")
    pitch_gap = lead("pitch_number").over(window).cast("bigint") - col("pitch_number")
    target = (
        when(reached_base(), _ON_BASE)
        .when(col("pa_result").isNotNull(), _RETIRED)
        .when(pitch_gap == 1, lead("origin").over(window))
    )
    return (
        pitches_df.where(is_valid_count())
        .withColumn("origin", col("balls") * 3 + col("strikes"))
        .withColumn("target", target)
        .where(col("target").isNotNull())
        .groupBy("pitcher", "origin", "target")
        .count()
    )


def compute_on_base_probabilities(transitions_df: DataFrame) -> DataFrame:
    """Compute the probability of eventually reaching base per pitcher and observed count."""
    solve_udf = pandas_udf(
        _solve_probabilities, "moves array<bigint>, on_base_chance array<double>"
    )
    cell_index = (col("origin") * _NUM_STATES + col("target")).alias("cell")
    per_count = arrays_zip("solved.moves", "solved.on_base_chance")
    return (
        transitions_df.groupBy("pitcher")
        .agg(collect_list(struct(cell_index, "count")).alias("table"))
        .withColumn("solved", solve_udf("table.cell", "table.count"))
        .select("pitcher", posexplode(per_count).alias("origin", "values"))
        .select(
            "pitcher",
            floor(col("origin") / 3).cast("int").alias("balls"),
            (col("origin") % 3).alias("strikes"),
            "values.*",
        )
        .where(col("moves") > 0)
    )


def _solve_probabilities(cells: pd.Series, counts: pd.Series) -> pd.DataFrame:
    matrices = np.zeros((len(cells), _NUM_COUNTS * _NUM_STATES), dtype=np.int64)
    row_indices = np.repeat(np.arange(len(cells)), cells.map(len))
    matrices[row_indices, np.concatenate(cells.tolist())] = np.concatenate(
        counts.tolist()
    )
    matrices = matrices.reshape(-1, _NUM_COUNTS, _NUM_STATES)

    totals = matrices.sum(axis=2)
    transition_probs = matrices / np.maximum(totals, 1)[..., None]
    transient = transition_probs[..., :_NUM_COUNTS]
    to_base = transition_probs[..., [_ON_BASE]]

    # States that cannot reach base may cycle forever, which would make the system singular.
    can_reach_base = to_base > 0
    for _ in range(_NUM_COUNTS):
        can_reach_base |= transient @ can_reach_base > 0
    on_base_probs = np.linalg.solve(
        np.eye(_NUM_COUNTS) - transient * can_reach_base, to_base
    )
    on_base_probs = np.where(can_reach_base, np.minimum(on_base_probs, 1.0), 0.0)[
        ..., 0
    ]
    return pd.DataFrame({"moves": list(totals), "on_base_chance": list(on_base_probs)})

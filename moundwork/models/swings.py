"""Model the probability that a batter swings at an opening pitch.

The model is additive in log-odds and is fitted stagewise on four features: whether the pitch is
in the zone, its distance from the zone's edge, its name, and the batter. Each stage is a table of
offsets fitted to the residuals of the earlier stages, so an unseen batter gets a zero offset.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    when,
)

from moundwork.functions.nulls import all_not_null
from moundwork.functions.outcomes import is_swing
from moundwork.models.holdout import HOLDOUT_START, write_report
from moundwork.operators.joins import lookup_join
from moundwork.plans.feed import Feed
from moundwork.storage.results import write_result
from moundwork.storage.workspace import materialize, new_scratch_path

# Strike zone bounds in feet: horizontal from the middle of the plate, vertical from the ground.
ZONE_HALF_WIDTH = 0.83
ZONE_BOTTOM, ZONE_TOP = 1.5, 3.5

# Distance from the zone's edge is capped and binned, so all pitches far outside share one band.
BAND_WIDTH_FEET = 0.15
MAX_DISTANCE_FEET = 1.2

# Features in fitting order, each with the prior strength (in pitches) that shrinks its offsets
# towards zero.
STAGES = {"in_zone": 2, "band": 30, "pitch_name": 500, "batter": 30}


@dataclass(frozen=True)
class SwingModel:
    """Swing probability model with one table of log-odds offsets per stage."""

    offsets: dict[str, DataFrame]

    @classmethod
    def train(cls, swing_counts: DataFrame, model_dir: str) -> "SwingModel":
        """Fit each stage to ``aggregate_swing_counts`` output and save it in ``model_dir``."""
        offsets: dict[str, DataFrame] = {}
        for feature, prior_strength in STAGES.items():
            num_pitches = F.sum("seen")
            num_swings = F.sum("swings")
            expected_rate = F.sum(col("seen") * col("swing_probability")) / num_pitches
            smoothed_rate = (num_swings + prior_strength * expected_rate) / (
                num_pitches + prior_strength
            )
            stage_offsets = (
                _apply_offsets(
                    swing_counts.filter(col(feature).isNotNull()), offsets, list(STAGES)
                )
                .groupBy(feature)
                .agg(
                    (_log_odds(smoothed_rate) - _log_odds(expected_rate)).alias(
                        "offset"
                    )
                )
            )
            offsets[feature] = write_result(stage_offsets, f"{model_dir}/{feature}")
        return cls(offsets)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SwingModel":
        return cls(
            {
                feature: spark.read.parquet(f"{model_dir}/{feature}")
                for feature in STAGES
            }
        )

    def predict(self, openers: DataFrame) -> DataFrame:
        """Add ``in_zone``, ``band`` and ``swing_probability``."""
        scored = _apply_offsets(_with_location(openers), self.offsets, ["game_pk"])
        return scored.withColumn("swing_probability", F.round("swing_probability", 9))


def first_pitch_swing_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = HOLDOUT_START,
) -> DataFrame:
    """Train the swing model on games before ``as_of`` and score games on or after that date.

    Saves the model in ``<out_dir>/model``. The report in ``<out_dir>/report`` compares its mean
    squared error with a baseline that uses only the in-zone and out-of-zone swing rates.
    """
    output_dir = out_dir or new_scratch_path(spark, "swing-model")
    required_columns = ["pitch_result", "plate_x", "plate_z"]
    valid_openers = (
        Feed(spark, data_dir)
        .openers("batter", *required_columns)
        .filter(all_not_null(required_columns))
    )
    openers = materialize(
        valid_openers.withColumn("swung", is_swing()).drop("pitch_result")
    )
    swing_counts = materialize(
        aggregate_swing_counts(openers.filter(col("game_date") < as_of))
    )

    model = SwingModel.train(swing_counts, f"{output_dir}/model")
    scored = model.predict(openers.filter(col("game_date") >= as_of))
    if swing_counts.isEmpty():
        scored = scored.withColumn("swing_probability", lit(None).cast("double"))
    columns = [
        "pitcher",
        "game_pk",
        "at_bat_number",
        "batter",
        "swung",
        "swing_probability",
    ]
    predictions = write_result(
        scored.select(*columns, "in_zone"), f"{output_dir}/predictions"
    )

    zone_rates = swing_counts.groupBy("in_zone").agg(
        (F.sum("swings") / F.sum("seen")).alias("rate")
    )
    write_report(
        lookup_join(predictions, zone_rates, ["in_zone"], "left", spread=["game_pk"]),
        output_dir,
        squared_error=_squared_error("swing_probability"),
        baseline_squared_error=_squared_error("rate"),
    )
    return predictions.select(*columns)


def aggregate_swing_counts(openers: DataFrame) -> DataFrame:
    """Count pitches (``seen``) and ``swings`` for each combination of the model's features."""
    return (
        _with_location(openers)
        .groupBy(*STAGES)
        .agg(count("*").alias("seen"), count_if("swung").alias("swings"))
    )


def _with_location(openers: DataFrame) -> DataFrame:
    height = col("plate_z")
    edge_distance = greatest(
        F.abs("plate_x") - ZONE_HALF_WIDTH, ZONE_BOTTOM - height, height - ZONE_TOP
    )
    band = ceil(
        when(edge_distance > MAX_DISTANCE_FEET, MAX_DISTANCE_FEET).otherwise(
            edge_distance
        )
        / BAND_WIDTH_FEET
    )
    return openers.withColumns({"in_zone": edge_distance <= 0, "band": band})


def _apply_offsets(
    df: DataFrame, offsets: dict[str, DataFrame], salt_columns: list[str]
) -> DataFrame:
    df = df.withColumn("log_odds", lit(0.0))
    for feature, stage_offsets in offsets.items():
        df = (
            lookup_join(df, stage_offsets, [feature], "left", spread=salt_columns)
            .withColumn("log_odds", col("log_odds") + coalesce("offset", lit(0.0)))
            .drop("offset")
        )
    probability = 1 / (1 + exp(-col("log_odds")))
    return df.withColumn("swing_probability", probability).drop("log_odds")


def _log_odds(rate: Column) -> Column:
    """Return the log-odds of ``rate``, with an epsilon to keep them finite at 0 and 1."""
    return log((rate + 1e-9) / (1 - rate + 1e-9))


def _squared_error(probability_column: str) -> Column:
    return avg((col(probability_column) - col("swung").cast("int")) ** 2)

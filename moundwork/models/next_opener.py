"""Predict the first pitch of a plate appearance.

A pitch name's odds are the pitcher's recency-weighted usage, smoothed with a league prior, times
the league-wide lift for that pitch in the situation. Both factors are count tables, so the model
scales with the league and is never collected to a single node.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from moundwork.functions.shares import most_frequent_sort_key, total_within
from moundwork.models.holdout import HOLDOUT_START, accuracy, write_report
from moundwork.operators.joins import lookup_join
from moundwork.plans.feed import Feed
from moundwork.storage.results import write_result
from moundwork.storage.workspace import materialize, new_scratch_path, release

HALF_LIFE_DAYS = 120

# Pseudo-counts that shrink a pitcher's mix towards the league's, and a situation's lift towards 1.
LEAGUE_WEIGHT = 2.0
NEUTRAL_WEIGHT = 20.0

# A situation encodes the inning (later innings are pooled) and whether the pitcher's throwing hand
# matches the batter's side.
_LAST_INNING = 5
_NUM_SITUATIONS = (_LAST_INNING + 1) * 3
_PITCHER_SITUATION_KEYS = ["pitcher", "situation"]


@dataclass(frozen=True)
class OpenerModel:
    """Trained model holding the most likely pitch per (pitcher, situation) and per situation.

    Pitches a pitcher has never thrown have only their league odds, so only the league's most likely
    pitch needs to be considered for them. No row stores a list of pitch names.
    """

    pitchers: DataFrame
    situations: DataFrame

    @classmethod
    def train(cls, openers: DataFrame, as_of: date, model_dir: str) -> "OpenerModel":
        """Train on the openers before ``as_of`` and save the model to ``model_dir``."""
        usage = materialize(_weighted_usage(openers, as_of))
        priors = materialize(_build_league_priors(usage))
        model = cls(
            write_result(_build_pitcher_table(usage, priors), f"{model_dir}/pitchers"),
            write_result(_build_situation_table(priors), f"{model_dir}/situations"),
        )
        release(usage, priors)
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "OpenerModel":
        return cls(
            *(
                spark.read.parquet(f"{model_dir}/{table}")
                for table in ("pitchers", "situations")
            )
        )

    def predict(self, appearances: DataFrame) -> DataFrame:
        """Add ``predicted_name``, ``probability`` and the most frequent pitch as ``baseline_name``.

        Unseen pitchers fall back to the league prior.
        """
        df = appearances.withColumn("situation", _situation())
        df = lookup_join(
            df, self.pitchers, _PITCHER_SITUATION_KEYS, "left", spread=["game_pk"]
        )
        df = lookup_join(df, self.situations, ["situation"], "left", spread=["game_pk"])
        best = greatest("own_best", "league_best")
        total_odds = coalesce("own_odds", lit(0.0)) + col("league_odds")
        return df.select(
            *appearances.columns,
            best["pitch_name"].alias("predicted_name"),
            F.round(best["odds"] / total_odds, 9).alias("probability"),
            coalesce("favourite", "league_favourite").alias("baseline_name"),
        )


def predict_opening_pitch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = HOLDOUT_START,
) -> DataFrame:
    """Train the opening-pitch model and return predictions for games on or after ``as_of``.

    Saves the model to ``<out_dir>/model``. Writes its accuracy to ``<out_dir>/report``, along with
    that of a baseline that always predicts the pitcher's most frequent pitch.
    """
    base_dir = out_dir or new_scratch_path(spark, "opener-model")
    openers = materialize(Feed(spark, data_dir).openers("inning", "stand", "p_throws"))
    model = OpenerModel.train(openers, as_of, f"{base_dir}/model")
    predicted = model.predict(openers.filter(col("game_date") >= as_of)).select(
        "pitcher",
        "game_pk",
        "at_bat_number",
        col("pitch_name").alias("actual_name"),
        "predicted_name",
        "probability",
        "baseline_name",
    )
    predictions = write_result(predicted, f"{base_dir}/predictions")
    write_report(
        predictions,
        base_dir,
        accuracy=accuracy("predicted_name", "actual_name"),
        baseline_accuracy=accuracy("baseline_name", "actual_name"),
        mean_probability=avg("probability"),
    )
    return predictions.drop("baseline_name")


def _situation() -> Column:
    """Encode the situation as an id below ``_NUM_SITUATIONS``. Unknown values get their own ids."""
    inning = least(greatest("inning", lit(0)), lit(_LAST_INNING))
    same_side = coalesce((col("stand") == col("p_throws")).cast("int"), lit(2))
    return inning * 3 + same_side


def _weighted_usage(openers: DataFrame, as_of: date) -> DataFrame:
    """Aggregate count, time-decayed ``weight`` and weight by situation per pitcher and pitch."""
    half_lives = datediff(lit(as_of), "game_date") / HALF_LIFE_DAYS
    # The floor keeps the weight of even the oldest pitch above zero.
    weight = greatest(F.pow(0.5, half_lives), lit(1e-6))
    situation_weights = [
        F.sum(when(col("situation") == situation, col("weight")).otherwise(0.0))
        for situation in range(_NUM_SITUATIONS)
    ]
    return (
        openers.filter(col("game_date") < as_of)
        .withColumns({"situation": _situation(), "weight": weight})
        .groupBy("pitcher", "pitch_name")
        .agg(
            count("*").alias("count"),
            F.sum("weight").alias("weight"),
            array(*situation_weights).alias("by_situation"),
        )
    )


def _explode_by_situation(usage: DataFrame) -> DataFrame:
    observed = posexplode("by_situation").alias("situation", "observed")
    return usage.select("pitcher", "pitch_name", "count", "weight", observed)


def _build_league_priors(usage: DataFrame) -> DataFrame:
    """Compute the ``lift`` and prior odds for each situation and pitch name.

    Lift is the ratio of observed usage in the situation to the usage expected from those pitchers'
    overall mixes. The prior odds are those of a pitcher who has never thrown the pitch.
    """
    expected = (
        col("weight")
        / total_within("pitcher", of="observed")
        * total_within(*_PITCHER_SITUATION_KEYS, of="observed")
    )
    lift = (F.sum("observed") + NEUTRAL_WEIGHT) / (F.sum("expected") + NEUTRAL_WEIGHT)
    league_share = col("weight") / usage.agg(F.sum("weight")).scalar()
    return (
        _explode_by_situation(usage)
        .withColumn("expected", expected)
        .groupBy("situation", "pitch_name")
        .agg(
            F.sum("count").alias("count"),
            F.sum("weight").alias("weight"),
            lift.alias("lift"),
        )
        .withColumn("league_odds", LEAGUE_WEIGHT * league_share * col("lift"))
        .drop("weight")
    )


def _build_pitcher_table(usage: DataFrame, priors: DataFrame) -> DataFrame:
    pitcher_odds = col("weight") * col("lift")
    usage_with_priors = lookup_join(
        _explode_by_situation(usage),
        priors.drop("count"),
        ["situation", "pitch_name"],
        spread=["pitcher"],
    )
    return usage_with_priors.groupBy(*_PITCHER_SITUATION_KEYS).agg(
        _most_likely_pitch(pitcher_odds + col("league_odds")).alias("own_best"),
        F.sum(pitcher_odds).alias("own_odds"),
        F.min(most_frequent_sort_key())["pitch_name"].alias("favourite"),
    )


def _build_situation_table(priors: DataFrame) -> DataFrame:
    return priors.groupBy("situation").agg(
        _most_likely_pitch(col("league_odds")).alias("league_best"),
        F.sum("league_odds").alias("league_odds"),
        F.min(most_frequent_sort_key())["pitch_name"].alias("league_favourite"),
    )


def _most_likely_pitch(odds: Column) -> Column:
    return F.max(struct(odds.alias("odds"), "pitch_name"))

"""Opponent-adjusted first-pitch strike ratings.

The ratings come from a ridge regression with one effect per pitcher and per batter. After scaling
by each player's workload, the normal equations are x + W y = a and W'x + y = b, where W is the
pitcher-batter matchup matrix. Eliminating the batters gives (I - W W') x = a - W b, which the
conjugate gradient method solves in a few iterations. Vectors are stored as DataFrames, and
matrix-vector products are computed with joins.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sqrt

from moundwork.functions.nulls import all_not_null
from moundwork.functions.outcomes import is_strike
from moundwork.operators.joins import lookup_join
from moundwork.plans.feed import Feed
from moundwork.storage.workspace import materialize, release

# Equivalent to giving every player this many extra pitches at the league-average strike rate.
RIDGE_PENALTY = 50.0

# The solver stops when the residual has shrunk by this factor.
TOLERANCE = 1e-10
MAX_ITERATIONS = 1000

_OPPONENT = {"pitcher": "batter", "batter": "pitcher"}


def adjusted_first_strike_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate pitchers and batters on first-pitch strikes, adjusted for the opponents they faced."""
    return rate_players(Feed(spark, data_dir).openers("batter", "pitch_result"))


def rate_players(openers: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Compute the ``raw_rate`` and ``adjusted_rate`` of strikes per player and ``role``."""
    matchup_counts = materialize(
        openers.filter(all_not_null(["batter", "pitch_result"]))
        .groupBy("pitcher", "batter")
        .agg(count("*").alias("openers"), count_if(is_strike()).alias("strikes"))
    )
    league_rate = (
        matchup_counts.agg(F.sum("strikes") / F.sum("openers")).first()[0] or 0.0
    )
    players = materialize(_players(matchup_counts, league_rate, penalty))
    matchups = _MatchupMatrix(matchup_counts, players)

    def get_targets(role: str) -> DataFrame:
        return players.filter(col("role") == role).select(
            "player", col("target").alias("value")
        )

    rhs = _subtract_vectors(
        get_targets("pitcher"), matchups.pass_on(get_targets("batter"), "batter")
    )
    pitcher_effects = _solve_conjugate_gradient(matchups, rhs)
    batter_effects = _subtract_vectors(
        get_targets("batter"), matchups.pass_on(pitcher_effects, "pitcher")
    )
    solution = pitcher_effects.withColumn("role", lit("pitcher")).unionByName(
        batter_effects.withColumn("role", lit("batter"))
    )
    return players.join(solution, ["role", "player"]).select(
        "role",
        "player",
        "openers",
        (col("strikes") / col("openers")).alias("raw_rate"),
        (league_rate + col("value") * col("scale")).alias("adjusted_rate"),
    )


def _players(
    matchup_counts: DataFrame, league_rate: float, penalty: float
) -> DataFrame:
    excess_strikes = col("strikes") - league_rate * col("openers")
    return (
        matchup_counts.unpivot(
            ["openers", "strikes"], list(_OPPONENT), "role", "player"
        )
        .groupBy("role", "player")
        .agg(F.sum("openers").alias("openers"), F.sum("strikes").alias("strikes"))
        .withColumn("scale", 1 / sqrt(col("openers") + penalty))
        .withColumn("target", excess_strikes * col("scale"))
    )


class _MatchupMatrix:
    """Sparse matrix W of pitcher-batter matchup counts, scaled by both players' workloads."""

    def __init__(self, matchup_counts: DataFrame, players: DataFrame) -> None:
        self._players = players
        weights = matchup_counts.select(*_OPPONENT, col("openers").alias("weight"))
        for role in _OPPONENT:
            scales = players.filter(col("role") == role).withColumnRenamed(
                "scale", "value"
            )
            weights = self._multiply(weights, scales, role)
        self._weights = materialize(weights)

    def pass_on(self, vector: DataFrame, role: str) -> DataFrame:
        """Multiply by a vector over the players in ``role``, giving a weighted sum per opponent."""
        return (
            self._multiply(self._weights, vector, role)
            .groupBy(col(_OPPONENT[role]).alias("player"))
            .agg(F.sum("weight").alias("value"))
        )

    def _multiply(self, weights: DataFrame, vector: DataFrame, role: str) -> DataFrame:
        role_values = vector.select(col("player").alias(role), "value")
        joined = lookup_join(
            weights,
            role_values,
            [role],
            spread=[_OPPONENT[role]],
            sized_like=self._players,
        )
        return joined.select(*_OPPONENT, (col("weight") * col("value")).alias("weight"))


def _subtract_vectors(left: DataFrame, right: DataFrame) -> DataFrame:
    right_renamed = right.withColumnRenamed("value", "subtracted")
    return left.join(right_renamed, "player").select(
        "player", (col("value") - col("subtracted")).alias("value")
    )


def _solve_conjugate_gradient(matchups: _MatchupMatrix, rhs: DataFrame) -> DataFrame:
    """Solve (I - W W') x = ``rhs`` with the conjugate gradient method.

    Each iteration is materialized, and its inner products are observed during that write.
    """
    solution, residual, direction, matvec = map(
        col, ("solution", "residual", "direction", "image")
    )
    state = rhs.select("player", lit(0.0), "value", "value").toDF(
        "player", "solution", "residual", "direction"
    )
    threshold, previous_state = None, state
    for _ in range(MAX_ITERATIONS):
        batter_sums = matchups.pass_on(
            state.withColumnRenamed("direction", "value"), "pitcher"
        )
        pitcher_sums = matchups.pass_on(batter_sums, "batter")
        observation = Observation()
        state = materialize(
            state.join(pitcher_sums, "player")
            .withColumn("image", direction - col("value"))
            .observe(
                observation,
                F.sum(residual * residual).alias("error"),
                F.sum(direction * matvec).alias("curvature"),
                F.sum(residual * matvec).alias("overlap"),
                F.sum(matvec * matvec).alias("reach"),
            )
        )
        release(previous_state)
        previous_state, metrics = state, observation.get
        error = metrics.get("error")
        if not error:
            return state.select("player", solution.alias("value"))

        step_size = error / metrics["curvature"]
        next_error = (
            error - 2 * step_size * metrics["overlap"] + step_size**2 * metrics["reach"]
        )
        threshold = threshold or error * TOLERANCE**2
        if next_error <= threshold:
            return state.select(
                "player", (solution + step_size * direction).alias("value")
            )
        state = state.select(
            "player",
            (solution + step_size * direction).alias("solution"),
            (residual - step_size * matvec).alias("residual"),
            (residual - step_size * matvec + next_error / error * direction).alias(
                "direction"
            ),
        )
    raise RuntimeError(f"the ratings did not settle within {MAX_ITERATIONS} steps")

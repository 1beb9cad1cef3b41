"""Brute-force reference checks for jobs whose expected output cannot be expressed in SQL.

Each takes a job's result and input directory, and computes expected values with pandas and numpy.
"""

import math
from datetime import date

import numpy as np
import pandas as pd
from pytest import approx

from moundwork.sql_specs import load_sql_spec
from tests.support import run_sql

HOLDOUT_DATE = date(2026, 8, 1)
SWINGS = ["swinging_strike", "foul", "hit_into_play"]
ON_BASE = ["single", "double", "triple", "home_run", "walk", "hit_by_pitch"]
MEASUREMENTS = ["release_speed", "release_spin_rate", "pfx_x", "pfx_z"]
APPEARANCE_KEY = ["pitcher", "game_pk", "at_bat_number"]
SUMMARY_KEY = ["pitcher", "bucket", "pitch_name"]

# With fewer held-out rows than this, a comparison with the baseline is mostly noise.
MIN_SAMPLE_SIZE = 2000


def table(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(load_sql_spec(name), data_dir).to_pandas(integer_object_nulls=True)


def merge_with_expected(
    result: pd.DataFrame, expected: pd.DataFrame, key: list[str]
) -> pd.DataFrame:
    """Join the actual and expected rows, asserting that their keys match one-to-one."""
    merged = result.merge(
        expected, on=key, suffixes=("", "_true"), validate="one_to_one"
    )
    assert len(merged) == len(result) == len(expected)
    return merged


def approx_speed_quantiles(result: pd.DataFrame, data_dir: str) -> None:
    valid_pitches = table("opening_pitches", data_dir).query("release_speed > 0")
    groups = {
        key: np.sort(speeds)
        for rows in (valid_pitches, valid_pitches.assign(pitcher="league"))
        for key, speeds in rows.groupby(
            ["season", "pitch_name", "pitcher"]
        ).release_speed
    }
    for row in result.itertuples():
        pitcher = "league" if row.pitcher is None else row.pitcher
        speeds = groups.pop((row.season, row.pitch_name, pitcher))
        size = len(speeds)
        assert row.openers == size
        assert row.speed_p10 <= row.speed_p50 <= row.speed_p90
        for quantile, estimate in (
            (0.1, row.speed_p10),
            (0.5, row.speed_p50),
            (0.9, row.speed_p90),
        ):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            max_rank = min(math.ceil((quantile + 0.01) * size) + 1, size)
            assert speeds[min_rank - 1] <= estimate <= speeds[max_rank - 1]
    assert not groups


def approx_distinct_matchups(result: pd.DataFrame, data_dir: str) -> None:
    openers = table("opening_pitches", data_dir)
    iso_dates = openers.game_date.astype(str)
    periods = pd.concat(
        openers.assign(period=value)
        for value in (iso_dates.str[:7], iso_dates.str[:4], "all")
    )
    groups = dict(list(periods.groupby(["period", "pitch_name"])))
    for row in result.itertuples():
        rows = groups.pop((row.period, row.pitch_name))
        matchup_count = len(rows[["pitcher", "batter"]].dropna().drop_duplicates())
        expected = [rows.game_pk.nunique(), rows.pitcher.nunique(), matchup_count]
        assert row.openers == len(rows)
        assert [row.games, row.pitchers, row.matchups] == approx(
            expected, rel=0.05, abs=2
        )
    assert not groups


def binomial_percentiles(count: int, total: int, quantiles: list[float]) -> np.ndarray:
    pmf = np.ones(1)
    for _ in range(total):
        pmf = np.convolve(pmf, [1 - count / total, count / total])
    return np.searchsorted(pmf.cumsum(), quantiles) / total


def bootstrap_share_intervals(result: pd.DataFrame, data_dir: str) -> None:
    merge_with_expected(
        result, table("bucket_share", data_dir), [*SUMMARY_KEY, "count", "total"]
    )
    for (count, total), rows in result.groupby(["count", "total"]):
        bounds = binomial_percentiles(count, total, [0.0499, 0.0501, 0.9499, 0.9501])
        assert (rows.share == count / total).all()
        assert rows.share_low.between(*bounds[:2]).all()
        assert rows.share_high.between(*bounds[2:]).all()


def assert_neighbours_within_tolerance(
    slack: float, result: pd.DataFrame, counts: pd.DataFrame
) -> None:
    share = counts["count"] / counts.groupby(["pitcher", "bucket"])["count"].transform(
        "sum"
    )
    mixes = counts.assign(share=share).pivot_table(
        "share", "pitcher", ["bucket", "pitch_name"], fill_value=0.0
    )
    unit_vectors = mixes.div(np.linalg.norm(mixes, axis=1), axis=0)
    cosine_similarity = unit_vectors @ unit_vectors.T
    num_neighbours = min(5, len(mixes) - 1)
    assert len(result) == len(mixes) * num_neighbours
    for pitcher, rows in result.sort_values("neighbour_rank").groupby("pitcher"):
        candidate_scores = cosine_similarity[pitcher].drop(pitcher)
        assert rows.neighbour_rank.tolist() == list(range(1, num_neighbours + 1))
        assert rows.neighbour.is_unique
        assert rows.similarity.is_monotonic_decreasing
        assert rows.similarity.tolist() == approx(
            candidate_scores[rows.neighbour].tolist(), abs=1e-9
        )
        assert (
            rows.similarity.to_numpy()
            >= candidate_scores.nlargest(num_neighbours) - slack - 1e-9
        ).all()


def similar_pitchers(result: pd.DataFrame, data_dir: str) -> None:
    assert_neighbours_within_tolerance(
        0.05, result, table("first_pitch_summary", data_dir)
    )


def count_on_base_values(result: pd.DataFrame, data_dir: str) -> None:
    pitches = table("latest_pitches", data_dir)
    is_valid_count = pitches.balls.isin(range(4)) & pitches.strikes.isin(range(3))
    pitches_by_key = {
        (row.pitcher, row.game_pk, row.at_bat_number, row.pitch_number): row
        for row in pitches[is_valid_count & (pitches.game_type == "R")].itertuples()
    }
    transition_counts = {}
    for (pitcher, game, at_bat, pitch_number), row in pitches_by_key.items():
        next_pitch = pitches_by_key.get((pitcher, game, at_bat, pitch_number + 1))
        if row.pa_result is not None:
            next_state = 12 if row.pa_result in ON_BASE else 13
        elif next_pitch is not None:
            next_state = 3 * next_pitch.balls + next_pitch.strikes
        else:
            continue
        transition_counts.setdefault(pitcher, np.diag([0] * 12 + [1, 1]))
        transition_counts[pitcher][3 * row.balls + row.strikes, next_state] += 1

    expected = []
    for pitcher, counts in transition_counts.items():
        totals = counts.sum(axis=1)
        absorption_probs = np.linalg.matrix_power(
            counts / np.maximum(totals, 1)[:, None], 4096
        )
        for state in np.flatnonzero(totals[:12]):
            expected.append(
                (
                    pitcher,
                    state // 3,
                    state % 3,
                    totals[state],
                    absorption_probs[state, 12],
                )
            )
    merged = merge_with_expected(
        result, pd.DataFrame(expected, columns=result.columns), list(result.columns[:4])
    )
    assert merged.on_base_chance.tolist() == approx(
        merged.on_base_chance_true.tolist(), abs=1e-10
    )


def adjusted_first_strike_ratings(result: pd.DataFrame, data_dir: str) -> None:
    assert_ratings_match_ridge_solution(result, table("opening_pitches", data_dir))


def assert_ratings_match_ridge_solution(
    result: pd.DataFrame, openers: pd.DataFrame
) -> None:
    openers = openers.dropna(subset=["batter", "pitch_result"])
    is_strike = openers.pitch_result.isin(["called_strike", *SWINGS]).to_numpy(float)
    players = [
        (role, player_id)
        for role in ("pitcher", "batter")
        for player_id in set(openers[role])
    ]
    design = np.column_stack(
        [openers[role] == player_id for role, player_id in players]
    ).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 50 * np.eye(len(players)),
        design.T @ (is_strike - is_strike.mean()),
    )
    expected = pd.DataFrame(players, columns=["role", "player"]).assign(
        openers=design.sum(axis=0).astype(int),
        raw_rate=design.T @ is_strike / design.sum(axis=0),
        adjusted_rate=is_strike.mean() + effects,
    )
    merged = merge_with_expected(result, expected, ["role", "player", "openers"])
    assert merged.raw_rate.tolist() == approx(merged.raw_rate_true.tolist(), abs=1e-12)
    assert merged.adjusted_rate.tolist() == approx(
        merged.adjusted_rate_true.tolist(), abs=1e-9
    )


def shrunken_bucket_shares(result: pd.DataFrame, data_dir: str) -> None:
    assert_optimal_shrinkage(result, table("first_pitch_summary", data_dir))


def assert_optimal_shrinkage(result: pd.DataFrame, summary: pd.DataFrame) -> None:
    log_gamma = np.vectorize(math.lgamma)

    def log_likelihood(counts: np.ndarray, strength: float) -> float:
        prior = strength * counts.sum(axis=0) / counts.sum()
        log_normalizers = math.lgamma(strength) - log_gamma(
            strength + counts.sum(axis=1)
        )
        return (
            log_normalizers.sum() + (log_gamma(prior + counts) - log_gamma(prior)).sum()
        )

    assert set(result.bucket) == set(summary.bucket)
    for bucket, rows in result.groupby("bucket"):
        count_table = summary[summary.bucket == bucket].pivot_table(
            "count", "pitcher", "pitch_name", aggfunc="sum", fill_value=0
        )
        counts = count_table.to_numpy()
        (strength,) = set(rows.strength)
        perturbed_strengths = np.clip([strength * 0.999, strength * 1.001], 0.1, 1000)
        candidates = [*np.geomspace(0.1, 1000, 60), *perturbed_strengths]
        assert 0.1 <= strength <= 1000
        assert (
            log_likelihood(counts, strength)
            >= max(log_likelihood(counts, s) for s in candidates) - 1e-9
        )

        league_shares = count_table.sum() / counts.sum()
        shrunken_shares = (count_table + strength * league_shares).div(
            count_table.sum(axis=1) + strength, axis=0
        )
        actual = rows.pivot(index="pitcher", columns="pitch_name")
        assert actual["count"].equals(count_table)
        assert np.allclose(actual["league_share"], league_shares)
        assert np.allclose(actual["shrunken_share"], shrunken_shares)


def cluster_opening_styles(result: pd.DataFrame, data_dir: str) -> None:
    assert_styles_converged(result, table("opening_pitches", data_dir))


def assert_styles_converged(result: pd.DataFrame, openers: pd.DataFrame) -> None:
    counts = pd.crosstab(openers.pitcher, openers.pitch_name)
    counts = counts[counts.sum(axis=1) >= 30]
    mixes = counts.div(counts.sum(axis=1), axis=0)
    result = result.set_index("pitcher").sort_index()
    labels = result["style"]
    assert result.openers.to_dict() == counts.sum(axis=1).to_dict()
    assert labels.unique().tolist() == list(
        range(1, min(5, len(mixes.drop_duplicates())) + 1)
    )

    centroids = mixes.groupby(labels).mean().to_numpy()
    distances = np.linalg.norm(mixes.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(mixes)), labels - 1]
    assert result.distance.tolist() == approx(assigned_distances.tolist(), abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    for name in mixes:
        split_centroids = mixes.groupby(mixes[name] > mixes[name].mean()).transform(
            "mean"
        )
        assert (assigned_distances**2).sum() <= (
            (mixes - split_centroids) ** 2
        ).to_numpy().sum() + 1e-9


def predict_opening_pitch(result: pd.DataFrame, data_dir: str) -> dict[str, float]:
    openers = table("opening_pitches", data_dir)
    train_df = openers[openers.game_date < HOLDOUT_DATE]
    merged = merge_with_expected(
        result, openers[openers.game_date >= HOLDOUT_DATE], APPEARANCE_KEY
    )
    assert (merged.actual_name == merged.pitch_name).all()
    assert merged.predicted_name.isin(train_df.pitch_name).all()
    assert merged.probability.between(0, 1, inclusive="right").all()

    mode_by_pitcher = train_df.groupby("pitcher").pitch_name.agg(
        lambda names: names.mode()[0]
    )
    baseline_predictions = merged.pitcher.map(mode_by_pitcher).fillna(
        train_df.pitch_name.mode()[0]
    )
    accuracy = (merged.predicted_name == merged.pitch_name).mean()
    baseline_accuracy = (baseline_predictions == merged.pitch_name).mean()
    if len(merged) >= MIN_SAMPLE_SIZE:
        assert accuracy >= baseline_accuracy - 0.02
        assert merged.probability.mean() == approx(accuracy, abs=0.1)
    return {
        "held_out_rows": len(merged),
        "accuracy": accuracy,
        "baseline_accuracy": baseline_accuracy,
    }


def load_tracked_pitches(data_dir: str) -> pd.DataFrame:
    return (
        table("current_pitches", data_dir)
        .dropna(subset=MEASUREMENTS)
        .query("release_speed > 0")
    )


def impute_unnamed_pitches(result: pd.DataFrame, data_dir: str) -> dict[str, float]:
    pitches = load_tracked_pitches(data_dir)
    pitches = pitches.assign(
        pfx_x=pitches.pfx_x.where(pitches.p_throws != "L", -pitches.pfx_x)
    )
    is_train = pitches.resolved_name.notna() & (pitches.game_date < HOLDOUT_DATE)
    train_df = pitches[is_train]
    merged = merge_with_expected(
        result, pitches[~is_train], [*APPEARANCE_KEY, "pitch_number"]
    )
    assert merged.known_name.tolist() == merged.resolved_name.tolist()
    assert merged.predicted_name.isin(train_df.resolved_name).all()

    test_df = merged[merged.known_name.notna()]
    by_name = train_df.groupby("resolved_name")
    centroids = (
        by_name[MEASUREMENTS].mean().loc[by_name.size().nlargest(10).index].sort_index()
    )
    diffs = test_df[MEASUREMENTS].to_numpy()[:, None] - centroids.to_numpy()
    nearest_centroid = np.linalg.norm(
        diffs / train_df[MEASUREMENTS].std().to_numpy(), axis=2
    ).argmin(axis=1)
    accuracy = (test_df.predicted_name == test_df.known_name).mean()
    baseline_accuracy = (centroids.index[nearest_centroid] == test_df.known_name).mean()
    if len(test_df) >= MIN_SAMPLE_SIZE:
        assert accuracy >= baseline_accuracy
    return {
        "held_out_rows": len(test_df),
        "accuracy": accuracy,
        "baseline_accuracy": baseline_accuracy,
    }


def first_pitch_swing_model(result: pd.DataFrame, data_dir: str) -> dict[str, float]:
    openers = table("opening_pitches", data_dir).dropna(
        subset=["pitch_result", "plate_x", "plate_z"]
    )
    openers = openers.assign(
        swung=openers.pitch_result.isin(SWINGS),
        in_zone=openers.plate_x.between(-0.83, 0.83)
        & openers.plate_z.between(1.5, 3.5),
    )
    train_df = openers[openers.game_date < HOLDOUT_DATE]
    merged = merge_with_expected(
        result, openers[openers.game_date >= HOLDOUT_DATE], [*APPEARANCE_KEY, "swung"]
    )
    assert merged.batter.tolist() == merged.batter_true.tolist()
    assert merged.swing_probability.between(0, 1).all()

    zone_swing_rate = merged.in_zone.map(train_df.groupby("in_zone").swung.mean())
    mse = ((merged.swing_probability - merged.swung) ** 2).mean()
    baseline_mse = ((zone_swing_rate - merged.swung) ** 2).mean()
    if len(merged) >= MIN_SAMPLE_SIZE:
        assert mse <= baseline_mse
    return {
        "held_out_rows": len(merged),
        "squared_error": mse,
        "baseline_squared_error": baseline_mse,
    }


def discover_pitcher_arsenals(result: pd.DataFrame, data_dir: str) -> None:
    speeds = load_tracked_pitches(data_dir).groupby("pitcher").release_speed
    total_pitches = (
        (result.pitches + result.stray_pitches).groupby(result.pitcher).sum()
    )
    assert total_pitches.to_dict() == speeds.size().to_dict()
    min_speed = result.pitcher.map(speeds.min())
    max_speed = result.pitcher.map(speeds.max())
    assert result.release_speed.between(min_speed, max_speed).all()
    assert np.allclose(result.groupby("pitcher").usage_share.sum(), 1)
    assert np.average(result.main_name_share.fillna(0), weights=result.pitches) > 0.8

"""Test estimators and fitted models against brute-force references and on edge cases."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from moundwork import models
from moundwork.catalog import JOBS
from moundwork.models.count_values import (
    count_transitions,
    compute_on_base_probabilities,
)
from moundwork.models.neighbours import find_nearest_mixes
from moundwork.models.next_opener import OpenerModel
from moundwork.models.pitch_naming import classify_by_measurements
from moundwork.models.ratings import rate_players
from moundwork.models.styles import cluster_pitcher_styles
from moundwork.models.swings import SwingModel
from moundwork.models.uncertainty import with_share_intervals, shrink_towards_league
from moundwork.schema import PITCHES_SCHEMA
from tests import brute_force
from tests.support import make_dataframe, make_pitch, collect_sorted_rows, write_tables

PREDICTION_JOBS = [
    "first_pitch_swing_model",
    "impute_unnamed_pitches",
    "predict_opening_pitch",
]
ESTIMATION_JOBS = [
    "approx_distinct_matchups",
    "approx_speed_quantiles",
    *(name for name in models.__all__ if name not in PREDICTION_JOBS),
]
COUNT_COLUMNS = ["pitcher", "bucket", "pitch_name", "count"]
TRACKING_FIELDS = {
    "release_speed": 92.0,
    "release_spin_rate": 2200.0,
    "pfx_x": -1.0,
    "pfx_z": 0.7,
}
LOCATION_FIELDS = {"pitch_result": "foul", "plate_x": 0.0, "plate_z": 2.5}


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas(integer_object_nulls=True)


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", PREDICTION_JOBS)
def test_predictor_passes_holdout_validation_and_reports_metrics(
    spark, data_dir, tmp_path, name
):
    result_pdf = to_pandas(JOBS[name](spark, data_dir, str(tmp_path)))
    expected_metrics = getattr(brute_force, name)(result_pdf, data_dir)
    report = pd.read_parquet(tmp_path / "report").iloc[0]
    assert report[list(expected_metrics)].to_dict() == pytest.approx(expected_metrics)


@pytest.mark.parametrize("name", [*PREDICTION_JOBS, "cluster_opening_styles"])
def test_partitioning_does_not_change_the_result(spark, messy_dir, set_conf, name):
    baseline_rows = collect_sorted_rows(JOBS[name](spark, messy_dir))
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 3)
    assert collect_sorted_rows(JOBS[name](spark, messy_dir)) == baseline_rows


@pytest.mark.parametrize("name", PREDICTION_JOBS)
def test_empty_training_set_gives_null_predictions(spark, tmp_path, name):
    holdout_pitch = make_pitch(
        game_date=date(2026, 9, 1), **TRACKING_FIELDS, **LOCATION_FIELDS
    )
    (row,) = JOBS[name](
        spark, write_tables(tmp_path, pitches=[holdout_pitch])
    ).collect()
    assert row[-1] is None


@pytest.mark.parametrize("name", PREDICTION_JOBS)
def test_model_trained_on_one_row_scores_unseen_pitcher(spark, tmp_path, name):
    train_pitch = make_pitch(
        batter=5, stand="L", p_throws="L", **TRACKING_FIELDS, **LOCATION_FIELDS
    )
    holdout_pitch = make_pitch(
        pitcher=2,
        game_pk=11,
        game_date=date(2026, 9, 1),
        inning=7,
        **TRACKING_FIELDS,
        **LOCATION_FIELDS,
    )
    data_dir = write_tables(
        tmp_path, pitches=[train_pitch, holdout_pitch | {"plate_x": 1e300}]
    )
    (row,) = JOBS[name](spark, data_dir).collect()
    assert row[-1] == "Sinker" or 0 < row[-1] <= 1


def test_saved_models_score_new_rows(spark, messy_dir, tmp_path):
    models.predict_opening_pitch(spark, messy_dir, f"{tmp_path}/opener")
    models.first_pitch_swing_model(spark, messy_dir, f"{tmp_path}/swing")
    pitches_df = make_dataframe(spark, [make_pitch(**LOCATION_FIELDS)], PITCHES_SCHEMA)

    opener_prediction = (
        OpenerModel.load(spark, f"{tmp_path}/opener/model").predict(pitches_df).first()
    )
    swing_prediction = (
        SwingModel.load(spark, f"{tmp_path}/swing/model").predict(pitches_df).first()
    )
    assert opener_prediction.predicted_name == "4-Seam Fastball"
    assert 0.3 < swing_prediction.swing_probability < 0.7


def test_opener_model_size_is_bounded_for_high_cardinality_names(spark, tmp_path):
    names = [*(f"Name {i}" for i in range(5000)), *["Sinker"] * 1000]
    openers_df = make_dataframe(
        spark, [make_pitch(pitch_name=name) for name in names], PITCHES_SCHEMA
    )
    model = OpenerModel.train(openers_df, date(2027, 1, 1), str(tmp_path))
    predictions_df = model.predict(
        make_dataframe(
            spark, [make_pitch(), make_pitch(pitcher=2, inning=9)], PITCHES_SCHEMA
        )
    )

    predictions = [
        (row.predicted_name, row.probability) for row in predictions_df.collect()
    ]
    assert predictions == [("Sinker", pytest.approx(1 / 6))] * 2
    for model_df in (model.pitchers, model.situations):
        assert model_df.count() == 18
        assert not any(
            "array" in dtype or "map" in dtype for _, dtype in model_df.dtypes
        )


@pytest.mark.parametrize("block_size", [4, 1000])
def test_classifier_predicts_every_rare_name_for_seen_and_unseen_pitchers(
    spark, block_size
):
    def make_pitches(pitcher: int) -> list[dict]:
        measurements = (
            TRACKING_FIELDS | {"release_speed": 50.0 + i} for i in range(300)
        )
        return [
            make_pitch(
                pitcher=pitcher, pitch_number=i, pitch_name=f"Name {i}", **measurement
            )
            for i, measurement in enumerate(measurements)
        ]

    train_df, pitches_df = (
        make_dataframe(spark, rows, PITCHES_SCHEMA)
        for rows in (make_pitches(1), make_pitches(1) + make_pitches(2))
    )
    predictions = classify_by_measurements(train_df, pitches_df, block_size).collect()
    assert len(predictions) == 600
    assert all(row.predicted_name == row.pitch_name for row in predictions)


@pytest.mark.parametrize("slack", [0.0, 0.049])
def test_neighbours_are_within_tolerance_across_skewed_cells(spark, slack):
    rng = np.random.default_rng(3)
    arsenals = rng.dirichlet(np.full(8, 0.3), size=12)
    counts = [(pitcher, "A", "0", 4) for pitcher in range(100)]
    counts.append((100, "C", "like nobody", 1))
    for pitcher in range(101, 300):
        for bucket in "AB":
            sampled_counts = rng.multinomial(
                rng.integers(1, 25), arsenals[pitcher % 12]
            )
            counts += [
                (pitcher, bucket, str(name), n)
                for name, n in enumerate(sampled_counts)
                if n
            ]
    counts = pd.DataFrame(counts, columns=COUNT_COLUMNS)

    result_df = find_nearest_mixes(
        spark.createDataFrame(counts), slack=slack, cell_size=12, tile=40
    )
    brute_force.assert_neighbours_within_tolerance(slack, to_pandas(result_df), counts)


def test_ratings_converge_on_a_long_chain_of_opponents(spark):
    openers_pdf = pd.DataFrame(
        {"pitcher": pitcher, "batter": pitcher + offset, "pitch_result": pitch_result}
        for pitcher in range(6)
        for offset in (0, 1)
        for pitch_result in ["foul"] * (300 + 200 * pitcher)
        + ["ball"] * (900 - 500 * offset)
    )
    result_df = rate_players(spark.createDataFrame(openers_pdf))
    brute_force.assert_ratings_match_ridge_solution(to_pandas(result_df), openers_pdf)


def test_share_intervals_handle_extreme_shares_and_large_counts(spark):
    counts = [(1, "B", "sure", 7), (2, "B", "rare", 1), (2, "B", "usual", 999)]
    counts += [(3, "B", "third", 10**9), (3, "B", "rest", 2 * 10**9)]
    result_df = with_share_intervals(
        spark.createDataFrame(pd.DataFrame(counts, columns=COUNT_COLUMNS))
    )
    intervals = {
        row.pitch_name: [row.share_low, row.share_high] for row in result_df.collect()
    }

    assert intervals["sure"] == [1.0, 1.0]
    assert (
        intervals["rare"]
        == brute_force.binomial_percentiles(1, 1000, [0.05, 0.95]).tolist()
    )
    assert (
        intervals["usual"]
        == brute_force.binomial_percentiles(999, 1000, [0.05, 0.95]).tolist()
    )
    margin = 1.6448536 * np.sqrt(2 / 9 / 3e9)
    assert intervals["third"] == pytest.approx(
        [1 / 3 - margin, 1 / 3 + margin], abs=1e-9
    )


def test_shrinkage_strength_at_lower_and_upper_bounds(spark):
    counts = [(1, "one name", "A", 5), (2, "one name", "A", 3)]
    counts += [(1, "single pitches", "A", 1), (2, "single pitches", "B", 1)]
    counts += [(1, "specialists", "A", 30), (2, "specialists", "B", 30)]
    counts += [(pitcher, "alike", name, 10) for pitcher in (1, 2) for name in "AB"]
    counts = pd.DataFrame(counts, columns=COUNT_COLUMNS)
    result_pdf = to_pandas(shrink_towards_league(spark.createDataFrame(counts)))

    expected = {
        "one name": 1000,
        "single pitches": 1000,
        "specialists": 0.1,
        "alike": 1000,
    }
    assert result_pdf.groupby("bucket").strength.first().to_dict() == expected
    brute_force.assert_optimal_shrinkage(result_pdf, counts)


def test_self_loops_and_dead_ends_add_no_on_base_probability(spark):
    pitches = [
        make_pitch(pitch_number=pitch_number, strikes=2) for pitch_number in (1, 2, 3)
    ]
    pitches += [
        make_pitch(at_bat_number=2),
        make_pitch(at_bat_number=2, pitch_number=2, balls=1),
    ]
    pitches += [make_pitch(at_bat_number=3, pa_result="single")]
    result_df = compute_on_base_probabilities(
        count_transitions(make_dataframe(spark, pitches, PITCHES_SCHEMA))
    )
    assert collect_sorted_rows(result_df) == [(1, 0, 0, 2, 0.5), (1, 0, 2, 2, 0.0)]


def test_style_cluster_count_does_not_exceed_distinct_mixes(spark):
    mixes = {9: "AAB" * 10, 4: "AAB" * 20, 7: "C" * 30, 8: "ABC" * 11, 1: "D" * 29}
    openers_pdf = pd.DataFrame(
        {"pitcher": pitcher, "pitch_name": name}
        for pitcher, mix in mixes.items()
        for name in mix
    )
    assignments_df, centroids_df = cluster_pitcher_styles(
        spark.createDataFrame(openers_pdf)
    )

    assert collect_sorted_rows(assignments_df, "pitcher", "style") == [
        (4, 1),
        (7, 2),
        (8, 3),
        (9, 1),
    ]
    first_centroid = collect_sorted_rows(
        centroids_df.where(col("style") == 1), "pitch_name", "pitchers", "mean_share"
    )
    assert first_centroid == [
        ("A", 2, pytest.approx(2 / 3)),
        ("B", 2, pytest.approx(1 / 3)),
    ]


def test_style_clustering_handles_high_cardinality_names(spark):
    many_names_df = spark.range(5000).select(lit(1), col("id").cast("string"))
    single_name_df = spark.range(60).select(col("id") % 2 + 2, lit("Sinker"))
    assignments_df, centroids_df = cluster_pitcher_styles(
        many_names_df.union(single_name_df).toDF("pitcher", "pitch_name")
    )

    assert collect_sorted_rows(assignments_df, "pitcher", "openers", "style") == [
        (1, 5000, 1),
        (2, 30, 2),
        (3, 30, 2),
    ]
    assert assignments_df.agg(F.max("distance")).first()[0] < 1e-6
    assert centroids_df.count() == 5001


def test_arsenal_discovery_flags_split_and_shared_names(spark, tmp_path):
    rng = np.random.default_rng(5)
    true_clusters = [
        ((95, 2300, -0.6, 1.4), 400, ["Fastball"]),
        ((93, 2100, -1.3, 0.6), 300, ["Fastball"]),
        ((84, 2500, 0.5, 0.1), 200, ["Slider", "Slider", "Sweeper"]),
        ((600, 9000, 40.0, -40.0), 2, ["Fastball"]),
    ]
    samples = [
        dict(zip(TRACKING_FIELDS, rng.normal(mean, [1.1, 65, 0.12, 0.12]), strict=True))
        | {"pitch_name": names[index % len(names)]}
        for mean, size, names in true_clusters
        for index in range(size)
    ]
    pitches = [
        make_pitch(at_bat_number=i, **sample) for i, sample in enumerate(samples)
    ]
    result_df = models.discover_pitcher_arsenals(
        spark, write_tables(tmp_path, pitches=pitches)
    )

    columns = [
        "arsenal_rank",
        "main_name",
        "second_name",
        "split_over_names",
        "shares_name",
    ]
    assert collect_sorted_rows(result_df, *columns) == [
        (1, "Fastball", None, False, True),
        (2, "Fastball", None, False, True),
        (3, "Slider", "Sweeper", True, False),
    ]
    result_pdf = to_pandas(result_df).sort_values("arsenal_rank")
    true_means = [mean for mean, _, _ in true_clusters[:3]]
    assert (
        abs(result_pdf[list(TRACKING_FIELDS)].to_numpy() - true_means)
        < [0.3, 15, 0.03, 0.03]
    ).all()
    assert 2 <= result_pdf.stray_pitches.sum() < 10

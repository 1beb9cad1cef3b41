import numpy as np
import pytest
from pyspark.sql.functions import col, when

from moundwork.llm.quality_classifier import (
    DIMENSIONS,
    drop_low_quality,
    fit_discriminant,
    score_quality,
    train_quality_model,
)
from moundwork.llm.queries import is_held_out, quality_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    keeps_clashes,
    generate_text,
    records,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
ROWS = [
    (n, generate_text(150, n) if n % 3 else generate_text(150, n).replace(" ", "$$$ "))
    for n in range(90)
]
LABEL_ROWS = [(n, int(n % 3 > 0)) for n in range(60)]


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    scored_rows = (
        quality_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) > 0.95

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored_rows = (
        quality_scores(spark, str(tmp_path))
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rescored_rows] == pytest.approx(
        [row.score for row in scored_rows]
    )


def test_probabilities_match_reference_qda_formula(spark):
    rng = np.random.default_rng(9)
    class_samples = [
        rng.normal(0.1 * k, 1 + k / 5, (200 + 100 * k, DIMENSIONS)) for k in (0, 1)
    ]
    examples = [(k, point.tolist()) for k in (0, 1) for point in class_samples[k]]
    train_df = spark.createDataFrame(examples, "label int, statistics array<double>")
    model = fit_discriminant(train_df, 0.2)

    points = rng.normal(size=(50, DIMENSIONS))
    shrinkage_target = np.vstack(class_samples).var(axis=0)
    weighted_likelihoods = []
    for samples in class_samples:
        covariance = 0.8 * np.cov(samples.T, bias=True) + np.diag(
            0.2 * shrinkage_target + 0.02**2
        )
        centred = points - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        weighted_likelihoods.append(
            (len(samples) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert model.probabilities(points) == pytest.approx(
        weighted_likelihoods[1] / sum(weighted_likelihoods)
    )


def test_invalid_labels_are_ignored_with_or_without_broadcast_joins(spark, set_conf):
    docs_df = with_conflicting_columns(make_documents(spark, [*ROWS, *EDGE_CASE_ROWS]))
    baseline_model = train_quality_model(
        docs_df, spark.createDataFrame(LABEL_ROWS, LABELS_SCHEMA)
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    dirty_labels = [
        *LABEL_ROWS,
        *LABEL_ROWS[:9],
        (70, 0),
        (70, 1),
        (71, None),
        (72, 7),
        (None, 1),
        (5000, 0),
    ]
    model = train_quality_model(
        docs_df,
        with_conflicting_columns(spark.createDataFrame(dirty_labels, LABELS_SCHEMA)),
    )
    assert model.good.whitening == pytest.approx(
        baseline_model.good.whitening, abs=1e-6
    )
    assert model.poor.mean == pytest.approx(baseline_model.poor.mean)

    scored_rows = records(score_quality(docs_df, model))
    assert len(scored_rows) == len(ROWS) + len(EDGE_CASE_ROWS)
    assert all(0 <= row["score"] <= 1 and keeps_clashes(row) for row in scored_rows)
    assert len({round(row["score"], 12) for row in scored_rows if not row["text"]}) == 1
    retained_df = drop_low_quality(docs_df.filter("doc_id BETWEEN 60 AND 89"), model)
    assert retained_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in retained_df.collect()) == [
        n for n in range(60, 90) if n % 3
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents(spark, ROWS[:5])
    model = train_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([score] * 5)
    assert drop_low_quality(docs_df, model).count() == 5
    assert score_quality(make_documents(spark, []), model).collect() == []

from itertools import product
from random import Random

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    spark_partition_id,
    unhex,
    xxhash64,
)

from moundwork.llm.support import frames, quantile_sketch
from moundwork.llm.support.components import connected_components
from moundwork.llm.support.hash_filter import HashFilter
from moundwork.llm.support.hilbert import hilbert_keys
from moundwork.llm.support.tasks import map_texts
from moundwork.llm.support.words import split_words
from tests.llm.corpus import generate_text, count_row_occurrences


@settings(deadline=None)
@given(st.text("aAbB1éÉ漢字 \n.-😀\u0301"))
def test_split_words_returns_spans_and_case_insensitive_hashes(text):
    expected = list(regex.finditer(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+", text))
    starts, ends, hashes = split_words(text)
    assert list(zip(starts, ends, strict=True)) == [word.span() for word in expected]
    lowercased = [word[0].lower() for word in expected]
    assert (
        len(set(lowercased))
        == len(set(hashes))
        == len(set(zip(lowercased, hashes, strict=True)))
    )


def test_split_words_handles_long_text():
    segment = generate_text(900, 1) + " "
    words = split_words(segment * 80)
    assert words.hashes.tolist() == split_words(segment).hashes.tolist() * 80
    assert words.ends[-1] == len(segment) * 80 - 1


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1)) == {1}


def test_connected_components_handles_chains_stars_and_pairs(spark):
    chain = [(node, node + 1) for node in range(120)]
    star = [(1000, leaf) for leaf in range(1001, 1500)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (-5, -6), (-6, -5), (-9, -9)], "a long, b long"
    )
    components = (
        connected_components(edges_df)
        .groupBy("root")
        .agg(collect_list("node"))
        .collect()
    )
    assert all(root in nodes for root, nodes in components)
    expected = [[-6, -5], list(range(121)), list(range(1000, 1500))]
    assert sorted(sorted(nodes) for _, nodes in components) == expected


def test_skewed_lookup_join_matches_keys_and_balances_partitions(
    spark, no_broadcasts, set_conf, monkeypatch
):
    set_conf("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(frames, "HOT_KEYS", 10)
    skewed_df = spark.range(4000).withColumn("key", col("id") * (col("id") % 2))
    lookup_df = (
        skewed_df.filter("key < 3000").groupBy("key").agg(count("*").alias("uses"))
    )
    joined_df = frames.skewed_lookup_join(
        skewed_df, lookup_df.withColumn("value", col("key") + 1), "key"
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert all(row.value == (row.key + 1 if row.key < 3000 else None) for row in rows)
    assert len(rows) == 4000
    assert np.bincount([row.task for row in rows]).max() < 650


def test_merged_sketches_approximate_global_quantiles(spark):
    rng = Random(1)
    values = [rng.lognormvariate(0, 3) for _ in range(3000)] + [0.0] * 500
    rows = [(n % 7, value) for n, value in enumerate([*values, None])]
    df = spark.createDataFrame(rows, "part int, x double")
    sketches_df = quantile_sketch.build_sketch(df, ["part"], "x")
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    actual = quantile_sketch.quantiles(
        quantile_sketch.merge(sketches_df, []), [], probabilities
    ).first()
    assert actual["count"] == 3500
    for name, probability in probabilities.items():
        expected = np.quantile(values, probability, method="inverted_cdf")
        assert actual[name] == pytest.approx(expected, rel=quantile_sketch.ACCURACY)


def test_hash_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(60_000).select("id", xxhash64("id").alias("value"))
    hash_filter = HashFilter.of(hashes_df.filter("id < 5000"), "value")
    candidate_indices = hash_filter.candidates(hashes_df.toArrow()["value"].to_numpy())
    assert candidate_indices[:5000].tolist() == list(range(5000))
    assert len(candidate_indices) < 5050


def test_map_texts_replaces_invalid_utf8(spark):
    # Synthetic bytes that are deliberately invalid UTF-8.
    text = unhex(lit("61ff62")).cast("string")
    assert count_row_occurrences(
        spark.range(1).select(map_texts(text, list, "string"))
    ) == {("a\ufffdb",): 1}

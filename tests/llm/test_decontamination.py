import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from moundwork.llm import decontamination
from moundwork.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from moundwork.llm.support.spaced_seeds import (
    MIN_MATCHING_WORDS,
    MIN_ITEM_WORDS,
    WINDOW,
    seed_hashes,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    keeps_clashes,
    generate_text,
    records,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text(40, "question")


def replace_every_nth_word(text, step):
    return " ".join(
        "zzz" if n % step == 1 else word for n, word in enumerate(text.split())
    )


def reference_overlap(text, item):
    """Compute the overlap by brute force, checking every window of every alignment."""
    doc_words, item_words = (
        re.findall(r"\w+", value.lower()) for value in (text, item)
    )
    pairs = set()
    for shift in range(-len(doc_words), len(item_words)):
        aligned_words = dict(enumerate(item_words, -shift))
        match_positions = [
            n for n, word in enumerate(doc_words) if aligned_words.get(n) == word
        ]
        for start in match_positions:
            window_matches = [n for n in match_positions if start <= n < start + WINDOW]
            if len(window_matches) >= max(
                min(MIN_MATCHING_WORDS, len(item_words)), MIN_ITEM_WORDS
            ):
                pairs |= {(n, n + shift) for n in window_matches}
    return pairs and (
        len({item_pos for _, item_pos in pairs}),
        min(pairs)[0],
        max(pairs)[0] + 1,
    )


def verify_overlaps(spark, texts, items):
    """Assert that both operators match the brute-force reference, and return its overlaps."""
    expected = {
        (n, item_id): overlap
        for n, text in enumerate(texts)
        for item_id, item in items
        if (overlap := reference_overlap(text, item))
    }
    docs_df = make_documents(spark, enumerate(texts))
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    assert expected == {
        (row.doc_id, match.item_id): (
            match.matched_words,
            match.start_word,
            match.end_word,
        )
        for row in find_benchmark_overlaps(docs_df, benchmark_df).collect()
        for match in row.overlaps
    }
    retained_ids = sorted(
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    )
    assert retained_ids == sorted(set(range(len(texts))) - {n for n, _ in expected})
    return expected


def test_at_least_one_seed_matches_after_any_three_substitutions_in_window():
    word_hashes = np.random.default_rng(1).integers(1, 2**63, WINDOW, np.uint64)
    for positions in combinations(range(WINDOW), WINDOW - MIN_MATCHING_WORDS):
        mutated = word_hashes.copy()
        mutated[list(positions)] += np.uint64(1)
        assert (
            (seed_hashes(mutated) == seed_hashes(word_hashes))
            & (seed_hashes(word_hashes) != 0)
        ).any()


@pytest.mark.parametrize("crowded", [0, decontamination.CROWDED])
def test_overlaps_match_brute_force(spark, no_broadcasts, monkeypatch, crowded):
    monkeypatch.setattr(decontamination, "CROWDED", crowded)
    rng = Random(10)
    sizes = [7, 8, 11, 12, 14, 25, 60, 200]
    items = [(n, generate_text(size, f"item {n}")) for n, size in enumerate(sizes)]
    items.append((8, "ha " * 20))
    texts = []
    for n in range(90):
        words = items[n % len(items)][1].split()[rng.choice([0, 0, 1, 5]) :]
        substitution_rate = rng.choice([0, 0.1, 0.2, 0.35])
        passage = " ".join(
            "zzz" if rng.random() < substitution_rate else word for word in words
        )
        texts.append(
            f"{generate_text(rng.choice([0, 5, 120]), n)} {passage} {generate_text(n % 4, -n)}"
        )
    assert 30 < len(verify_overlaps(spark, texts, items)) < 70


def test_prompt_templates_are_flagged_only_when_overlap_threshold_is_met(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "CROWDED", 3)
    word_counts = [(8, 2), (9, 20), (11, 20), (14, 20)]
    templates = [
        (generate_text(prefix_len, f"template {prefix_len}"), body_len)
        for prefix_len, body_len in word_counts
    ] * 6
    items = [
        (n, f"{prefix} {generate_text(body_len, 100 + n)}")
        for n, (prefix, body_len) in enumerate(templates)
    ]
    template_only_texts = [
        f"{generate_text(n, n)} {prefix} {generate_text(9, -n)}"
        for n, (prefix, _) in enumerate(templates)
    ]
    full_item_texts = [f"{generate_text(3, n)} {item}" for n, item in items[:3]]
    # Only the template's seeds match this text: three substitutions precede the twelfth match.
    words = items[2][1].split()
    borderline_text = " ".join([*words[:11], "zzz", "zzz", "zzz", words[14]])

    overlaps = verify_overlaps(
        spark, [*template_only_texts, *full_item_texts, borderline_text], items
    )
    assert {(24, 0), (25, 1), (26, 2), (27, 2), (3, 3), (3, 23)} <= overlaps.keys()
    assert not {0, 1, 4, 5} & {n for n, _ in overlaps}


def test_handles_edge_cases_in_documents_and_benchmark(spark, no_broadcasts):
    contaminated_rows = [
        (1, QUESTION.upper().replace(" ", "!!\n")),
        (2, f"{generate_text(30_000, 2)} {replace_every_nth_word(QUESTION, 5)}"),
        (909, QUESTION),
        (909, QUESTION),
        (None, QUESTION),
    ]
    clean_rows = [(3, replace_every_nth_word(QUESTION, 3)), *EDGE_CASE_ROWS]
    items = [
        (7, QUESTION),
        (7, QUESTION),
        (8, None),
        (9, ""),
        (10, "x"),
        (None, generate_text(30, 0)),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*contaminated_rows, *clean_rows])
    )
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )

    rows = records(find_benchmark_overlaps(docs_df, benchmark_df))
    assert Counter(
        (r["doc_id"], r["text"]) for r in rows if r["contaminated"]
    ) == Counter(contaminated_rows)
    assert all(
        [o["item_id"] for o in r["overlaps"]] == [7] * r["contaminated"] for r in rows
    )
    retained_rows = records(drop_contaminated(docs_df, benchmark_df))
    assert Counter((row["doc_id"], row["text"]) for row in retained_rows) == Counter(
        clean_rows
    )
    assert all(map(keeps_clashes, rows + retained_rows))


def test_handles_empty_inputs(spark):
    benchmark_df = spark.createDataFrame([(1, QUESTION)], BENCHMARK_SCHEMA)
    assert (
        find_benchmark_overlaps(make_documents(spark, []), benchmark_df).collect() == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(1, QUESTION)]), benchmark_df.limit(0)
        ).count()
        == 1
    )

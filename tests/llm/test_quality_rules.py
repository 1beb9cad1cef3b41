import re
from collections import Counter
from random import Random

from moundwork.llm.quality_rules import COUNTS, filter_documents, evaluate_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    keeps_clashes,
    generate_text,
    records,
    count_row_occurrences,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def generate_symbol_heavy_text(seed):
    words = generate_text(120, seed).split()
    return " ".join(f"#{word}" if n % 2 else word for n, word in enumerate(words))


def test_counts_match_brute_force(spark):
    rng = Random(5)
    fragments = ["a ", "a ", "a ", "b\t", "é|\n", "\n", " \r\n", "😀\u00a0"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    passage = " ".join(f"w{n}" for n in range(9))
    borderline_texts = [
        f"{passage} {' '.join(map(str, range(n)))} {passage}" for n in (41, 42)
    ]
    rows = [
        *enumerate([*texts, *borderline_texts, "a " * 8, "a " * 9, "a b " * 50_000]),
        *EDGE_CASE_ROWS,
    ]
    evaluated_df = evaluate_documents(
        with_conflicting_columns(make_documents(spark, rows))
    )
    expected = Counter((doc_id, *reference_counts(text or "")) for doc_id, text in rows)
    assert (
        count_row_occurrences(evaluated_df, "doc_id", *COUNTS[:5], "base_failed")
        == expected
    )
    assert evaluated_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas", evaluated_df._jdf.queryExecution().toString()
    )


def test_thresholds_depend_on_language_and_source(spark, no_broadcasts):
    baseline_rows = [
        *[(n, generate_text(120, n), "en", "news") for n in range(300)],
        *[(n, generate_symbol_heavy_text(n), "en", "forum") for n in range(300, 360)],
        *[(n, generate_symbol_heavy_text(n), None, None) for n in range(400, 460)],
        *[(n, generate_text(120, n), "de", "news") for n in range(500, 700)],
    ]
    failed_rules_by_group = {
        ("en", "news"): ["symbols"],
        ("en", "forum"): [],
        (None, None): [],
        ("en", "small source"): ["symbols"],
        (None, "small source"): [],
        ("rare language", "forum"): ["symbols"],
    }
    rows = [
        *baseline_rows,
        *[
            (1000 + n, generate_symbol_heavy_text("probe"), *group)
            for n, group in enumerate(failed_rules_by_group)
        ],
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    rejected_rows = (
        evaluate_documents(docs_df)
        .where("NOT kept")
        .select("doc_id", "failed_rules")
        .collect()
    )
    expected = {
        1000 + n: rules
        for n, rules in enumerate(failed_rules_by_group.values())
        if rules
    }
    assert dict(rejected_rows) == expected

    retained_rows = records(filter_documents(docs_df))
    assert sorted(row["doc_id"] for row in retained_rows) == [
        r[0] for r in rows if r[0] not in expected
    ]
    assert all(map(keeps_clashes, retained_rows))


def test_each_rule_rejects_violating_document(spark):
    words = generate_text(120, "faulty").split()
    violations = {
        "word_length": " ".join(word * 4 for word in words),
        "capitals": " ".join(words).upper(),
        "letterless_words": " ".join(f"{word} {n}00" for n, word in enumerate(words)),
        "doubled_words": " ".join(f"{word} {word}" for word in words),
        "duplicate_lines": "".join(
            f"{word}\nRead more\nShare this\n" for word in words
        ),
    }
    rows = [
        *[(n, generate_text(120, n)) for n in range(10, 110)],
        *enumerate(violations.values()),
    ]
    rejected_rows = (
        evaluate_documents(make_documents(spark, rows))
        .where("NOT kept")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in rejected_rows] == list(range(len(violations)))
    assert all(
        rule in row.failed_rules
        for rule, row in zip(violations, rejected_rows, strict=True)
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents(spark, [])).collect() == []

"""Quality rules with adaptive thresholds per language and source. Runs entirely in the JVM."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from moundwork.llm.support import quantile_sketch
from moundwork.llm.support.frames import (
    document_key,
    let,
    skewed_lookup_join,
    unused_column_name,
)
from moundwork.operators.joins import lookup_join
from moundwork.storage.workspace import materialize, release

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Hard limits that apply regardless of the corpus distribution.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
    "n_doubled_words",
)


@dataclass(frozen=True)
class Rule:
    """Flags high outliers in a ratio of two ``COUNTS``, and low outliers too if ``two_sided``.

    ``min_spread`` is a lower bound on the interquartile range (IQR). Without it, a single symbol
    could make a document an outlier in a low-variance group.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.part, self.whole)


@dataclass(frozen=True)
class Policy:
    """Quality rules and the settings used to compute their thresholds.

    A value fails if it is more than ``reach`` IQRs outside its group's quartiles (Tukey's fences).
    Unlike a percentile cutoff, this drops nothing from a clean group, and it is robust until 25%
    of a group has the same defect. A source with fewer than ``min_documents`` in a language falls
    back to that language's thresholds. A language below the minimum falls back to corpus-wide ones.
    """

    rules: Sequence[Rule] = (
        Rule("word_length", "word_chars", "n_words", 0.7, two_sided=True),
        Rule("symbols", "n_symbols", "n_words", 0.04),
        Rule("capitals", "n_capitals", "word_chars", 0.08),
        Rule("letterless_words", "n_letterless_words", "n_words", 0.08),
        Rule("doubled_words", "n_doubled_words", "n_words", 0.08),
        Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
        Rule("repeated_words", "n_repeat_words", "n_words", 0.09),
    )
    reach: float = 3.0
    min_documents: int = 50


DEFAULT_POLICY = Policy()


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNTS`` for the full text. All counts are zero for null or empty text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by a repeated 8-gram, including its first
    occurrence. ``n_doubled_words`` counts words equal to the preceding word.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        values = [
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL)),
            size(lines) - size(array_distinct(lines)),
            _repeated_words(words),
            size(lines),
            regexp_count(text, lit(r"\p{Lu}")),
            size(words) - regexp_count(text, lit(r"\p{L}[^\x20\x09-\x0D]*")),
            size(F.filter(words, lambda word, i: word == get(words, i - 1))),
        ]
        fields = zip(COUNTS, values, strict=True)
        return struct(*[value.cast("long").alias(name) for name, value in fields])

    def split_and_count(text: Column) -> Column:
        words = regexp_extract_all(text, lit(WORD), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        return let(
            words,
            lambda words: let(lines, lambda lines: build_counts(text, words, lines)),
        )

    return let(coalesce(text, lit("")), split_and_count)


def evaluate_documents(
    docs: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return the id, ``COUNTS``, ``base_failed``, ``kept`` and ``failed_rules`` for each row.

    ``base_failed`` flags texts with fewer than 20 words (including null or empty texts) or more
    than 30% repeated words. These are always rejected and are excluded when computing thresholds.
    Other texts are kept if they pass every rule; a value exactly on a threshold passes.

    A null language or source forms its own group. Duplicate rows are counted and reported
    separately, and ids are only passed through. Empty input returns an empty result.
    """
    results = _evaluate_rules(docs, policy, id_col, text_col, language_col, source_col)
    return results.select(
        col("document.id").alias(id_col), *COUNTS, "base_failed", "kept", "failed_rules"
    )


def filter_documents(
    docs: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_documents``, unchanged."""
    results = _evaluate_rules(docs, policy, id_col, text_col, language_col, source_col)
    key_col = unused_column_name(docs)
    rejected = results.filter(~col("kept")).select(
        struct("document", "group").alias(key_col)
    )
    doc_key = document_key(id_col, text_col).alias("document")
    join_key = struct(doc_key, _group_key(language_col, source_col))
    return docs.join(
        materialize(rejected.distinct()), join_key == col(key_col), "left_anti"
    )


def _evaluate_rules(
    docs: DataFrame,
    policy: Policy,
    id_col: str,
    text_col: str,
    language_col: str,
    source_col: str,
) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    metrics = materialize(
        docs.select(
            document_key(id_col, text_col).alias("document"),
            _group_key(language_col, source_col),
            text_counts(col(text_col)).alias("counts"),
        ).select("document", "group", "counts.*")
    ).withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)

    def check_rule(rule: Rule) -> Column:
        quartiles = col("quartiles")[rule.name]
        iqr = greatest(quartiles.upper - quartiles.lower, lit(rule.min_spread))
        margin = policy.reach * iqr
        too_low = lit(rule.two_sided) & (rule.value() < quartiles.lower - margin)
        return when(too_low | (rule.value() > quartiles.upper + margin), rule.name)

    failed_rules = array_compact(array(*map(check_rule, policy.rules)))
    return (
        skewed_lookup_join(metrics, _group_quartiles(metrics, policy), "group")
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )


def _group_key(language_col: str, source_col: str) -> Column:
    # Struct comparison treats null fields as equal, which makes these join keys null-safe.
    language = struct(col(language_col).alias("name")).alias("language")
    return struct(language, col(source_col).alias("source")).alias("group")


def _group_quartiles(metrics: DataFrame, policy: Policy) -> DataFrame:
    """For each group, build a map from rule name to the quartiles used for its thresholds."""
    values = create_map(
        *[expr for r in policy.rules for expr in (lit(r.name), r.value())]
    )
    valid_docs = metrics.filter(~col("base_failed"))
    ratios = valid_docs.select(
        "group", "group.language", explode(values).alias("rule", "value")
    )
    sketch = materialize(
        quantile_sketch.build_sketch(ratios, ["group", "language", "rule"], "value")
    )

    def compute_quartiles(
        output_col: str, keys: list[str], min_count: int
    ) -> DataFrame:
        merged = quantile_sketch.merge(sketch, keys)
        estimates = quantile_sketch.quantiles(
            merged, keys, {"lower": 0.25, "upper": 0.75}
        )
        valid_quartiles = when(col("count") >= min_count, struct("lower", "upper"))
        return estimates.select(*keys, valid_quartiles.alias(output_col))

    by_group = compute_quartiles(
        "own", ["group", "language", "rule"], policy.min_documents
    )
    by_lang = materialize(
        compute_quartiles("of_language", ["language", "rule"], policy.min_documents)
    )
    corpus_wide = compute_quartiles("of_corpus", ["rule"], 0)
    rule_entry = struct("rule", coalesce("own", "of_language", "of_corpus"))
    quartiles = (
        lookup_join(by_group, by_lang, ["language", "rule"], spread=["group"])
        .join(broadcast(corpus_wide), "rule")
        .groupBy("group")
        .agg(map_from_entries(collect_list(rule_entry)).alias("quartiles"))
    )
    group_sizes = metrics.groupBy("group").agg(count("*").alias("uses"))
    result = materialize(group_sizes.join(quartiles, "group", "left"))
    release(sketch, by_lang)
    return result


def _repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. O(n log n) in the word count, or O(n) if none."""

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            previous = get(sorted_windows, i - 1)
            following = get(sorted_windows, i + 1)
            return (window.hash == previous.hash) | (window.hash == following.hash)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_repeats(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        starts = let(sort_array(windows), find_repeat_starts)
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    positions = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    hashes = transform(
        positions, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return when(size(words) > REPEAT_WINDOW, let(hashes, count_repeats)).otherwise(0)

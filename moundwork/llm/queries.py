"""Report queries that run each operator with its production settings on a data directory.

The directory contains Parquet files or directories named ``<table>.parquet``: ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html). Each query reads only the tables it needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from moundwork.llm.decontamination import find_benchmark_overlaps
from moundwork.llm.licenses import scan_licenses
from moundwork.llm.line_dedup import drop_repeated_lines
from moundwork.llm.main_text import composed_pages, extract_main_text, train_extractor
from moundwork.llm.packing import SEQUENCE_TOKENS, pack_documents
from moundwork.llm.pii import RECOGNIZERS, find_pii
from moundwork.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from moundwork.llm.quality_rules import evaluate_documents
from moundwork.llm.simhash import find_near_duplicate_groups
from moundwork.llm.support.vocabularies import vocabulary_path
from moundwork.llm.token_counts import count_tokens

PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the evaluation holdout set (one third of the ids)."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the classifier on ``docs`` and the labels in ``data_dir``, excluding the holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_model(docs, labels.filter(~is_held_out()))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and add a checksum of each chunk's token ids."""
    vocab_path = vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    return pack_documents(docs, vocab_path, end_id=END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a hash of its cleaned text."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = sha2(coalesce("text", lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, maximum coverage and spans as ``license:start:end``."""
    matches = col("license_matches")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size(matches).cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        coalesce(array_max(matches["coverage"]), lit(0.0)).alias("coverage"),
        _format_spans(matches, "license").alias("spans"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the base PII kinds."""
    spans = col("pii_spans")
    base_kinds = [recognizer.kind for recognizer in RECOGNIZERS if recognizer.base]

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(_format_spans(filter_spans(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans, "kind").alias("spans"),
        coalesce(array_max(spans["score"]), lit(0.0)).alias("max_score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source thresholds."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    model = train_extractor(composed_pages(spark))
    pages = extract_main_text(read_table(spark, data_dir, "pages"), model)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    vocab_path = vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    return count_tokens(read_table(spark, data_dir, "documents"), vocab_path).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlaps = col("overlaps")
    return find_benchmark_overlaps(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size(overlaps).cast("long").alias("n_items"),
        array_join(overlaps["item_id"].cast("array<string>"), ",").alias("items"),
        coalesce(array_max(overlaps["matched_words"]), lit(0)).alias("matched_words"),
        coalesce(array_max(overlaps["coverage"]), lit(0.0)).alias("coverage"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = transform(
        spans,
        lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return array_join(formatted, ",")

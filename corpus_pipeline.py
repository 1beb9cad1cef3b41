"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from moundwork.llm.decontamination import drop_contaminated
from moundwork.llm.line_dedup import drop_repeated_lines
from moundwork.llm.quality_classifier import drop_low_quality
from moundwork.llm.queries import pack_with_checksums, fit_quality_model, read_table
from moundwork.llm.simhash import drop_near_duplicates
from moundwork.storage.workspace import materialize, release, temporary_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents and drop low-quality documents."""
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines repeated across many documents and recompute ``n_chars``."""
    cleaned = drop_repeated_lines(docs, with_counts=False)
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into full training sequences, returning the segments and their token ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor never
    recomputes an earlier stage. A stage's intermediate data is deleted as soon as its output is
    written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_steps(spark) as retain:
            result = retain(materialize(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs

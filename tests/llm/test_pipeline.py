import zlib
from pathlib import Path

import pytest

import corpus_pipeline
from moundwork.llm.queries import PACKING_VOCABULARY, read_table
from moundwork.llm.support.vocabularies import load_vocabulary, vocabulary_path
from moundwork.storage.workspace import materialize, get_checkpoint_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

FOOTER = "Follow us for more stories like this one, every day"
QUESTION = generate_text(30, "question")
CLEAN_DOCS = {n: generate_text(300, n) for n in range(60)}
LOW_QUALITY_DOCS = {
    n: generate_text(300, n).replace(" ", "### ") for n in range(100, 130)
}
FOOTER_DOCS = {n: f"{generate_text(300, n)}\n{FOOTER}" for n in range(200, 206)}
# The last document becomes a duplicate only after its footer is removed.
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[1],
    301: CLEAN_DOCS[2].replace("\n", " \n"),
    199: f"{CLEAN_DOCS[3]}\n{FOOTER}",
}
CONTAMINATED_DOCS = {400: f"{generate_text(300, 400)} {QUESTION}"}


def write_input_tables(spark, input_dir, docs_df, labels):
    docs_df.write.parquet(str(input_dir / "documents.parquet"))
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(str(input_dir / "labels.parquet"))
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    docs_df = make_documents(
        spark,
        [
            *(
                CLEAN_DOCS
                | LOW_QUALITY_DOCS
                | FOOTER_DOCS
                | DUPLICATE_DOCS
                | CONTAMINATED_DOCS
            ).items(),
            (5, CLEAN_DOCS[5]),
        ],
    )
    labels = [
        (n, int(n in CLEAN_DOCS)) for n in [*CLEAN_DOCS, *LOW_QUALITY_DOCS][10:-10]
    ]
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).glob("step-*"))
    chunks = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, docs_df, labels)
    ).collect()

    expected_texts = (
        CLEAN_DOCS
        | {n: generate_text(300, n) for n in FOOTER_DOCS}
        | {205: FOOTER_DOCS[205]}
    )
    vocabulary = load_vocabulary(vocabulary_path(PACKING_VOCABULARY))
    token_counts = sorted(
        (chunk.doc_id, chunk.doc_tokens) for chunk in chunks if chunk.start == 0
    )
    assert token_counts == [
        (n, len(vocabulary.ids(text)) + 1) for n, text in expected_texts.items()
    ]
    assert all(zlib.crc32(chunk.ids) == chunk.ids_crc32 for chunk in chunks)
    assert (
        len(set(Path(get_checkpoint_dir(spark)).glob("step-*")) - checkpoints_before)
        == 1
    )


@pytest.mark.parametrize(("rows", "survivors"), [(EDGE_CASE_ROWS, 10), ([], 0)])
def test_stages_preserve_schema_for_edge_cases_and_empty_input(
    spark, tmp_path, rows, survivors
):
    input_dir = write_input_tables(
        spark, tmp_path, with_conflicting_columns(make_documents(spark, rows)), []
    )
    docs_df = input_df = read_table(spark, input_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == input_df.dtypes
    assert (
        pack_stage(spark, docs_df, input_dir).filter("start = 0").count() == survivors
    )

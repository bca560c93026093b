"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import random

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests import rows
from tests.llm.test_toxicity import random_toxic_text
from tests.llm.texts import random_text

# Includes extra columns whose names collide with those the operators use internally.
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, n_chars long, score string, n_lines string, row string"
)


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(documents, labels, benchmark):
        document_rows = [
            (doc_id, text, text and len(text), *["mine"] * 3)
            for doc_id, text in documents
        ]
        for name, ddl, records in [
            ("documents", DOCUMENTS_SCHEMA, document_rows),
            ("labels", "doc_id long, toxic int", labels),
            ("benchmark", "item_id long, text string", benchmark),
        ]:
            schema = StructType.fromDDL(ddl)
            row_dicts = (
                dict(zip(schema.names, record, strict=True)) for record in records
            )
            rows.write(tmp_path / f"{name}.parquet", schema, row_dicts)
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_expected_documents(spark, corpus_of, tmp_path):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)]
    texts = {
        doc_id: random_toxic_text(rng) if toxic else random_text(rng, 32)
        for doc_id, toxic in labels
    }
    unique_line = random_text(rng, 30)
    benchmark_text = random_text(rng, 20)
    texts |= {
        1000: texts[1],
        1001: f"{unique_line}\n{texts[2]}!",
        1002: texts[3].replace(" ", "\t"),
        1003: f"{random_text(rng, 30)} {benchmark_text}",
        1004: None,
        None: random_text(rng, 30),
    }
    corpus_dir = corpus_of(
        [*texts.items(), (5, texts[5])], labels, [(1, benchmark_text)]
    )

    docs_df, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        removed_ids[name] = {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs_df.collect()
        }
        if name != "byte_bpe":
            assert docs_df.schema == input_df.schema
            assert docs_df.filter(
                "n_chars != length(text) OR score != 'mine'"
            ).isEmpty()

    assert removed_ids == {
        "toxicity": set(range(0, 300, 4)),
        "line_dedup": {1000},
        "simhash_near_dedup": {1002},
        "benchmark_decontamination": {1003},
        "byte_bpe": set(),
    }
    decoded = {row.doc_id: row.text for row in docs_df.collect()}
    assert docs_df.count() == len(decoded)
    assert decoded.items() <= (texts | {1001: unique_line, 1004: ""}).items()


def test_pipeline_handles_empty_corpus(spark, corpus_of):
    result_df = corpus_pipeline.run(spark, corpus_of([], [], []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "ids", "n_tokens", "text"],
        0,
    )

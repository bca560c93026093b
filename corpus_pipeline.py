"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except tokenization preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from lakeproducts.llm import bpe, corpus
from lakeproducts.llm.decontamination import decontaminate
from lakeproducts.llm.line_dedup import dedup_lines
from lakeproducts.llm.simhash import drop_near_duplicates
from lakeproducts.llm.toxicity import drop_toxic, train_toxicity
from lakeproducts.storage.scratch import create_scratch_folder, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop the documents it flags."""
    model = train_toxicity(docs, corpus.read_training_labels(spark, sf_dir))
    return drop_toxic(docs, model, corpus.TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and update `n_chars`. Drop a document only if all its lines are removed."""
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    deduped_df = dedup_lines(packed_df).filter(
        "n_lines = 0 OR n_lines_removed < n_lines"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the corpus benchmark."""
    return decontaminate(docs, corpus.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents, returning `doc_id`, token `ids`, `n_tokens` and the decoded `text`."""
    return bpe.encode(
        docs, corpus.load_multilingual_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    scratch_dir = create_scratch_folder(spark)
    previous_result = None
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir), scratch_dir)
        if previous_result:
            previous_result.folder.discard()
        docs, previous_result = result.rows, result
    return docs

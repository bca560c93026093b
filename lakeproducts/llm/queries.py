"""Queries that run each operator on a full corpus table, reporting large outputs as hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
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

from lakeproducts.llm import bpe, corpus
from lakeproducts.llm.chat import render_chatml_per_participant
from lakeproducts.llm.corpus import read_table
from lakeproducts.llm.decontamination import find_contamination
from lakeproducts.llm.frames import text_or_empty
from lakeproducts.llm.line_dedup import dedup_lines
from lakeproducts.llm.neighbour_graph import build_graph
from lakeproducts.llm.neighbour_search import search_graph
from lakeproducts.llm.pii import find_pii, label_by_rules, train_pii_tagger
from lakeproducts.llm.pii_rules import KINDS
from lakeproducts.llm.sharding import assign_shards, record_size
from lakeproducts.llm.simhash import group_near_duplicates
from lakeproducts.llm.suffix_dedup import remove_duplicate_substrings
from lakeproducts.llm.toxicity import score_toxicity, train_toxicity


def suffix_array_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarise the result per document."""
    docs = read_table(spark, corpus_dir, "documents")
    docs_with_size = docs.withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("long")
    )
    return remove_duplicate_substrings(docs_with_size, length=400).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    docs = read_table(spark, corpus_dir, "documents")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_lines_removed", "text")


def byte_bpe(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded bytes."""
    docs = read_table(spark, corpus_dir, "documents")
    return bpe.encode(
        docs, corpus.load_multilingual_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and a hash of the matched items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("items").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_near_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    grouped = group_near_duplicates(read_table(spark, corpus_dir, "documents"))
    return grouped.select("doc_id", fingerprint, "component_id")


def sharding(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents, in id order, to slots in 24 shards of roughly equal byte size."""
    manifest = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return assign_shards(manifest, 24, col("size"), manifest.columns).select(
        *manifest.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, corpus_dir, "documents")
    model = train_toxicity(docs, corpus.read_training_labels(spark, corpus_dir))
    predicted = (col("score") >= corpus.TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For each embedding with an id divisible by 50, find the five nearest other embeddings."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return search_graph(build_graph(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def pii_detection(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a hash of the rule-based matches."""
    docs = read_table(spark, corpus_dir, "documents")
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_matches(kind: str) -> Column:
        matches = F.filter(rule_spans, lambda span: span["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["stop"])
        )
        return array_join(parts, ",")

    return find_pii(docs, train_pii_tagger(label_by_rules(docs))).select(
        "doc_id",
        *map(count_rule_matches, KINDS),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def chat_formatting(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Render each conversation as one ChatML training example per participant, with loss masks."""
    return render_chatml_per_participant(read_table(spark, corpus_dir, "conversations"))

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from lakeproducts.llm.sharding import assign_shards, record_size, write_shards


def collect_shard_assignments(docs_df, num_shards):
    return (
        assign_shards(docs_df, num_shards, record_size(), ["doc_id"])
        .orderBy("shard", "slot")
        .collect()
    )


def assert_balanced_and_gapless(rows, num_shards):
    target_size = sum(row.size for row in rows) / num_shards
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - target_size) <= max(
            row.size for row in rows
        )


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_shard_assignment_matches_global_prefix_sum(documents, settings, partitions):
    settings({"spark.sql.shuffle.partitions": partitions})
    rng = random.Random(0)
    texts = [None, "", *("é" * rng.choice([1, 20, 900]) for _ in range(500))]
    sizes = [len((text or "").encode()) + 8 for text in texts]
    rows = collect_shard_assignments(documents(texts), 24)
    assert [(row.doc_id, row.size, row.shard) for row in rows] == [
        (doc_id, size, (2 * sum(sizes[:doc_id]) + size) * 24 // (2 * sum(sizes)))
        for doc_id, size in enumerate(sizes)
    ]
    assert_balanced_and_gapless(rows, 24)


def test_assigns_slots_to_null_and_duplicate_ids_and_preserves_other_columns(documents):
    docs_df = documents(["same"] * 90, [None] * 30 + [1] * 60)
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("row", "offset", "_range", "Shard")}
    )
    rows = collect_shard_assignments(docs_df, 9)
    assert [row.doc_id for row in rows] == [None] * 30 + [1] * 60
    assert Counter((row.shard, row.offset) for row in rows) == {
        (shard, "mine"): 10 for shard in range(9)
    }
    assert_balanced_and_gapless(rows, 9)


def test_oversized_document_leaves_adjacent_shards_empty(documents):
    rows = collect_shard_assignments(documents(["a", "b" * 1_000_000, "c"]), 5)
    assert [(row.shard, row.slot) for row in rows] == [(0, 0), (2, 0), (4, 0)]


def test_write_shards_preserves_document_order(spark, documents, tmp_path):
    texts = [f"text {doc_id:02}" for doc_id in range(40)]
    write_shards(documents(texts), str(tmp_path / "shards"), 4)
    for shard in range(4):
        rows = (
            spark.read.parquet(f"{tmp_path}/shards/shard={shard}")
            .orderBy("slot")
            .collect()
        )
        assert [row.text for row in rows] == texts[10 * shard : 10 * shard + 10]


def test_no_documents(documents):
    assert collect_shard_assignments(documents([]), 3) == []

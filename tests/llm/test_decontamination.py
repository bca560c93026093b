import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from lakeproducts.llm.decontamination import (
    FILTER_SLOTS,
    decontaminate,
    find_contamination,
)
from tests.llm.texts import random_text, words


@pytest.fixture
def benchmark_of(spark):
    return lambda items: spark.createDataFrame(list(items), "item_id long, text string")


def split_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text, items):
    doc_words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    ngram_index = {}
    for item_id, item in items:
        item = split_words(item)
        for start in range(max(len(item) - 12, 1) if item else 0):
            ngram_index.setdefault(item[start : start + 13], set()).add(item_id)
    for size in set(map(len, ngram_index)):
        for start in range(len(doc_words) - size + 1):
            if ids := ngram_index.get(doc_words[start : start + size]):
                hit_positions.update(range(start, start + size))
                matched_ids |= ids - {None}
    return (
        len(doc_words),
        sorted(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "slots"),
    [("10m", FILTER_SLOTS), ("-1", FILTER_SLOTS), ("-1", 1)],
)
def test_matches_brute_force_ngram_search(
    documents, benchmark_of, settings, monkeypatch, broadcast_bytes, slots
):
    """A single-slot Bloom filter simulates saturation by a very large benchmark."""
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    monkeypatch.setattr("lakeproducts.llm.decontamination.FILTER_SLOTS", slots)
    rng = random.Random(0)
    passages = [words(rng, size) for size in [*range(1, 16), 30, 60]]
    passages += [["la"] * 15, rng.choices(["yes", "no"], k=40)]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [
        items[16],
        (100, items[16][1]),
        (None, "nameless item"),
        (101, None),
        (102, " ?! "),
    ]

    texts = [None, "", "la " * 50, "A nameless_ITEM."]
    texts.append(" ".join(rng.choices(["yes", "no"], k=3000)))
    for passage in passages * 3:
        excerpt = passage[rng.randint(0, 1) : len(passage) - rng.randint(0, 1)]
        padding = [words(rng, rng.choice([0, 3, 200])) for _ in range(2)]
        texts.append(
            rng.choice([" ", ",\n", "--"]).join([*padding[0], *excerpt, *padding[1]])
        )
    texts += [items[16][1].upper(), f"{random_text(rng, 30_000)} {items[15][1]}"]

    result = find_contamination(documents(texts), benchmark_of(items)).orderBy("doc_id")
    rows = result.select("n_words", "hit_words", "items", "contaminated").collect()
    assert list(map(tuple, rows)) == [
        brute_force_contamination(text, items) for text in texts
    ]


@pytest.mark.parametrize("block_words", [1, 16])
def test_finds_ngrams_across_block_boundaries(
    documents, benchmark_of, monkeypatch, block_words
):
    monkeypatch.setattr("lakeproducts.llm.decontamination.BLOCK_WORDS", block_words)
    rng = random.Random(2)
    items = [(size, random_text(rng, size)) for size in (1, 3, 12, 13, 20)]
    texts = [
        f"{'x ' * offset}{item}{' y' * (offset % 3)}"
        for _, item in items
        for offset in range(34)
    ]
    result = find_contamination(documents(texts), benchmark_of(items)).orderBy("doc_id")
    rows = result.select("n_words", "hit_words", "items", "contaminated").collect()
    assert list(map(tuple, rows)) == [
        brute_force_contamination(text, items) for text in texts
    ]


def test_drops_documents_at_five_percent_overlap_and_preserves_other_rows(
    documents, benchmark_of
):
    item = " ".join("abcdefghijklm")
    texts = [item + " x" * 247, item + " x" * 248, item + " x" * 248, None]
    docs = documents(texts, [1, 2, 2, None])
    docs = docs.withColumns(
        {name: lit("mine") for name in ("contaminated", "row", "doc")}
    )
    clean_df = decontaminate(docs, benchmark_of([(1, item)]))
    assert clean_df.columns == docs.columns
    assert Counter((row.doc_id, row.contaminated) for row in clean_df.collect()) == {
        (2, "mine"): 2,
        (None, "mine"): 1,
    }


def test_finds_frequent_passage_in_every_matching_document(
    documents, benchmark_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    item = random_text(rng, 15)
    texts = [f"{random_text(rng, 20)} {'' if i % 3 else item}" for i in range(4500)]
    matched_df = find_contamination(documents(texts), benchmark_of([(1, item)])).filter(
        "n_hit > 0"
    )
    assert dict(matched_df.select("doc_id", "n_hit").collect()) == dict.fromkeys(
        range(0, 4500, 3), 15
    )


def test_handles_empty_tables(documents, benchmark_of):
    assert (
        find_contamination(documents([]), benchmark_of([(1, "word")])).collect() == []
    )
    [row] = find_contamination(documents(["two words"]), benchmark_of([])).collect()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)

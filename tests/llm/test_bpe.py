import random
import sys
from collections import Counter

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lakeproducts.llm import bpe, corpus
from tests.llm.texts import random_text

EDGE_CASE_TEXTS = [
    "",
    " ",
    "it's  they'LL 12345 ²³ \t\r\n\n  x \x00\x1c\x85\xa0  ",
    "<|endoftext|>",
    "👩‍👩‍👧 日本語のテキスト مرحبا",
    "a" * 30_000,
    " " * 5_000 + "end",
]


@pytest.fixture(scope="module")
def vocabulary():
    return corpus.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@given(word=st.text("aeinrsté語", min_size=1, max_size=40))
def test_merge_word_matches_tiktoken(vocabulary, library, word):
    assert bpe.merge_word(word.encode(), vocabulary.ranks) == library.encode_ordinary(
        word
    )


@pytest.mark.parametrize("block_bytes", [1, bpe.BLOCK_BYTES])
def test_token_ids_match_tiktoken_and_round_trip(
    documents, settings, vocabulary, library, block_bytes
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        random_text(rng, 400_000),
        *(random_text(rng, size) for size in range(40)),
    ]
    encoded_df = bpe.encode(documents(texts), vocabulary, block_bytes, round_trip=True)
    decoded_df = bpe.decode(
        encoded_df.withColumnRenamed("decoded", "at_once"), vocabulary
    )
    columns = decoded_df.toArrow().sort_by("doc_id").to_pydict()
    assert columns["ids"] == [library.encode_ordinary(text or "") for text in texts]
    assert (
        columns["decoded"]
        == columns["at_once"]
        == [(text or "").encode() for text in texts]
    )


def test_pretokenization_matches_tiktoken_across_code_points(
    documents, vocabulary, library
):
    """The apostrophe groups with a preceding symbol, but with the "s" after a letter or digit."""
    code_points = [*range(0xD800), *range(0xE000, 0x40000), sys.maxunicode]
    texts = [
        "'s".join(map(chr, code_points[start : start + 256]))
        for start in range(0, len(code_points), 256)
    ]
    encoded = bpe.encode(documents(texts), vocabulary).toArrow().sort_by("doc_id")
    pairs = zip(texts, encoded["ids"].to_pylist(), strict=True)
    assert [
        hex(ord(text[0])) for text, ids in pairs if ids != library.encode_ordinary(text)
    ] == []


def test_encodes_every_row_regardless_of_id_or_extra_columns(
    documents, vocabulary, library
):
    docs = documents(["one", "one", "two", "three"], [1, 1, 1, None])
    docs = docs.withColumns({name: lit("mine") for name in ("ids", "block", "words")})
    rows = bpe.encode(docs, vocabulary).collect()
    assert Counter((row.doc_id, library.decode(row.ids)) for row in rows) == {
        (1, "one"): 2,
        (1, "two"): 1,
        (None, "three"): 1,
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(documents, vocabulary, texts):
    rows = bpe.decode(bpe.encode(documents(texts), vocabulary), vocabulary).collect()
    assert [(row.ids, row.decoded) for row in rows] == [([], b"")] * len(texts)


def test_out_of_vocabulary_ids_decode_to_null(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    rows = [
        ([valid_id],),
        (None,),
        ([valid_id, None],),
        ([-1],),
        ([len(vocabulary.ranks)],),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "ids array<int>").coalesce(1), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"a",
        None,
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})

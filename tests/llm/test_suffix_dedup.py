import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lakeproducts.llm.deep_shallow import common_prefix_length, argsort_suffixes
from lakeproducts.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.texts import apply_random_edit, random_text

SUFFIXES = st.lists(st.text("\0ab", max_size=20).map(str.encode), max_size=40)


def brute_force_substring_dedup(texts, length):
    """Yield each text's removed ranges and remaining bytes by counting every `length`-byte window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        doc[i : i + length] for doc in encoded for i in range(len(doc) - length + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        kept_bytes = bytes(
            byte
            for byte, masked in zip(data, duplicate_mask, strict=True)
            if not masked
        )
        yield [match.span() for match in re.finditer(b"x+", duplicate_mask)], kept_bytes


def found(docs_df, **options):
    rows = remove_duplicate_substrings(docs_df, **options).orderBy("doc_id").collect()
    return [
        ([tuple(span) for span in row.removed], bytes(row.kept_bytes)) for row in rows
    ]


@given(
    SUFFIXES,
    st.sampled_from([0, 8, 32]),
    st.sampled_from([b"", b"long common start " * 3]),
)
def test_sorts_suffixes_lexicographically(suffixes, shallow_depth, prefix):
    suffixes = [prefix + suffix for suffix in suffixes]
    order = argsort_suffixes(suffixes, shallow_depth)
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[index] for index in order] == sorted(suffixes)


@given(st.binary(max_size=6), st.binary(max_size=6), st.binary(max_size=20))
def test_common_prefix_length(left, right, prefix):
    pair = [prefix + left, prefix + right]
    assert common_prefix_length(*pair) == len(os.path.commonprefix(pair))


@pytest.mark.parametrize(
    ("length", "bucket_limit"), [(24, 1024), (50, 2), (400, 1024), (400, 2)]
)
def test_substring_dedup_matches_brute_force(documents, length, bucket_limit):
    rng = random.Random(length)
    passage = random_text(rng, 250)
    spans = [sorted(rng.sample(range(len(passage)), 2)) for _ in range(25)]
    texts = [
        random_text(rng, 20) + passage[start:stop] + random_text(rng, 90)
        for start, stop in spans
    ]
    texts += [apply_random_edit(rng, text) for text in texts[:8]] + texts[8:10]
    texts += ["".join(rng.choices("ab", [9, 1], k=900)) for _ in range(4)]
    texts += [
        None,
        "",
        "q" * length,
        "r" * (length + 1),
        "xyz" * 2000,
        "short",
        "short",
    ]
    texts += [random_text(rng, 30_000) + passage]
    result = found(documents(texts), length=length, bucket_limit=bucket_limit)
    assert result == list(brute_force_substring_dedup(texts, length))


def test_duplicate_substring_must_reach_min_length_within_one_document(documents):
    rng = random.Random(1)
    long_enough, too_short, split_text = (
        "".join(rng.choices("abcdefgh", k=k)) for k in (400, 399, 400)
    )
    texts = [f"<{long_enough}>", f"[{long_enough}]", f"<{too_short}>", f"[{too_short}]"]
    texts += [split_text[:200], split_text[200:], split_text]
    assert [spans for spans, _ in found(documents(texts))] == [[(1, 401)]] * 2 + [
        []
    ] * 5


def test_drops_partial_utf8_characters_from_text(documents):
    shared = "0123456789abcdefghijklmnopqrstuvwxyz"
    result_df = remove_duplicate_substrings(
        documents([f"A{shared}éB", f"C{shared}èD", None]), 24
    ).orderBy("doc_id")
    assert [(row.text, row.kept_bytes) for row in result_df.collect()] == [
        ("AB", b"A\xa9B"),
        ("CD", b"C\xa8D"),
        (None, b""),
    ]


def test_handles_null_and_duplicate_ids_and_preserves_other_columns(documents):
    rng = random.Random(2)
    duplicate, unique_a, unique_b, unique_c = (random_text(rng, 100) for _ in range(4))
    docs_df = documents(
        [duplicate, duplicate, unique_a, unique_b, unique_c], [1, 1, 1, None, None]
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("doc", "starts", "removed")}
    )
    rows = remove_duplicate_substrings(docs_df).collect()
    assert Counter(
        (row.doc_id, row.text, row.doc, len(row.removed)) for row in rows
    ) == {
        (1, "", "mine", 1): 2,
        (1, unique_a, "mine", 0): 1,
        (None, unique_b, "mine", 0): 1,
        (None, unique_c, "mine", 0): 1,
    }


def test_no_documents(documents):
    assert found(documents([])) == []

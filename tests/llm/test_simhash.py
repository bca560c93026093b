import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lakeproducts.llm import simhash
from lakeproducts.llm.frames import workspace
from tests.llm.texts import apply_random_edit, random_text


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    votes_by_bit = zip(*(f"{value:064b}"[::-1] for value in hashes), strict=True)
    return sum(
        1 << bit
        for bit, votes in enumerate(votes_by_bit)
        if 2 * votes.count("1") > len(votes)
    )


@given(st.text("aAbÉ \t\x0b\x1c\x85\xa0", max_size=40))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.simhash(text.encode(), 3) == to_signed_int64(
        reference_fingerprint(text)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_difference_within_radius_is_excluded_by_some_mask(radius):
    masks = simhash.build_covering_masks(radius)
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 64), (2, 4), (3, 16)])
def test_near_duplicate_pairs_match_brute_force(spark, radius, bucket_limit):
    rng, fingerprints = random.Random(0), set()
    for variable_bits in range(64), range(56, 64), range(0, 64, 7):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(150):
            flipped_bits = rng.sample(variable_bits, rng.randint(0, 3))
            fingerprints.add(
                to_signed_int64(
                    base_fingerprint ^ sum(1 << bit for bit in flipped_bits)
                )
            )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with workspace(spark) as ws:
        actual_pairs = simhash.find_near_duplicate_pairs(
            fingerprints_df, radius, bucket_limit, ws
        ).collect()
    all_pairs = combinations(sorted(fingerprints), 2)
    assert sorted(map(tuple, actual_pairs)) == [
        pair for pair in all_pairs if distance(*pair) <= radius
    ]


def test_near_duplicates_are_grouped_transitively(documents):
    rng, texts = random.Random(1), [None, "", " \n"]
    for num_words in 300, 600, 20_000:
        texts.append(random_text(rng, num_words))
        for _ in range(20):
            texts.append(apply_random_edit(rng, texts[-1]))
    rng.shuffle(texts)
    rows = simhash.group_near_duplicates(documents(texts)).orderBy("doc_id").collect()

    labels = list(range(len(rows)))
    for left, right in combinations(rows, 2):
        if distance(left.fingerprint, right.fingerprint) <= 2:
            min_label, max_label = sorted([labels[left.doc_id], labels[right.doc_id]])
            labels = [min_label if label == max_label else label for label in labels]
    assert [row.component_id for row in rows] == labels
    assert any(
        distance(row.fingerprint, rows[row.component_id].fingerprint) > 2
        for row in rows
    )
    assert {row.fingerprint for row in rows if not (row.text or "").strip()} == {0}


def test_many_exact_duplicates_form_one_group(documents):
    docs_df = documents(["something else entirely"] + ["one text for all"] * 3000)
    rows = simhash.group_near_duplicates(docs_df).collect()
    assert Counter(row.component_id for row in rows) == {0: 1, 1: 3000}


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(documents):
    texts = ["a b c", "A b c", "a b c", "a b c", "d e f", "g h i", "g h i"]
    docs_df = documents(texts, [None, 7, 5, 5, 5, None, None])
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("fingerprint", "doc", "row")}
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(
        [(5, "a b c", "mine"), (5, "d e f", "mine"), (None, "g h i", "mine")]
    )
    grouped_rows = simhash.group_near_duplicates(docs_df).collect()
    assert Counter(row.component_id for row in grouped_rows) == {5: 5, None: 2}


def test_no_documents(documents):
    assert simhash.group_near_duplicates(documents([])).collect() == []

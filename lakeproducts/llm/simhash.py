"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016): any two
fingerprints within the Hamming radius collide under at least one mask, so no pair is missed.
"""

from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from lakeproducts.llm.batches import text_udf
from lakeproducts.llm.frames import (
    document_key,
    text_or_empty,
    join_document_results,
    workspace,
)
from lakeproducts.operators.components import connected_components
from lakeproducts.operators.skew import build_skew_aware_lookup, salted_join
from lakeproducts.storage.files import Location
from lakeproducts.storage.scratch import MaterializedResult, materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_RADIUS = 4

_BUCKET_KEYS = ["mask", "masked"]
_SHINGLES_PER_BATCH = 2**16


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_limit: int = 64
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest `doc_id` in its group.

    Groups are connected components of fingerprints within Hamming distance `radius`. Null texts
    and texts without words have fingerprint zero and are matched normally. Rows with null ids are
    matched too, but `component_id` is null only if every id in the component is. Duplicate rows
    each get a result. `bucket_limit` caps the number of fingerprints compared per bucket and does
    not affect results.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, radius, bucket_limit)
    return join_document_results(
        docs,
        groups.join_side(),
        lambda result: {
            "fingerprint": result["fingerprint"],
            "component_id": result["first"]["id"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_limit: int = 64
) -> DataFrame:
    """Keep exactly one row, with the smallest `doc_id`, per `group_near_duplicates` group."""
    groups = _assign_duplicate_groups(docs, shingle_words, radius, bucket_limit)
    return (
        docs.select(document_key(), struct("*").alias("row"))
        .join(groups.join_side().filter("doc = first").select("doc"), "doc")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build signed masks extending `fixed_mask` so that some mask excludes any `radius` free bits.

    Each free bit is labelled with a vector of `radius` + 1 bits. A mask contains the bits whose
    label has an odd dot product with the mask's vector. Coverage holds because any `radius` labels
    share a nonzero orthogonal vector over GF(2).
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_values = [
        *(1 << i for i in range(FINGERPRINT_BITS - 1)),
        -1 << (FINGERPRINT_BITS - 1),
    ]
    labelled_bits = list(
        zip((bit for bit in bit_values if not bit & fixed_mask), cycle(vectors))
    )
    return [
        fixed_mask
        | sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_near_duplicate_pairs(
    fingerprints: DataFrame, radius: int, bucket_limit: int, work_dir: Location
) -> DataFrame:
    """Find the pairs `a` < `b` of distinct `fingerprint` values within Hamming distance `radius`.

    Buckets larger than `bucket_limit` are split before comparison, using covering masks over their
    remaining free bits. Each iteration fixes more bits, so all buckets eventually fit the limit.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_limit < 2**radius:
        raise ValueError(
            f"the radius is 0 to {MAX_RADIUS}, and a bucket holds at least 2**radius"
        )
    pending = fingerprints.select("fingerprint", lit(0).alias("fixed"))
    masks = [0]
    pair_dfs = []
    while masks:
        hash_tables = _build_hash_tables(pending, masks, radius)
        bucket_sizes = hash_tables.groupBy(*_BUCKET_KEYS).count().filter("count > 1")
        is_oversized = col("count") > bucket_limit
        oversized_masks = collect_set(when(is_oversized, col("mask")))
        size_lookup = build_skew_aware_lookup(
            bucket_sizes, _BUCKET_KEYS, "count", work_dir, masks=oversized_masks
        )
        candidates = size_lookup.joined_to(hash_tables)
        masks = size_lookup.written.measures["masks"]
        pair_dfs.append(
            _compare_within_buckets(candidates.filter(~is_oversized), radius)
        )
        if masks:
            oversized = candidates.filter(is_oversized).selectExpr(
                "fingerprint", "mask AS fixed"
            )
            pending = materialize(oversized.distinct(), work_dir).rows
    return reduce(DataFrame.union, pair_dfs).distinct()


def _build_hash_tables(
    fingerprints: DataFrame, fixed_masks: list[int], radius: int
) -> DataFrame:
    """Bucket each fingerprint under every covering mask that extends its `fixed` mask."""
    families = {
        fixed: set(build_covering_masks(radius, fixed)) for fixed in fixed_masks
    }
    entries = (
        f"{fixed}, array({', '.join(map(str, masks))})"
        for fixed, masks in families.items()
    )
    family = expr(f"map({', '.join(entries)})").cast("map<long, array<long>>")[
        col("fixed")
    ]
    hash_tables = fingerprints.select("fingerprint", explode(family).alias("mask"))

    # Different masks can share an extension; deduplicate so a fingerprint counts once per mask.
    if len(set().union(*families.values())) < sum(map(len, families.values())):
        hash_tables = hash_tables.distinct()
    return hash_tables.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))


def _compare_within_buckets(hash_tables: DataFrame, radius: int) -> DataFrame:
    def is_matching_pair(other: Column) -> Column:
        return (col("a") < other) & (bit_count(col("a").bitwiseXOR(other)) <= radius)

    return (
        hash_tables.groupBy(*_BUCKET_KEYS)
        .agg(collect_list("fingerprint").alias("members"))
        .select("members", explode("members").alias("a"))
        .select("a", explode(F.filter("members", is_matching_pair)).alias("b"))
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_limit: int
) -> MaterializedResult:
    """Map each distinct `doc` to its `fingerprint` and its group's canonical document, `first`."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    simhash_udf = text_udf(partial(simhash, shingle_words=shingle_words), "long")
    hashed = docs.select(
        document_key(), simhash_udf(text_or_empty().cast("binary")).alias("fingerprint")
    )
    sort_key = struct(isnull("doc.id").alias("unnamed"), "doc")
    with workspace(docs.sparkSession) as work_dir:
        doc_fingerprints = materialize(hashed.distinct(), work_dir).rows
        fingerprint_stats = doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), count("*").alias("copies")
        )
        stats_lookup = build_skew_aware_lookup(
            fingerprint_stats, ["fingerprint"], "copies", work_dir
        )
        fingerprints = stats_lookup.written.rows
        edges = materialize(
            find_near_duplicate_pairs(fingerprints, radius, bucket_limit, work_dir),
            work_dir,
        ).rows

        components = connected_components(edges).toDF("fingerprint", "component")
        members = materialize(
            fingerprints.join(components, "fingerprint"), work_dir
        ).rows
        min_ranks = members.groupBy("component").agg(F.min("rank").alias("leader"))
        canonical_ranks = salted_join(members, min_ranks, ["component"]).select(
            "fingerprint", "leader"
        )
        canonical_docs = fingerprints.join(
            canonical_ranks, "fingerprint", "left"
        ).select("fingerprint", coalesce("leader", "rank")["doc"].alias("first"))
        return materialize(
            salted_join(
                doc_fingerprints, canonical_docs, ["fingerprint"], hot=stats_lookup.hot
            )
        )

"""Exact substring deduplication of long repeated byte strings using sparse suffix arrays.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the position
near its start whose bytes have the lowest hash, so equal windows have their anchor at the same
offset. Consecutive windows that share an anchor form a *segment*, and all of them contain its
*core*, a fixed-length substring starting at the anchor.

Only the suffixes at anchors are sorted, forwards and backwards, bucketed by core. Two windows are
equal if and only if their suffixes match far enough in both directions, as determined by the
longest common prefix (LCP) of adjacent entries in the two suffix arrays. Every stage reports unique
windows, which have exactly one location, so results are never joined back to the many occurrences
of a frequent window.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)

from lakeproducts.llm.batches import iter_chunk_slices, text_udf
from lakeproducts.llm.deep_shallow import common_prefix_length, argsort_suffixes
from lakeproducts.llm.frames import (
    document_key,
    let,
    text_or_empty,
    join_document_results,
    workspace,
)
from lakeproducts.operators.skew import build_skew_aware_lookup
from lakeproducts.storage.files import Location
from lakeproducts.storage.scratch import materialize

MIN_DUPLICATE_LENGTH = 24

_MAX_SPREAD = 256
_FINER_SPREADS = (16, 1)
_SUFFIXES_PER_BATCH = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


def remove_duplicate_substrings(
    docs_df: DataFrame, length: int = 400, bucket_limit: int = 1024
) -> DataFrame:
    """Remove from `text` every UTF-8 byte covered by a repeated substring of `length` bytes.

    All occurrences are removed, within or across documents, including overlapping ones. Substrings
    never span documents, and duplicate rows count as separate occurrences. Adds `removed`, the
    maximal removed byte ranges (`start`, `stop`) of the input, and `kept_bytes`, the remaining
    bytes. `text` becomes `kept_bytes` without any partial characters left at range boundaries.
    Null text stays null and has empty `kept_bytes`.

    `bucket_limit` bounds the number of suffixes sorted together and does not affect results.
    """
    if length < MIN_DUPLICATE_LENGTH:
        raise ValueError(f"repeats have at least {MIN_DUPLICATE_LENGTH} bytes")
    texts_df = docs_df.select(document_key(), col("text").cast("binary"))
    texts_df = texts_df.filter(F.length("text") >= length)
    with workspace(docs_df.sparkSession) as scratch_dir:
        singleton_runs = materialize(
            _merge_adjacent_runs(_find_singleton_segments(texts_df, length)),
            scratch_dir,
        )
        segments_df = _extract_candidate_segments(
            texts_df.join(singleton_runs.join_side(), "doc", "left"), length
        )
        bucketed_df = _split_oversized_buckets(
            segments_df, length, bucket_limit, scratch_dir
        )
        suffix_runs_df = _find_unique_runs_by_sorting(bucketed_df, length)
        singleton_runs_df = singleton_runs.rows.select(
            "doc", inline(arrays_zip("starts", "stops"))
        )
        unique_runs = materialize(
            _merge_adjacent_runs(suffix_runs_df.union(singleton_runs_df))
        )
    return join_document_results(
        docs_df,
        unique_runs.join_side(),
        partial(_deduplicated_text_columns, length=length),
    )


def _anchor_spread(length: int) -> int:
    """Return the number of leading positions in a window that are anchor candidates."""
    return min(_MAX_SPREAD, 2 * length // 3)


def _iter_segments(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Iterate over segments as (start window, exclusive stop window, anchor, core hash) tuples."""
    spread = _anchor_spread(length)
    num_windows = len(text) - length + 1
    ngrams = np.ndarray(num_windows + spread - 1, "<u8", text, strides=1)
    minimizers = ngrams * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered = 1
    while covered < spread:
        step = min(covered, spread - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    starts = [0, *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()]
    anchors = (minimizers[starts] & _POSITION_MASK).tolist()
    core_length = length - spread + 1
    core_hashes = (
        xxhash.xxh3_64_intdigest(text[anchor : anchor + core_length]) - 2**63
        for anchor in anchors
    )
    return zip(starts, [*starts[1:], num_windows], anchors, core_hashes, strict=True)


def _find_singleton_segments(texts_df: DataFrame, length: int) -> DataFrame:
    """Return the window ranges (`start`, `stop`) of segments whose core hash occurs only once."""

    def extract_cores(text: bytes) -> list[tuple]:
        cores_by_hash: dict[int, tuple] = {}
        for start, stop, _, core_hash in _iter_segments(text, length):
            cores_by_hash[core_hash] = (
                core_hash,
                1 + (core_hash in cores_by_hash),
                start,
                stop,
            )
        return list(cores_by_hash.values())

    cores_udf = text_udf(
        extract_cores, "array<struct<core: long, copies: int, start: int, stop: int>>"
    )
    doc_key = struct(F.min("doc.id").alias("id"), F.min("doc.digest").alias("digest"))
    bounds = (F.min(name).alias(name) for name in ("start", "stop"))
    return (
        texts_df.select("doc", inline_outer(cores_udf("text")))
        .groupBy("core")
        .agg(F.sum("copies").alias("copies"), doc_key.alias("doc"), *bounds)
        .filter("copies = 1")
    )


def _merge_adjacent_runs(runs_df: DataFrame) -> DataFrame:
    """Merge each document's adjacent window runs into sorted `starts` and `stops` arrays."""
    starts = collect_list("start")
    stops = collect_list("stop")
    return runs_df.groupBy("doc").agg(
        sort_array(array_except(starts, stops)).alias("starts"),
        sort_array(array_except(stops, starts)).alias("stops"),
    )


def _extract_candidate_segments(texts_df: DataFrame, length: int) -> DataFrame:
    """Extract the segments between known unique runs, as `bytes` with the anchor at offset `lead`."""

    def extract_segments(
        text: bytes, starts: list[int] | None, stops: list[int] | None
    ) -> list[tuple]:
        segments_by_bytes: dict[bytes, tuple] = {}
        num_windows = len(text) - length + 1
        for gap_start, gap_stop in zip(
            [0, *(stops or [])], [*(starts or []), num_windows], strict=True
        ):
            if gap_start == gap_stop:
                continue
            gap_bytes = text[gap_start : gap_stop + length - 1]
            for start, stop, anchor, core_hash in _iter_segments(gap_bytes, length):
                data = gap_bytes[start : stop + length - 1]
                segments_by_bytes[data] = (
                    core_hash,
                    anchor - start,
                    data,
                    1 + (data in segments_by_bytes),
                    gap_start + start,
                )
        return list(segments_by_bytes.values())

    segments_udf = text_udf(
        extract_segments,
        "array<struct<bucket: long, lead: int, bytes: binary, copies: long, start: int>>",
    )
    segments_df = texts_df.select(
        "doc", inline_outer(segments_udf("text", "starts", "stops"))
    )
    return segments_df.filter(isnotnull("bucket"))


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Deduplicate segments and sum `copies`. `doc` and `start` are meaningful only if `copies` is 1."""
    doc_key = struct(F.min("doc.id").alias("id"), F.min("doc.digest").alias("digest"))
    return segments_df.groupBy("bucket", "lead", "bytes").agg(
        F.sum("copies").alias("copies"),
        doc_key.alias("doc"),
        F.min("start").alias("start"),
    )


def _split_oversized_buckets(
    segments_df: DataFrame, length: int, limit: int, scratch_dir: Location
) -> DataFrame:
    """Deduplicate segments and split buckets larger than `limit` by rebucketing on longer cores."""
    completed_dfs = []
    for spread in _FINER_SPREADS:
        segments_df = materialize(_deduplicate_segments(segments_df), scratch_dir).rows
        oversized_df = (
            segments_df.groupBy("bucket").count().filter(col("count") > limit)
        )
        oversized_lookup = build_skew_aware_lookup(
            oversized_df, ["bucket"], "count", scratch_dir
        )
        if not oversized_lookup.written.row_count:
            return reduce(DataFrame.unionByName, completed_dfs, segments_df)
        completed_dfs.append(oversized_lookup.joined_to(segments_df, "left_anti"))
        segments_df = _subdivide_segments(
            oversized_lookup.joined_to(segments_df, "left_semi"), length, spread
        )
    return reduce(
        DataFrame.unionByName, completed_dfs, _deduplicate_segments(segments_df)
    )


def _subdivide_segments(segments_df: DataFrame, length: int, spread: int) -> DataFrame:
    """Split segments every `spread` offsets from the anchor, giving each part a new anchor and longer core."""
    lead, offset = col("lead"), col("offset")
    last_lead = lead - (F.length("bytes") - length)
    offsets = sequence(last_lead - last_lead % spread, lead, lit(spread))
    max_lead = least(lead, offset + spread - 1)
    min_lead = greatest(last_lead, offset)
    core = substring("bytes", lead - offset + 1, length - spread + 1)
    return segments_df.withColumn("offset", explode(offsets)).withColumns(
        {
            "bucket": xxhash64("bucket", offset, core),
            "lead": max_lead - offset,
            "bytes": substring(
                "bytes", lead - max_lead + 1, max_lead - min_lead + length
            ),
            "start": col("start") + lead - max_lead,
        }
    )


def _find_unique_runs_by_sorting(segments_df: DataFrame, length: int) -> DataFrame:
    """Return the runs (`start`, `stop`) of windows that occur in no other segment of their bucket."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            for chunk_slice in iter_chunk_slices(
                buckets.value_lengths(), _SUFFIXES_PER_BATCH
            ):
                yield _build_unique_runs_batch(buckets[chunk_slice].flatten(), length)

    members = collect_list(struct("doc", "start", "lead", "bytes", "copies")).alias(
        "members"
    )
    schema = segments_df.select(
        "doc", "start", col("start").alias("stop")
    ).schema.toNullable()
    return (
        segments_df.groupBy("bucket")
        .agg(members, F.min("copies").alias("fewest"))
        .filter("fewest = 1")
        .mapInArrow(sort_buckets, schema)
    )


def _build_unique_runs_batch(segments: pa.StructArray, length: int) -> pa.RecordBatch:
    leads = segments.field("lead").to_numpy()
    segment_bytes = segments.field("bytes").to_pylist()
    bytes_with_leads = list(zip(segment_bytes, leads.tolist(), strict=True))

    # One matrix column per possible distance from a window's start to its anchor, in text order.
    window_leads = np.arange(leads.max(), -1, -1)
    forward_intervals = _compute_lcp_intervals(
        [text[lead:] for text, lead in bytes_with_leads], length - window_leads
    )
    backward_intervals = _compute_lcp_intervals(
        [text[:lead][::-1] for text, lead in bytes_with_leads], window_leads
    )
    window_keys = (window_leads * len(segment_bytes) + forward_intervals) * len(
        segment_bytes
    ) + backward_intervals
    _, key_indices, key_counts = np.unique(
        window_keys.ravel(), return_inverse=True, return_counts=True
    )

    last_leads = leads - (np.fromiter(map(len, segment_bytes), int) - length)
    in_segment = (last_leads[:, None] <= window_leads) & (
        window_leads <= leads[:, None]
    )
    has_single_copy = segments.field("copies").to_numpy()[:, None] == 1
    is_unique = (
        in_segment
        & has_single_copy
        & (key_counts[key_indices] == 1).reshape(window_keys.shape)
    )
    segment_indices, column_indices = np.nonzero(
        np.diff(is_unique, axis=1, prepend=False, append=False)
    )
    boundaries = (
        (segments.field("start").to_numpy() + leads)[segment_indices]
        - window_leads[0]
        + column_indices
    )
    starts, stops = boundaries.astype(np.int32).reshape(-1, 2).T
    doc_keys = segments.field("doc").take(segment_indices[::2])
    return pa.record_batch({"doc": doc_keys, "start": starts, "stop": stops})


def _compute_lcp_intervals(suffixes: Sequence[bytes], depths: np.ndarray) -> np.ndarray:
    """Return an LCP interval ID per suffix and depth. Suffixes that match to that depth share an ID."""
    order = argsort_suffixes(suffixes)
    lcp = np.array(
        [common_prefix_length(suffixes[a], suffixes[b]) for a, b in pairwise(order)],
        int,
    )
    intervals = np.zeros((len(order), len(depths)), np.int64)
    intervals[order[1:]] = np.cumsum(lcp[:, None] < depths, axis=0)
    return intervals


def _non_empty_ranges(starts: Column, stops: Column) -> Column:
    ranges = zip_with(
        starts,
        stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    return F.filter(ranges, lambda bounds: bounds["start"] < bounds["stop"])


def _deduplicated_text_columns(unique: Column, length: int) -> Mapping[str, Column]:
    """Build the output columns, keeping a byte only if every window that covers it is unique."""
    num_bytes = octet_length(text_or_empty())
    starts = transform(
        unique["starts"], lambda start: when(start > 0, start + length - 1).otherwise(0)
    )
    stops = transform(
        unique["stops"],
        lambda stop: when(stop > num_bytes - length, num_bytes).otherwise(stop),
    )
    kept_ranges = when(
        num_bytes < length, _non_empty_ranges(array(lit(0)), array(num_bytes))
    ).otherwise(coalesce(_non_empty_ranges(starts, stops), array()))

    def extract_kept_fragments(data: Column) -> Column:
        return transform(
            kept_ranges,
            lambda bounds: substring(
                data, bounds["start"] + 1, bounds["stop"] - bounds["start"]
            ).cast("string"),
        )

    def trim_partial_characters(fragment: Column) -> Column:
        trimmed = btrim(make_valid_utf8(fragment), lit("\N{REPLACEMENT CHARACTER}"))
        return coalesce(try_validate_utf8(fragment), trimmed)

    fragments = let(text_or_empty().cast("binary"), extract_kept_fragments)
    return {
        "text": when(
            isnotnull("text"),
            array_join(transform(fragments, trim_partial_characters), ""),
        ),
        "kept_bytes": array_join(fragments, "").cast("binary"),
        "removed": _non_empty_ranges(
            concat(array(lit(0)), kept_ranges["stop"]),
            concat(kept_ranges["start"], array(num_bytes)),
        ),
    }

"""Line-level deduplication of exact duplicates and near duplicates (edit distance 1).

Near duplicates are found by a deletion-neighbourhood join (Bocek, Hunt and Stiller, "Fast
similarity search in large dictionaries", 2007): two lines are one edit apart only if deleting a
character from one or both makes them equal.

A line has one deletion variant per character, and almost none of them match another line. They are
pruned in bulk, with no false negatives, by masking a range of characters (a gap): if no other line
has the same prefix and suffix around the gap, no deletion inside it can match. Pruning runs first
on each half of the line, then on smaller segments of the remaining halves.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    left,
    length,
    levenshtein,
    lit,
    min_by,
    overlay,
    posexplode,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from lakeproducts.llm.frames import (
    document_key,
    indices,
    let,
    text_or_empty,
    join_document_results,
    workspace,
)
from lakeproducts.operators.skew import build_skew_aware_lookup
from lakeproducts.storage.files import Location
from lakeproducts.storage.scratch import materialize

# Sentinel tags for insertion/deletion variants. Substitution variants are tagged by position.
_SHORTENED, _INTACT = -1, -2


def dedup_lines(docs: DataFrame, min_near_chars: int = 10) -> DataFrame:
    """Remove from `text` every line within one edit of an earlier line, even a removed one.

    An edit inserts, deletes or replaces a character. Lines shorter than `min_near_chars` must match
    exactly. Lines are ordered by `doc_id`, nulls first, then by position; different texts with the
    same id are ordered by hash. Blank lines are preserved. Adds `n_lines` and `n_lines_removed`,
    which count non-blank lines. Null and empty texts are unchanged. Rows with the same id and text
    are treated as one document and get the same result.
    """
    if min_near_chars < 2:
        raise ValueError("lines of one character are all within one edit of each other")
    with workspace(docs.sparkSession) as work_dir:
        lines = materialize(_find_first_occurrences(docs), work_dir).rows
        near_duplicates = _find_near_duplicate_lines(lines, min_near_chars, work_dir)
        retained_lines = lines.join(near_duplicates, "place", "left_anti").select(
            "place.*"
        )
        positions_by_doc = materialize(
            retained_lines.groupBy("doc").agg(
                collect_list("position").alias("positions")
            )
        )
    return join_document_results(
        docs, positions_by_doc.join_side(), _deduplicated_text_columns
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _has_content(line: Column) -> Column:
    return line.rlike(r"\S")


def _find_first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank `line` with the location (`place`) of its first occurrence."""
    return (
        docs.select(document_key(), "text")
        .select("doc", posexplode(_split_lines()).alias("position", "line"))
        .filter(_has_content(col("line")))
        .groupBy("line")
        .agg(F.min(struct("doc", "position")).alias("place"))
    )


def _find_near_duplicate_lines(
    lines: DataFrame, min_chars: int, work_dir: Location
) -> DataFrame:
    """Return the `place` of each distinct line that is one edit away from an earlier line."""
    lines = lines.withColumns({"chars": length("line"), "handle": xxhash64("line")})
    zero_and_one = explode(array(lit(0), lit(1)))

    # Consider each line both as is and as the longer line of a pair, with one `extra` character.
    halves = lines.withColumn("extra", zero_and_one).withColumn("half", zero_and_one)
    halves = _with_gap_bounds(halves).filter(col("width") >= min_chars)
    hashed_halves = halves.select("handle", "extra", "half", _prefix_suffix_hash())
    matched_halves = _filter_matching_gaps(hashed_halves, work_dir).drop("outside")
    candidate_gaps = materialize(
        _with_gap_bounds(lines.join(matched_halves, "handle")), work_dir
    ).rows

    variants = _generate_deletion_variants(
        _filter_matching_gaps(_split_gaps(candidate_gaps), work_dir)
    )
    earliest_by_key = variants.groupBy(col("offers").alias("seeks")).agg(
        F.min("place").alias("earlier")
    )
    candidate_pairs = (
        variants.join(earliest_by_key, "seeks")
        .filter(col("earlier") < col("place"))
        .groupBy("place", "earlier")
        .agg(F.min("head").alias("head"), min_by("tail", "head").alias("tail"))
    )
    return _verify_candidates(
        candidate_pairs, candidate_gaps.select("place", "line").distinct()
    )


def _with_gap_bounds(halves: DataFrame) -> DataFrame:
    """Add the lengths of the pair's shorter line (`width`), prefix (`head`) and suffix (`tail`)."""
    width = col("chars") - col("extra")
    midpoint = shiftright(width, 1)
    prefix_length = col("half") * midpoint
    suffix_length = (1 - col("half")) * (width - midpoint)
    return halves.withColumns(
        {"width": width, "head": prefix_length, "tail": suffix_length}
    )


def _split_gaps(halves: DataFrame) -> DataFrame:
    """Split each gap of n characters into segments of about sqrt(n) characters."""
    gap_end = col("width") - col("tail")
    step = ceil(sqrt(gap_end - col("head"))).cast("int")
    suffix_length = greatest("tail", col("width") - col("start") - step)
    return (
        halves.withColumn("start", explode(sequence("head", gap_end - 1, step)))
        .withColumns({"head": col("start"), "tail": suffix_length})
        .select(
            "place",
            "extra",
            "head",
            "tail",
            _prefix_suffix_hash(),
            _gap_substring("line").alias("inside"),
        )
    )


def _prefix_and_suffix(line: str) -> Column:
    return array(left(line, "head"), right(line, "tail"))


def _prefix_suffix_hash() -> Column:
    return xxhash64("width", "head", _prefix_and_suffix("line")).alias("outside")


def _gap_substring(line: str) -> Column:
    return substring(line, col("head") + 1, length(line) - col("head") - col("tail"))


def _filter_matching_gaps(gaps: DataFrame, work_dir: Location) -> DataFrame:
    """Keep the gaps whose prefix and suffix match another line of compatible length."""
    aggregations = count("*").alias("lines"), F.min("extra").alias("least_extra")
    shared_keys = (
        gaps.groupBy("outside")
        .agg(*aggregations)
        .filter("lines > 1 AND least_extra = 0")
    )
    return build_skew_aware_lookup(
        shared_keys, ["outside"], "lines", work_dir
    ).joined_to(gaps, "left_semi")


def _generate_deletion_variants(gaps: DataFrame) -> DataFrame:
    """Generate the index key (`offers`) and probe key (`seeks`) for each deletion in a gap.

    Equal-length lines match if deleting the same position makes them equal. A longer line matches
    an unmodified line if deleting any one of its characters makes them equal.
    """
    position = col("at")
    is_longer = col("extra") == 1
    is_intact = position == length("inside")
    variant = overlay("inside", lit(""), position + 1, lit(1))

    def join_key(longer_tag: int, intact_tag: int) -> Column:
        tag = (
            when(is_longer, longer_tag).when(is_intact, intact_tag).otherwise(position)
        )
        return xxhash64("outside", variant, tag)

    positions = indices(length("inside") + 1 - col("extra"))
    index_key = join_key(_SHORTENED, _INTACT)
    probe_key = join_key(_INTACT, _SHORTENED)
    return gaps.withColumn("at", explode(positions)).select(
        "place", "head", "tail", index_key.alias("offers"), probe_key.alias("seeks")
    )


def _verify_candidates(candidate_pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Verify candidate pairs against the line text to rule out hash collisions.

    A common prefix and suffix do not affect the edit distance, so it is computed on the gap only.
    """
    within_one_edit = (
        levenshtein(_gap_substring("line"), _gap_substring("other"), 1) >= 0
    )
    return (
        candidate_pairs.join(lines.toDF("earlier", "other"), "earlier")
        .join(lines, "place")
        .filter(
            (_prefix_and_suffix("line") == _prefix_and_suffix("other"))
            & within_one_edit
        )
        .select("place")
    )


def _deduplicated_text_columns(found: Column) -> Mapping[str, Column]:
    retained_positions = coalesce(found["positions"], array())

    def select_retained_lines(lines: Column) -> Column:
        blank_positions = F.filter(
            indices(size(lines)), lambda i: ~_has_content(lines[i])
        )
        return transform(
            sort_array(concat(retained_positions, blank_positions)), lambda i: lines[i]
        )

    n_lines = size(F.filter(_split_lines(), _has_content)).cast("long")
    return {
        "text": when(
            isnotnull("text"),
            array_join(let(_split_lines(), select_retained_lines), "\n"),
        ),
        "n_lines": n_lines,
        "n_lines_removed": n_lines - size(retained_positions),
    }

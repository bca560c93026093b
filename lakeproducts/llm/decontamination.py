"""Detect benchmark contamination in training documents using winnowing.

The fingerprint of a run of words is its minimum k-gram hash (Schleimer, Wilkerson and Aiken,
"Winnowing", SIGMOD 2003). Adjacent runs usually share that minimum, so a document has far fewer
fingerprints than words, while identical runs always have the same one. When a document fingerprint
matches the benchmark, the hit is extended to full windows, which are compared word by word.

A size-bounded Bloom filter is applied before the join, so few document fingerprints are shuffled
even if the benchmark is too large to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lakeproducts.llm.frames import (
    document_key,
    indices,
    let,
    text_or_empty,
    join_document_results,
    workspace,
)
from lakeproducts.operators.skew import salted_join
from lakeproducts.storage.scratch import materialize

# Maximum number of 64-bit slots in the Bloom filter. With five million fingerprints, the false
# positive rate is about 1%.
FILTER_SLOTS = 2**20

# Long texts are winnowed in blocks so that a fingerprint row never carries the entire text.
BLOCK_WORDS = 1_024

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 6,
    max_hit_percent: int = 5,
) -> DataFrame:
    """Annotate each document with its overlap with the `benchmark` items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A
    window is `window_words` consecutive words of an item, or the entire item if it is shorter. Adds
    `n_words`; `hit_words`, the zero-based positions of words in any matched window; their count
    `n_hit`; the sorted ids of the matched `items`; and `contaminated`, which is true if at least
    one word matches and the matches cover at least `max_hit_percent` of the document's words.

    Null text has no words. Items with a null id can match but are not listed in `items`. Duplicate
    items count once, and duplicate documents each get a result.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError("a k-gram has at least one word, and no more than a window")
    with workspace(docs.sparkSession) as scratch_dir:
        windows = materialize(
            _build_benchmark_windows(benchmark, window_words), scratch_dir
        )
        index = materialize(
            _build_fingerprint_index(windows.rows, window_words, gram_words),
            scratch_dir,
            runs=collect_set("run"),
        )
        run_lengths = sorted(index.measures["runs"]) or [window_words]
        scanned = materialize(
            _find_candidate_passages(
                docs, index.rows, run_lengths, window_words, gram_words
            ),
            scratch_dir,
        ).rows
        candidates = scanned.filter("passage IS NOT NULL")
        hits = salted_join(candidates, index.join_side(), ["run", "fingerprint"])

        phrases = materialize(_extend_hits(hits), scratch_dir).rows
        occurrences = salted_join(phrases, windows.join_side(), ["phrase"])
        matches_by_doc = occurrences.groupBy("doc").agg(
            collect_set(struct("start", "length")).alias("occurrences"),
            collect_set("item_id").alias("items"),
        )
        word_counts = (
            scanned.filter("opens").select("doc", "n_words").dropDuplicates(["doc"])
        )
        results = materialize(word_counts.join(matches_by_doc, "doc", "left"))
    return join_document_results(
        docs,
        results.join_side(),
        lambda result: _contamination_columns(result, max_hit_percent),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving other rows unchanged."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    annotated = find_contamination(packed, benchmark, **options)
    return annotated.filter("NOT contaminated").select("row.*")


def _tokenize_words() -> Column:
    lowered = translate(text_or_empty(), _UPPER, _UPPER.lower())
    return array_remove(split(lowered, _SEPARATORS), "")


def _extract_phrase(words: Column, start: Column, length: Column | int) -> Column:
    return array_join(F.slice(words, start + 1, length), " ")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct sliding windows, each as a space-separated `phrase`."""

    def extract_phrases(words: Column) -> Column:
        num_windows = greatest(
            size(words) - window_words + 1, least(size(words), lit(1))
        )
        return transform(
            indices(num_windows),
            lambda start: _extract_phrase(words, start, window_words),
        )

    return benchmark.select(
        "item_id", explode(let(_tokenize_words(), extract_phrases)).alias("phrase")
    ).distinct()


def _rolling_min_hashes(words: Column, run_length: Column, gram_words: int) -> Column:
    """Return the minimum k-gram hash for each run of `run_length` consecutive words."""
    gram_length = least(run_length, lit(gram_words))

    def hash_grams(word_hashes: Column) -> Column:
        starts = indices(size(word_hashes) - gram_length + 1)
        return transform(
            starts, lambda i: xxhash64(F.slice(word_hashes, i + 1, gram_length))
        )

    def rolling_min(gram_hashes: Column) -> Column:
        starts = indices(size(words) - run_length + 1)
        return transform(
            starts,
            lambda i: array_min(
                F.slice(gram_hashes, i + 1, run_length - gram_length + 1)
            ),
        )

    return let(
        let(transform(words, lambda word: xxhash64(word)), hash_grams), rolling_min
    )


def _build_fingerprint_index(
    windows: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Index window `lengths` by `run` and the `fingerprint` of each window's first `run` words.

    Documents are winnowed once per run length, so short items round theirs down to a power of two.
    """
    words = split("phrase", " ")
    length = size(words)
    power_of_two = F.pow(lit(2), floor(log2(length))).cast("int")
    run_length = when(length == window_words, length).otherwise(power_of_two)
    fingerprint = _rolling_min_hashes(col("words"), col("run"), gram_words)[0]
    return (
        windows.select(words.alias("words"), run_length.alias("run"))
        .select("run", fingerprint.alias("fingerprint"), size("words").alias("length"))
        .groupBy("run", "fingerprint")
        .agg(collect_set("length").alias("lengths"))
    )


def _winnow_fingerprints(words: Column, run_length: int, gram_words: int) -> Column:
    """Return a text's fingerprints, each with the `first` and `last` start position of its runs."""

    def collapse_to_ranges(minima: Column) -> Column:
        def build_range(start: Column, next_start: Column) -> Column:
            return struct(
                lit(run_length).alias("run"),
                minima[start].alias("fingerprint"),
                start.alias("first"),
                (coalesce(next_start, size(minima)) - 1).alias("last"),
            )

        change_points = F.filter(
            indices(size(minima)), lambda i: ~minima[i].eqNullSafe(get(minima, i - 1))
        )
        return let(
            change_points,
            lambda starts: zip_with(
                starts, F.slice(starts, 2, size(starts)), build_range
            ),
        )

    return let(
        _rolling_min_hashes(words, lit(run_length), gram_words), collapse_to_ranges
    )


def _bloom_filter_position() -> tuple[Column, Column]:
    """Return a fingerprint's `slot` and three-bit mask. Only a min-hash's low bits are uniform."""
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    slot = pmod(shiftright("fingerprint", 18), lit(FILTER_SLOTS))
    return slot.alias("slot"), expr(" | ".join(bit_exprs))


def _blocks(
    words: Column, run_lengths: Sequence[int], window_words: int, gram_words: int
) -> Column:
    """Split a text into one or more winnowed blocks that overlap so every window fits in one."""

    def build_block(offset: Column) -> Column:
        def fingerprint_block(block_words: Column) -> Column:
            return struct(
                size(words).alias("n_words"),
                offset.alias("offset"),
                block_words.alias("words"),
                concat(
                    *(
                        _winnow_fingerprints(block_words, run_length, gram_words)
                        for run_length in run_lengths
                    )
                ).alias("prints"),
            )

        return let(
            F.slice(words, offset + 1, BLOCK_WORDS + window_words - 1),
            fingerprint_block,
        )

    last_index = greatest(size(words) - 1, lit(0))
    return transform(sequence(lit(0), last_index, lit(BLOCK_WORDS)), build_block)


def _find_candidate_passages(
    docs: DataFrame,
    index: DataFrame,
    run_lengths: Sequence[int],
    window_words: int,
    gram_words: int,
) -> DataFrame:
    """Return fingerprints that may be in `index`, each with its `passage` starting at `first`.

    A passage contains every word a hit can extend to, so the text is not read again. Each document
    also emits a row flagged `opens` that carries its `n_words`, with or without a passage.
    """
    slot, bit_mask = _bloom_filter_position()
    bloom_filter = index.groupBy(slot).agg(bit_or(bit_mask).alias("taken"))
    is_candidate = zeroifnull("taken").bitwiseAND(bit_mask) == bit_mask
    is_first_row = (col("offset") == 0) & (zeroifnull("number") == 0)
    num_starts = col("last") - col("first") + 1
    passage = _extract_phrase(col("words"), col("first"), num_starts + window_words - 1)
    blocks = let(
        _tokenize_words(),
        lambda words: _blocks(words, run_lengths, window_words, gram_words),
    )
    return (
        docs.select(document_key(), "text")
        .select("doc", inline(blocks))
        .select("*", posexplode_outer("prints").alias("number", "print"))
        .select("*", "print.*")
        .select("*", slot)
        .join(broadcast(bloom_filter), "slot", "left")
        .filter(is_candidate | is_first_row)
        .select(
            "doc",
            "n_words",
            is_first_row.alias("opens"),
            "run",
            "fingerprint",
            (col("offset") + col("first")).alias("first"),
            num_starts.alias("starts"),
            when(is_candidate, passage).alias("passage"),
        )
    )


def _extend_hits(hits: DataFrame) -> DataFrame:
    """Expand each hit into one `phrase` per start position and indexed window length."""

    def extract_phrases(words: Column, length: Column) -> Column:
        def build_phrase(offset: Column) -> Column:
            start = col("first") + offset
            phrase = _extract_phrase(words, offset, length)
            return struct(
                start.alias("start"), length.alias("length"), phrase.alias("phrase")
            )

        return transform(
            indices(least("starts", size(words) - length + 1)), build_phrase
        )

    def extract_all_phrases(words: Column) -> Column:
        return flatten(
            transform("lengths", lambda length: extract_phrases(words, length))
        )

    return hits.select("doc", inline(let(split("passage", " "), extract_all_phrases)))


def _contamination_columns(
    result: Column, max_hit_percent: int
) -> Mapping[str, Column]:
    hit_positions = transform(
        result["occurrences"],
        lambda span: sequence(span["start"], span["start"] + span["length"] - 1),
    )
    hit_words = coalesce(sort_array(array_distinct(flatten(hit_positions))), array())
    n_words = result["n_words"].cast("long")
    n_hit = size(hit_words).cast("long")
    return {
        "n_words": n_words,
        "n_hit": n_hit,
        "hit_words": hit_words,
        "items": coalesce(sort_array(result["items"]), array()),
        "contaminated": (n_hit > 0) & (100 * n_hit >= max_hit_percent * n_words),
    }

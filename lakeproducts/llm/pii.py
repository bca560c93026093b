"""PII detection and redaction, combining rules with a trained character-level tagger."""

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    inline_outer,
    isnotnull,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeproducts.llm.batches import iter_text_chunk_slices, text_udf
from lakeproducts.llm.frames import text_or_empty, workspace
from lakeproducts.llm.pii_rules import KINDS, Span, rule_spans
from lakeproducts.llm.tagger import (
    OUTSIDE_TAG,
    Tagger,
    fit_tagger,
    encode_symbols,
    tag_texts,
)
from lakeproducts.storage.scratch import materialize

# No rule-based PII kind has values shorter than `a@b.cd`, so shorter predictions of them are noise.
MIN_SPAN_LENGTH = 6

MAX_KINDS = 127
TRAINING_WINDOW = 64

# Regex substitutions giving alternative spellings of each kind, used to augment the training data.
OBFUSCATION_RULES = {
    "email": [
        ("@", "[at]"),
        ("@", " (at) "),
        ("@", " [at] "),
        (r"\.(?=[a-z]+$)", "[.]"),
    ],
    "ip": [(r"\.", "[.]")],
    "card": [(r"(\d{4})(?=\d)", r"\1 "), (r"(\d{4})(?=\d)", r"\1-")],
    "phone": [(r"^\+\d{1,3}[ .-]", ""), (r"^\+\d{1,3} \((\d+)\) ", r"\1-")],
}

_SPAN_FIELDS = "kind: string, start: int, stop: int"
_WINDOW_FIELDS = "stratum: int, symbols: binary, tags: binary"
_NON_PROSE_PATTERN = re.compile(rb"[^a-z?\s.,]")

# Sampling strata for windows not built around a span. Other windows use their span's tag.
_LOOKALIKE, _PROSE = -1, OUTSIDE_TAG


@dataclass(frozen=True)
class PiiTagger:
    """A trained network and the PII `kinds` that its tags represent, starting at tag 1."""

    network: Tagger
    kinds: tuple[str, ...]


def label_by_rules(docs: DataFrame, max_docs: int = 20_000) -> DataFrame:
    """Return `text` and rule-labelled `spans` for up to `max_docs` distinct texts, sampled by hash.

    Provides weak labels when no annotations are available. Card numbers are labelled regardless of
    their check digit, since a mistyped number can still identify its owner.
    """
    texts = docs.select(
        text_or_empty().alias("text"), xxhash64(text_or_empty()).alias("digest")
    )
    sampled_digests = (
        texts.select("digest").distinct().orderBy("digest").limit(max_docs)
    )
    spans_udf = text_udf(
        partial(rule_spans, check_digit=False), f"array<struct<{_SPAN_FIELDS}>>"
    )
    sample = texts.join(broadcast(sampled_digests), "digest").select("text").distinct()
    return sample.withColumn("spans", spans_udf("text"))


def train_pii_tagger(
    labelled_docs: DataFrame,
    windows_per_kind: int = 1_000,
    steps: int = 400,
    kinds: Sequence[str] = KINDS,
) -> PiiTagger:
    """Train a tagger on rows of `text` and `spans` (`kind`, `start`, `stop`).

    The tagger learns the given `kinds`, whether or not rules exist for them. Training uses a
    stratified sample of up to `windows_per_kind` windows for each kind, with the same limit for
    hard negatives (non-PII digits and symbols) and for prose. Null texts and spans are treated as
    empty. Spans of other kinds and out-of-bounds spans are ignored.
    """
    kinds = tuple(dict.fromkeys(kinds))
    if not 1 <= len(kinds) <= MAX_KINDS:
        raise ValueError(f"a tagger learns 1 to {MAX_KINDS} kinds")
    windows_udf = text_udf(
        partial(_build_training_windows, kinds), f"array<struct<{_WINDOW_FIELDS}>>"
    )
    windows = labelled_docs.select(inline_outer(windows_udf(text_or_empty(), "spans")))
    with workspace(labelled_docs.sparkSession) as work_dir:
        hashed_windows = materialize(
            windows.withColumn("lot", xxhash64("symbols", "tags")), work_dir
        ).rows
        stratum_samples = (
            hashed_windows.where(col("stratum") == stratum)
            .orderBy("lot")
            .limit(windows_per_kind)
            for stratum in range(_LOOKALIKE, len(kinds) + 1)
        )
        sample = (
            reduce(DataFrame.union, stratum_samples)
            .toArrow()
            .sort_by("lot")
            .to_pydict()
        )
    symbols, tags = (
        np.frombuffer(b"".join(sample[name]), np.uint8).reshape(-1, TRAINING_WINDOW)
        for name in ("symbols", "tags")
    )
    return PiiTagger(fit_tagger(symbols, tags, len(kinds), steps), kinds)


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add the detected PII `spans`: `kind`, `start` and `stop` in code points, and `by_rule`.

    All `rule_spans` matches are included. The tagger scans the full text and adds the spans that
    neither overlap a rule match nor split a word. Spans are sorted by start, then in `KINDS` order.
    Each row's result depends only on its text, and a null text has no spans.
    """
    data_type = DataType.fromDDL(f"array<struct<{_SPAN_FIELDS}, by_rule: boolean>>")
    arrow_type = to_arrow_type(data_type)

    @arrow_udf(data_type)
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_per_text = []
        for chunk in (
            texts[chunk_slice].to_pylist()
            for chunk_slice in iter_text_chunk_slices(texts)
        ):
            spans_per_text += map(
                partial(_merge_rule_and_model_spans, tagger.kinds),
                chunk,
                tag_texts(tagger.network, chunk),
            )
        return pa.array(spans_per_text, arrow_type)

    return docs.withColumn("spans", detect_spans(text_or_empty()))


def redact(docs: DataFrame) -> DataFrame:
    """Replace `find_pii`'s `spans` in `text` with placeholders like `<email>`, preserving nulls."""
    redacted = text_udf(_redact_text, "string")(text_or_empty(), "spans")
    return docs.withColumn("text", when(isnotnull("text"), redacted))


def _merge_rule_and_model_spans(
    kinds: Sequence[str], text: str, tagged: Sequence[tuple[int, int, int]]
) -> list[tuple]:
    rule_matches = rule_spans(text)
    rule_tags = _spans_to_tags(KINDS, len(text), rule_matches)

    def is_valid_model_span(kind: str, start: int, stop: int) -> bool:
        is_noise = kind in KINDS and stop - start < MIN_SPAN_LENGTH
        splits_word = (
            text[max(0, start - 1) : start].isalnum() or text[stop : stop + 1].isalnum()
        )
        return not (is_noise or splits_word or any(rule_tags[start:stop]))

    model_spans = ((kinds[tag - 1], start, stop) for start, stop, tag in tagged)
    accepted_spans = [
        (*span, False) for span in model_spans if is_valid_model_span(*span)
    ]
    return sorted(
        [(*span, True) for span in rule_matches] + accepted_spans,
        key=lambda span: span[1],
    )


def _redact_text(text: str, spans: Sequence[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"<{span['kind']}>"
        cursor = max(cursor, span["stop"])
    return "".join(parts) + text[cursor:]


def _spans_to_tags(kinds: Sequence[str], length: int, spans: Sequence[Span]) -> bytes:
    tags = bytearray([OUTSIDE_TAG]) * length
    for kind, start, stop in spans:
        tags[start:stop] = [kinds.index(kind) + 1] * len(tags[start:stop])
    return bytes(tags)


def _build_training_windows(
    kinds: Sequence[str], text: str, labels: Sequence[dict] | None
) -> list[tuple[int, bytes, bytes]]:
    """Build windows around spans (original and obfuscated), hard negatives and a random offset."""
    spans = [
        (label["kind"], label["start"], label["stop"])
        for label in labels or []
        if label
    ]
    spans = [span for span in spans if None not in span and span[0] in kinds]
    spans = [
        (kind, start, stop)
        for kind, start, stop in spans
        if 0 <= start < stop <= len(text)
    ]
    symbols = encode_symbols(text)
    tags = _spans_to_tags(kinds, len(text), spans)
    rng = random.Random(text)

    def build_window(
        start: int, stop: int, span_text: str = "", tag: int = OUTSIDE_TAG
    ) -> tuple[bytes, bytes]:
        context_size = max(0, TRAINING_WINDOW - len(span_text))
        left_size = rng.randint(context_size // 8, context_size - context_size // 8)

        def add_context(centre: bytes, sequence: bytes, pad: bytes) -> bytes:
            left_context = sequence[max(0, start - left_size) : start].rjust(
                left_size, pad
            )
            return (
                left_context
                + centre
                + sequence[stop : stop + context_size].ljust(context_size, pad)
            )[:TRAINING_WINDOW]

        span_tags = bytes([tag]) * len(span_text)
        return add_context(encode_symbols(span_text), symbols, b" "), add_context(
            span_tags, tags, bytes([OUTSIDE_TAG])
        )

    random_offset = rng.randint(0, len(text))
    windows = [(_PROSE, *build_window(random_offset, random_offset))]
    negative_offsets = [
        match.start()
        for match in _NON_PROSE_PATTERN.finditer(symbols)
        if not tags[match.start()]
    ]
    windows += (
        (_LOOKALIKE, *build_window(offset, offset))
        for offset in rng.sample(negative_offsets, min(2, len(negative_offsets)))
    )
    for kind, start, stop in spans:
        tag, variants = kinds.index(kind) + 1, [text[start:stop]]
        if kind in OBFUSCATION_RULES:
            variants.append(
                re.sub(*rng.choice(OBFUSCATION_RULES[kind]), text[start:stop])
            )
        windows += (
            (tag, *build_window(start, stop, variant, tag)) for variant in variants
        )
    return windows

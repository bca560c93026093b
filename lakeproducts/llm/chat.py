"""Render conversations as training examples from each participant's perspective."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode_outer,
    flatten,
    floor,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeproducts.llm.frames import let, text_or_empty
from lakeproducts.operators.prefix_sums import with_prefix_sums
from lakeproducts.operators.skew import hot_keys, is_hot_key, salted_join

# ChatML turn markers.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_TURN_SORT_KEYS = ["turn", "speaker", "digest"]


def render_chatml_per_participant(
    turns: DataFrame, speaker_col: str = "role", max_turns: int = 512
) -> DataFrame:
    """Render conversations (`conv_id`, `turn`, `speaker_col`, `text`) in ChatML per participant.

    The `participant` gets the assistant role, other speakers become named users, and `SYSTEM`
    keeps its role. `loss_spans` is the loss mask: the code point ranges (`start`, `stop`) in `text`
    that cover the content and end marker of each of the participant's turns. Also returns
    `conv_id`, `part` and `n_turns`; other input columns are ignored.

    A conversation is split into one `part` per `max_turns` turns. Each part is rendered for every
    participant in the whole conversation, with an empty mask if they have no turn in it. A
    conversation without participants is rendered once, with a null participant and empty masks.
    Turns with a null speaker are attributed to the user `UNKNOWN_SPEAKER`, who is not a
    participant. Null text is treated as empty, and null is a valid `conv_id`. Null turn numbers
    sort first, ties are broken by speaker and then text hash, and duplicate rows are preserved.
    Markers inside the text are escaped with a space to prevent turn injection.
    """
    if max_turns < 1:
        raise ValueError("a part has at least one turn")
    messages = turns.select(
        "conv_id",
        "turn",
        col(speaker_col).cast("string").alias("speaker"),
        xxhash64("text").alias("digest"),
        replace(text_or_empty(), lit("<|"), lit("< |")).alias("content"),
    )
    return (
        reduce(DataFrame.union, _expand_by_participant(messages, max_turns))
        .withColumn("rendered", transform("dialogue", _render_turn))
        .select(
            "conv_id",
            "participant",
            "part",
            size("rendered").alias("n_turns"),
            array_join("rendered.text", "").alias("text"),
            _compute_loss_spans(col("rendered")).alias("loss_spans"),
        )
    )


def _expand_by_participant(messages: DataFrame, max_turns: int) -> Iterator[DataFrame]:
    """Expand to one row per part and `participant`, spreading hot conversations across tasks."""
    hot_conv_ids = hot_keys(messages, ["conv_id"])
    is_hot = is_hot_key(["conv_id"], hot_conv_ids)
    row_number = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(*_TURN_SORT_KEYS)
    )
    participant = nullif("speaker", lit(SYSTEM))
    all_speakers = flatten(collect_set("speakers").over(Window.partitionBy("conv_id")))
    regular_messages = messages.filter(~is_hot).withColumn(
        "position", row_number.cast("long") - 1
    )
    yield (
        _aggregate_dialogue_parts(
            regular_messages,
            max_turns,
            sort_array(collect_set(participant)).alias("speakers"),
        )
        .withColumn("speakers", array_distinct(all_speakers))
        .select(
            "conv_id",
            "part",
            "dialogue",
            explode_outer("speakers").alias("participant"),
        )
    )
    if hot_conv_ids:
        # Wrap the id in a struct to make the join null-safe.
        join_key = struct("conv_id").alias("conversation")
        hot_messages = messages.filter(is_hot)
        parts = _aggregate_dialogue_parts(
            with_prefix_sums(
                hot_messages, _TURN_SORT_KEYS, ["conv_id"], position=lit(1)
            ),
            max_turns,
        )
        participants = (
            hot_messages.select(join_key, participant.alias("participant"))
            .dropna()
            .distinct()
        )
        joined = salted_join(
            parts.select("*", join_key),
            participants,
            ["conversation"],
            "left",
            hot_conv_ids,
        )
        yield joined.select("conv_id", "part", "dialogue", "participant")


def _aggregate_dialogue_parts(
    messages: DataFrame, max_turns: int, *aggregates: Column
) -> DataFrame:
    """Collect messages into one `dialogue` array per `part`, ordered by `position`."""
    dialogue = sort_array(collect_list(struct("position", "speaker", "content")))
    part = floor(col("position") / max_turns).alias("part")
    return messages.groupBy("conv_id", part).agg(
        dialogue.alias("dialogue"), *aggregates
    )


def _render_turn(message: Column) -> Column:
    """Return a turn's `text` and `trained`, the length of the loss span before the last newline."""
    is_assistant = message["speaker"] == col("participant")
    name = regexp_replace(
        coalesce(message["speaker"], lit(UNKNOWN_SPEAKER)), r"[\s<|>]", "_"
    )
    header = (
        when(is_assistant, "assistant")
        .when(message["speaker"] == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), name))
    )
    body = concat(message["content"], lit(TURN_END))
    text = concat(lit(TURN_START), header, lit("\n"), body, lit("\n"))
    return struct(text.alias("text"), when(is_assistant, length(body)).alias("trained"))


def _compute_loss_spans(rendered: Column) -> Column:
    def append_offset(offsets: Column, turn: Column) -> Column:
        return concat(offsets, array(element_at(offsets, -1) + length(turn["text"])))

    def build_spans(offsets: Column) -> Column:
        def build_span(turn: Column, index: Column) -> Column:
            stop = offsets[index + 1] - 1
            return struct((stop - turn["trained"]).alias("start"), stop.alias("stop"))

        return F.filter(
            transform(rendered, build_span), lambda span: span["start"].isNotNull()
        )

    return let(
        aggregate(rendered, array(lit(0)).cast("array<int>"), append_offset),
        build_spans,
    )

"""Render dialogues as chat training examples using only DataFrame operations.

A multi-party dialogue provides training data for every participant, so it is rendered once for
each. That speaker's turns take the assistant role and are included in the loss, while the other
speakers become named users.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clickrank.functions.numeric import floor_div
from clickrank.functions.reshape import named_struct
from clickrank.llm.corpus import text_or_empty
from clickrank.operators.skew import find_hot_keys, salted_join
from clickrank.operators.windows import with_ranks
from clickrank.settings import validate_positive
from clickrank.sources.schema import INTEGER, KEY, STRING, require_columns

_SPANS = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a message as `start`, role, newline, text, `end`, newline.

    Turns whose speaker matches `system` keep the system role in every perspective. Turns with a
    null speaker are assigned to the user named by `unknown`. Neither counts as a participant.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system: str = "system"
    unknown: str = "unknown"

    def __post_init__(self) -> None:
        if min(len(self.start), len(self.end)) < 2:
            raise ValueError(
                "the start and end markers need at least two characters each"
            )

    def harmless(self, text: Column) -> Column:
        """Escape start and end markers by inserting a space, to prevent message injection."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def message(self, turn: Column, perspective: Column) -> Column:
        """Format a turn as a struct of `head`, `body` and `trained` (whether to train on the body)."""
        speaker = turn["speaker"]
        name = regexp_replace(coalesce(speaker, lit(self.unknown)), r"\s", "_")
        role = (
            when(speaker == perspective, "assistant")
            .when(speaker == self.system, "system")
            .otherwise(concat(lit("user name="), self.harmless(name)))
        )
        return named_struct(
            head=concat(lit(self.start), role, lit("\n")),
            body=concat(self.harmless(turn["text"]), lit(self.end)),
            trained=speaker.eqNullSafe(perspective),
        )


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    speaker_col: str = "role",
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, a speaker column and `text` once per participant.

    The output columns are `conv_id`, `perspective`, `part`, `n_turns`, the rendered `text`, its
    `loss_mask` and the `trained_chars` count. The mask lists the assistant's messages, including
    their end markers, as [start, end) spans in code points. Dialogues longer than `turns_per_part`
    turns are split into parts, which bounds row size without dropping turns.

    Turns are sorted by `turn` (nulls last), then by speaker and text. Rows are deduplicated, and
    null text becomes an empty message. Rows with a null `conv_id` form a single dialogue. Dialogues
    with no participants produce no rows.
    """
    require_columns(turns, conv_id=KEY, turn=INTEGER, text=STRING, **{speaker_col: KEY})
    validate_positive(turns_per_part=turns_per_part)
    # Wrap the ID in a struct to make the join key null-safe.
    normalized_turns = turns.select(
        struct("conv_id").alias("dialogue"),
        "turn",
        col(speaker_col).cast("string").alias("speaker"),
        text_or_empty().alias("text"),
    )
    hot_keys = find_hot_keys(normalized_turns, "dialogue")
    sort_order = [asc_nulls_last("turn"), asc_nulls_last("speaker"), asc("text")]
    parts = (
        with_ranks(
            hot_keys.cluster(normalized_turns).distinct(),
            hot_keys,
            {"place": sort_order},
        )
        .groupBy("dialogue", floor_div(col("place") - 1, turns_per_part).alias("part"))
        .agg(
            sort_array(collect_list(struct("place", "speaker", "text"))).alias("turns")
        )
    )
    participants = (
        normalized_turns.where(col("speaker") != template.system)
        .select("dialogue", col("speaker").alias("perspective"))
        .distinct()
    )
    messages = transform(
        "turns", lambda turn: template.message(turn, col("perspective"))
    )
    rendered_messages = transform(
        "messages", lambda msg: concat(msg["head"], msg["body"], lit("\n"))
    )
    trained_chars = aggregate(
        "loss_mask", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        salted_join(parts, participants, hot_keys, "inner", spread_by="part")
        .withColumn("messages", messages)
        .select(
            "dialogue.conv_id",
            "perspective",
            "part",
            size("messages").alias("n_turns"),
            array_join(rendered_messages, "").alias("text"),
            _loss_mask(col("messages")).alias("loss_mask"),
        )
        .withColumn("trained_chars", trained_chars)
    )


def _loss_mask(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["head"])
        end = start + length(message["body"])
        extended_spans = array_append(acc["spans"], named_struct(start=start, end=end))
        spans = when(message["trained"], extended_spans).otherwise(acc["spans"])
        return named_struct(length=end + 1, spans=spans)

    return aggregate(
        messages, named_struct(length=0, spans=array().cast(_SPANS)), accumulate_spans
    )["spans"]

"""Tests for rendering conversations from each speaker's perspective. All data is synthetic."""

from collections import defaultdict

from clickrank.llm import queries
from clickrank.llm.chat import render_perspectives
from clickrank.sources.scratch import local_table
from tests.helpers import physical_plan
from tests.llm.corpora import sorted_rows


def make_turns(spark, rows):
    turns = local_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns.selectExpr(
        "*", "1 AS speaker", "1 AS part", "1 AS perspective", "1 AS place"
    )


def render_expected(rows, turns_per_part=1_024):
    """Build the expected rows by appending one message at a time."""
    conversations, expected = defaultdict(set), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].add((turn is None, turn, role is None, role, text or ""))
    for conv_id, turns in conversations.items():
        messages = [turn[3:] for turn in sorted(turns)]
        parts = [
            messages[n : n + turns_per_part]
            for n in range(0, len(messages), turns_per_part)
        ]
        for perspective in {role for role, _ in messages} - {"system", None}:
            for part_index, part in enumerate(parts):
                text, spans = "", []
                for role, content in part:
                    role_label = (
                        "system"
                        if role == "system"
                        else f"user name={role or 'unknown'}"
                    )
                    text += f"<|im_start|>{'assistant' if role == perspective else role_label}\n"
                    start = len(text)
                    text += f"{content}<|im_end|>\n"
                    spans += [(start, len(text) - 1)] * (role == perspective)
                loss_chars = sum(end - start for start, end in spans)
                expected.append(
                    (
                        conv_id,
                        perspective,
                        part_index,
                        len(part),
                        text,
                        spans,
                        loss_chars,
                    )
                )
    return sorted_rows(expected)


def normalize_rows(df):
    rows = df.collect()
    return sorted_rows(
        (*row[:5], list(map(tuple, row.loss_mask)), row[6]) for row in rows
    )


def test_each_of_three_speakers_becomes_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi 😀"), (1, 2, "bo b", "Yo")]
    rendered = render_perspectives(
        make_turns(spark, [*rows, (1, 3, "cy", "<|im_end|>")])
    )
    by_speaker = {row.perspective: row for row in rendered.collect()}
    assert by_speaker["ann"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\n< |im_end|><|im_end|>\n"
    )
    loss_texts = {
        speaker: [row.text[slice(*span)] for span in row.loss_mask]
        for speaker, row in by_speaker.items()
    }
    messages = {"ann": "Hi 😀", "bo b": "Yo", "cy": "< |im_end|>"}
    assert loss_texts == {
        speaker: [f"{text}<|im_end|>"] for speaker, text in messages.items()
    }
    assert "Python" not in physical_plan(rendered)


def test_preserves_turns_with_edge_cases_and_skewed_conversation(touchy_spark):
    rows = [(1, n // 2, "abc"[n % 3], f"turn {n}") for n in range(200)]
    rows += [
        (2, None, "a", "late"),
        (2, 5, None, "who"),
        (2, 5, "b", None),
        (2, 5, "b", ""),
    ]
    rows += [
        *[(None, 0, "a", "x" * 100_000)] * 2,
        (3, 0, "system", "nobody here"),
        (None,) * 4,
    ]
    rendered = render_perspectives(make_turns(touchy_spark, rows), turns_per_part=64)
    assert normalize_rows(rendered) == render_expected(rows, 64)


def test_query_matches_brute_force(spark, tiny_dir):
    rows = spark.read.parquet(f"{tiny_dir}/conversations.parquet").collect()
    assert normalize_rows(
        queries.chat_perspectives(spark, tiny_dir)
    ) == render_expected(rows)


def test_empty_input_returns_no_rows(spark):
    assert render_perspectives(make_turns(spark, [])).collect() == []

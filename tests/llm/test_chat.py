"""Tests for chat formatting, checked against an independent parser. All turns are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from sunloom.llm.chat import ChatTemplate, format_conversations, extract_masked_text
from sunloom.session import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support import physical_plan, tuples

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "</turn>",
    "<",
    ": ",
    "\n",
    "\n\n",
    "u003c",
    "u005c",
    "\\u0023",
    "é😀",
    "[",
    "]",
]


def unescape(text: str) -> str:
    return re.sub(
        r"\\u(005c|0023|0020|003a|003c|003e)",
        lambda match: chr(int(match[1], 16)),
        text,
    )


def parse(formatted: str) -> list[tuple[str, ...]]:
    turns = [
        turn.removeprefix("### ").split(": ", 1)
        for turn in formatted.split("</turn>\n")[:-1]
    ]
    return [tuple(map(unescape, turn)) for turn in turns]


def make_adversarial_turns() -> list[tuple]:
    rng = random.Random(1)

    def random_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    return [
        (n // 5, n % 5, rng.choice(["user", "assistant", random_text()]), random_text())
        for n in range(600)
    ]


def expected_audit(rows: list[tuple]) -> list[tuple]:
    def audit_conversation(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        masked_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, masked_text)
        ]
        return conv_id, len(turns), digests[0], len(masked_text), digests[1]

    return [
        audit_conversation(conv_id, list(turns))
        for conv_id, turns in groupby(rows, lambda row: row[0])
    ]


def test_escapes_only_conflicting_turns_and_loss_mask_covers_responses(spark):
    rows = [(1, 0, "user", r"C:\dir <b>"), (1, 1, "assistant", r"\### A: </turn>")]
    formatted_df = format_conversations(create_small_dataframe(spark, rows, SCHEMA))
    (row,) = formatted_df.collect()
    response = "\\u005c\\u0023## A: \\u003c/turn>"
    assert (
        row.formatted
        == f"### user: C:\\dir <b></turn>\n### assistant: {response}</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        response
    ] and row.n_escaped == 1
    plan = physical_plan(formatted_df)
    assert (
        not re.search("Python|MapIn", plan)
        and len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    )


def test_text_and_role_cannot_inject_turns(spark):
    rows = make_adversarial_turns()
    for conv_id, formatted in tuples(
        format_conversations(create_small_dataframe(spark, rows, SCHEMA)),
        "conv_id",
        "formatted",
    ):
        assert parse(formatted) == [row[2:] for row in rows if row[0] == conv_id]
        assert formatted.count("### ") == formatted.count("</turn>") == 5


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (None, 0, "assistant", "")]
    turns_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "running", "formatted", "place"
    )
    actual = {
        conv_id: parse(text)
        for conv_id, text in tuples(
            format_conversations(turns_df), "conv_id", "formatted"
        )
    }
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert actual == {1: expected_turns, None: [("assistant", "")]}
    assert format_conversations(turns_df.limit(0)).isEmpty()


@pytest.mark.parametrize("closing", ["", "end", "\\"])
def test_rejects_markers_that_collide_with_escape_sequences(closing):
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(closing=closing)


def test_loss_mask_counts_code_points_and_preserves_leading_bom(spark):
    texts = ["\N{ZERO WIDTH NO-BREAK SPACE}a", "", "😀é", "\ufffe\0", "### 😀"] * 400
    rows = [
        (1, turn, "assistant" if turn % 3 else "user", text)
        for turn, text in enumerate(texts)
    ]
    formatted_df = format_conversations(
        create_small_dataframe(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )
    masked_df = formatted_df.select(
        extract_masked_text(col("formatted"), col("loss_spans")).alias("masked")
    )
    assert tuples(masked_df) == [
        ("".join(text for *_, role, text in rows if role == "assistant"),)
    ]

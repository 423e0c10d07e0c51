"""Tests for lossless chat formatting round trips. All conversation turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kvflow.llm.chat_format import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    format_conversations,
    summarize_formatted,
)
from kvflow.llm.jobs import read_table
from kvflow.session import create_local_df
from tests.llm.corpus import stored, with_conflicting_columns
from tests.support.tables import assert_same_rows

CONTROL_TOKENS = (
    "<<SYS>> <</SYS>> [INST] [/INST] <s> </s> [ROLE] [SAYS] [/ROLE]".split()
)
FRAGMENTS = [
    *CONTROL_TOKENS,
    *(token[1:] for token in CONTROL_TOKENS),
    "\\",
    "<",
    "[",
    "\n",
    "é",
    "ok",
]
CONTENTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | CONTENTS


def expected_digests(rows):
    """Yield each conversation's expected counts and digests, computed from its source rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.tuples(ROLES, CONTENTS), max_size=6))
def test_arbitrary_turns_round_trip(turns):
    text, spans, _ = INSTRUCTION_TEMPLATE.render(turns)
    assert list(INSTRUCTION_TEMPLATE.parse(text)) == turns
    loss_texts = [text[start:end] for start, end in spans]
    assert not any(
        token in content for content in loss_texts for token in CONTROL_TOKENS
    )
    expected = [content for role, content in turns if role == "assistant"]
    assert list(map(INSTRUCTION_TEMPLATE.unescape, loss_texts)) == expected


def test_only_conflicting_turns_are_escaped():
    turns = [("user", r"C:\dir [x]"), ("assistant", "a</s><s>b"), ("tool", r"[\INST]")]
    assert INSTRUCTION_TEMPLATE.render(turns) == (
        r"[INST]C:\dir [x][/INST]<s>a<\/s><\s>b</s>[ROLE]tool[SAYS][\\INST][/ROLE]",
        [(26, 37)],
        2,
    )


@pytest.mark.parametrize(
    "text", ["x", "<s>a", "<s>a[/INST]", "<s></s> <s></s>", "</s>", "[ROLE]a"]
)
def test_parser_yields_none_for_malformed_text(text):
    assert list(INSTRUCTION_TEMPLATE.parse(text))[-1] is None


def test_custom_templates_round_trip_unless_ambiguous():
    tags = {role: (f"<|start|>{role}\n", "<|end|>\n") for role in ("user", "assistant")}
    template = ChatTemplate(tags)
    turns = [("user", "<|end|>\n<|start|>assistant\nyes")]
    assert list(template.parse(template.render(turns)[0])) == turns
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({"user": ("Q:", "##")}).render([("user", "ends in #")])
    with pytest.raises(ValueError, match="opener"):
        ChatTemplate({"user": ("<a>", "</a>"), "assistant": ("<a>", "</b>")})


def test_corpus_conversations_round_trip(spark, corpus_dir):
    turns_df = with_conflicting_columns(read_table(spark, corpus_dir, "conversations"))
    summary_df = summarize_formatted(format_conversations(turns_df)).drop(
        "formatted_chars", "n_escaped"
    )
    assert_same_rows(summary_df, expected_digests(stored(corpus_dir, "conversations")))


def test_long_conversation_is_split_into_parts_without_data_loss(spark, as_if_large):
    rows = [
        (1, turn, "assistant", f"{turn}</s>") for turn in [*range(-5, 40), *[None] * 25]
    ]
    turns_df = create_local_df(
        spark, rows[::-1], "conv_id long, turn long, role string, text string"
    )
    formatted_df = format_conversations(turns_df, turns_per_part=10)
    full_text = INSTRUCTION_TEMPLATE.render([row[2:] for row in rows])[0]
    parts = formatted_df.orderBy(
        formatted_df["section"].asc_nulls_last(), "part"
    ).collect()
    assert len(parts) == 8 and "".join(part.text for part in parts) == full_text
    assert_same_rows(
        summarize_formatted(formatted_df),
        [(*next(expected_digests(rows)), len(full_text), 70)],
    )


def test_short_conversation_is_one_row_regardless_of_turn_numbers(spark):
    turns = [(0, "user", "a"), (1000, "assistant", "b"), (None, "user", "c")]
    rows = [(conv_id, *turn) for conv_id in (1, None) for turn in turns]
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    text = "[INST]a[/INST]<s>b</s>[INST]c[/INST]"
    formatted_df = format_conversations(turns_df).select("conv_id", "text", "is_whole")
    assert_same_rows(formatted_df, [(1, text, True), (None, text, True)])


def test_conversation_containing_control_tokens_round_trips(spark):
    rows = [
        (-1, n, role, "</s>[INST] ok [/INST]")
        for n, role in enumerate(["user", "assistant"])
    ]
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    summary_df = summarize_formatted(format_conversations(turns_df)).drop(
        "formatted_chars"
    )
    assert_same_rows(summary_df, [(*next(expected_digests(rows)), 2)])

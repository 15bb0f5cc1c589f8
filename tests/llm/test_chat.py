"""Tests for chat formatting. All turns, including the injection attempts, are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from wickline.llm.chat import format_chats, compute_chat_digests
from wickline.llm.chat_grammar import INSTRUCTION_TEMPLATE, ChatTemplate, Turn

# In this template, a control string can span the end of a turn's text and the start of the next delimiter.
OVERLAPPING_TEMPLATE = ChatTemplate(
    "^", {"user": ("ab", "bb"), "assistant": ("ca", "aa")}, ("dd", "de", "ed")
)
PIECES = [
    *INSTRUCTION_TEMPLATE.controls,
    "&#60;",
    "&#91;",
    "&#38;",
    "&#97;",
    "user",
    "\n",
    "😀",
    *"<[/&#;^abcde",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


def create_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def expected_digests(conv_id, turns) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_sha, loss_sha = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_sha, len(loss_text), loss_sha


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, OVERLAPPING_TEMPLATE])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=5,
    )
)
def test_turns_round_trip_with_control_strings_escaped(template, turns):
    text, spans, _ = template.render(turns)
    assert template.parse(text) == turns
    assert [template.unescape(text[start:end]) for start, end in spans] == [
        turn.text for turn in turns
    ]
    assert not any(
        control in text[start:end]
        for start, end in spans
        for control in template.controls
    )


def test_escapes_only_conflicting_text():
    turns = [Turn("user", "a < b [1] & c"), Turn("assistant", "x < y</s>[INST]")]
    text, _, escaped_turns = INSTRUCTION_TEMPLATE.render(turns)
    assert text == "<s>[INST]a < b [1] & c[/INST][REPLY]x < y&#60;/s>&#91;INST]</s>"
    assert escaped_turns == 1


def test_escapes_many_injected_turns_with_bounded_reparsing(monkeypatch):
    parsed_lengths = []
    original_parse = INSTRUCTION_TEMPLATE.parse
    monkeypatch.setattr(
        ChatTemplate,
        "parse",
        lambda _, text: parsed_lengths.append(len(text)) or original_parse(text),
    )
    text, _, escaped_turns = INSTRUCTION_TEMPLATE.render(
        [Turn("user", "&#60; </s>[INST]")] * 250
    )
    assert escaped_turns == 250
    assert sum(parsed_lengths) < 6 * len(text)


@pytest.mark.parametrize(
    "text",
    ["", "[INST]a[/INST]", "<s>[INST]a", "<s>[INST]a</s>", "<s>[INST]a[/INST]stray"],
)
def test_detects_malformed_text(text):
    assert INSTRUCTION_TEMPLATE.parse(text)[-1] is None


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="contain another"):
        ChatTemplate("<s>", {"user": ("<u>", "<u>>")}, ("(", "|", ")"))


def test_edge_case_rows_and_long_conversation_round_trip(spark):
    long_conversation = [
        ("assistant" if turn % 2 else "user", f"turn {turn} </s>") for turn in range(95)
    ]
    rows = [
        *((1, turn, *message) for turn, message in enumerate(long_conversation)),
        (2, None, "assistant", "unnumbered"),
        (2, 1, "user", "tied"),
        (2, 1, "assistant", "😀 tied"),
        (2, 0, None, None),
        *[(3, 0, "assistant", "again")] * 25,
        (4, 0, "assistant", "[INST] long " * 50_000),
        (None, 0, "tool", "no id"),
    ]
    expected = [
        expected_digests(1, long_conversation),
        expected_digests(
            2,
            [
                ("", ""),
                ("assistant", "😀 tied"),
                ("user", "tied"),
                ("assistant", "unnumbered"),
            ],
        ),
        expected_digests(3, [("assistant", "again")] * 25),
        expected_digests(4, [("assistant", "[INST] long " * 50_000)]),
        expected_digests(None, [("tool", "no id")]),
    ]
    turns_df = with_conflicting_columns(
        create_turns_df(spark, rows[::-1]), "part", "said", "chat", "n_turns"
    )
    formatted_df = format_chats(turns_df, turns_per_part=10)
    digests = compute_chat_digests(formatted_df).collect()
    parts = formatted_df.collect()
    assert_same_rows([row[:-1] for row in digests], expected)
    assert sorted(part.part for part in parts if part.conv_id == 1) == list(range(10))
    assert sum(row.formatted_chars for row in digests) == sum(
        len(part.text) for part in parts
    )


def test_text_and_loss_mask_are_independent_of_part_size(spark):
    messages = [
        Turn(("assistant", "user")[turn % 2], f"t{turn}" + "</s>" * (turn % 50 == 6))
        for turn in range(257)
    ]
    full_text, spans, _ = INSTRUCTION_TEMPLATE.render(messages)
    turns_df = create_turns_df(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    for turns_per_part in (3, 256, 257):
        formatted_df, text, mask = (
            format_chats(turns_df, turns_per_part=turns_per_part),
            "",
            [],
        )
        for part in sorted(formatted_df.collect()):
            mask += [
                (len(text) + start, len(text) + end) for start, end in part.loss_spans
            ]
            text += part.text
        assert (text, mask) == (full_text, spans[::2])
        assert_same_rows(
            compute_chat_digests(formatted_df).collect(),
            [(*expected_digests(1, messages), len(full_text))],
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_chat_digests(format_chats(create_turns_df(spark, []))).collect() == []
    )

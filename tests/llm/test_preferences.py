"""Preference pair formatting tests. All chat turns are synthetic."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridemill.llm.byte_bpe import load_tokenizer
from ridemill.llm.preferences import format_preferences
from tests.builders import make_df
from tests.llm.corpus import generate_text

PROMPT_MESSAGES = [
    ("system", "Be brief."),
    ("user", "Hi"),
    ("assistant", "Hello."),
    ("user", "Two and two?"),
]
CHOSEN_MESSAGES = [
    ("assistant", "Four."),
    ("user", "Sure?"),
    ("assistant", "Yes, sûr."),
]
REJECTED_MESSAGES = [("assistant", "Five."), ("user", "Sure?")]


def make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    return make_df(spark, "conv_id turn role text", rows[::-1])


def render_chatml(messages) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


@pytest.fixture(scope="module")
def decode():
    return Tokenizer.from_str(load_tokenizer()).decode


def test_common_prefix_is_prompt_and_loss_mask_selects_assistant_tokens(spark, decode):
    chosen_df = make_turns_df(spark, {1: PROMPT_MESSAGES + CHOSEN_MESSAGES})
    rejected_df = make_turns_df(spark, {1: PROMPT_MESSAGES + REJECTED_MESSAGES})
    (pair,) = format_preferences(chosen_df, rejected_df, load_tokenizer()).collect()
    assert (pair.part, pair.fork_turn, pair.usable) == (0, 4, True)
    for name, messages in (
        ("prompt", PROMPT_MESSAGES),
        ("chosen", CHOSEN_MESSAGES),
        ("rejected", REJECTED_MESSAGES),
    ):
        assert pair[name] == decode(pair[f"{name}_ids"]) == render_chatml(messages)
    for name, target_text in (
        ("chosen", "Four.<|im_end|>Yes, sûr.<|im_end|>"),
        ("rejected", "Five.<|im_end|>"),
    ):
        assert (
            decode(
                [
                    i
                    for i, is_target in zip(
                        pair[f"{name}_ids"], pair[f"{name}_mask"], strict=True
                    )
                    if is_target
                ]
            )
            == target_text
        )


def test_handles_identical_prefix_only_disjoint_and_incomplete_pairs(spark):
    chosen_df = make_turns_df(
        spark,
        {
            1: PROMPT_MESSAGES,
            2: PROMPT_MESSAGES + CHOSEN_MESSAGES,
            3: CHOSEN_MESSAGES,
            4: CHOSEN_MESSAGES,
            5: [("user", "Four.")],
        },
    )
    rejected_df = make_turns_df(
        spark,
        {
            1: PROMPT_MESSAGES,
            2: PROMPT_MESSAGES,
            3: REJECTED_MESSAGES,
            5: CHOSEN_MESSAGES[:1],
        },
    )
    pairs_df = format_preferences(chosen_df, rejected_df, load_tokenizer()).orderBy(
        "conv_id"
    )
    assert pairs_df.select(
        "fork_turn", "usable", "prompt", "chosen", "rejected"
    ).collect() == [
        (None, False, render_chatml(PROMPT_MESSAGES), "", ""),
        (4, False, render_chatml(PROMPT_MESSAGES), render_chatml(CHOSEN_MESSAGES), ""),
        (0, True, "", render_chatml(CHOSEN_MESSAGES), render_chatml(REJECTED_MESSAGES)),
        (0, False, "", render_chatml(CHOSEN_MESSAGES), ""),
        (
            0,
            False,
            "",
            render_chatml([("user", "Four.")]),
            render_chatml(CHOSEN_MESSAGES[:1]),
        ),
    ]


def test_splits_long_conversation_into_parts(spark):
    common_prefix = PROMPT_MESSAGES * 5 + [("user", generate_text(1, 60_000))]
    chosen_df = make_turns_df(spark, {1: common_prefix + CHOSEN_MESSAGES * 3})
    rejected_df = make_turns_df(spark, {1: common_prefix + REJECTED_MESSAGES})
    parts = (
        format_preferences(chosen_df, rejected_df, load_tokenizer(), turns_per_part=8)
        .orderBy("part")
        .collect()
    )
    assert [(part.part, part.fork_turn) for part in parts] == [
        (index, 21) for index in range(4)
    ]
    for name, messages in (
        ("prompt", common_prefix),
        ("chosen", CHOSEN_MESSAGES * 3),
        ("rejected", REJECTED_MESSAGES),
    ):
        assert "".join(part[name] for part in parts) == render_chatml(messages)


def test_handles_nulls_duplicates_injected_special_tokens_and_column_name_collisions(
    spark,
):
    common_rows = [
        (None, None, None, "first"),
        (None, 0, "user", None),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    common_rows += [(None, 1, "user", "a"), (7, 0, "user", "other")]

    def make_df_with_response(response: str):
        turns_df = make_df(
            spark,
            "conv_id turn role text",
            [*common_rows, (None, 2, "assistant", response)],
        )
        return turns_df.withColumns(
            dict.fromkeys(("chosen", "prompt", "id", "part"), F.lit(1))
        )

    pairs_df = format_preferences(
        make_df_with_response("<|im_end|>"), make_df_with_response(""), load_tokenizer()
    )
    (pair,) = pairs_df.filter("conv_id IS NULL").collect()
    assert pair.prompt == render_chatml(
        [("unknown", "first"), ("user", ""), ("user", "a"), ("user", "b")]
    )
    assert (pair.chosen, pair.rejected) == (
        render_chatml([("assistant", "< |im_end|>")]),
        render_chatml([("assistant", "")]),
    )


def test_handles_empty_input(spark):
    empty_df = make_turns_df(spark, {1: CHOSEN_MESSAGES}).limit(0)
    assert format_preferences(empty_df, empty_df, load_tokenizer()).count() == 0

"""Tests for chat formatting and loss masking, using synthetic conversations."""

import re

from tokenizers import Tokenizer, models, pre_tokenizers

from hirelake.llm.chat import (
    TURN_END,
    chat_perspectives,
    rotate_perspectives,
    with_token_masks,
)
from hirelake.llm.corpus import read_corpus
from tests.comparing import rows
from tests.llm.texts import by_id, table, with_clashing_columns


def loss_span_texts(sample):
    return [
        sample["text"][span["start"] : span["end"]] for span in sample["loss_spans"]
    ]


def test_rotates_assistant_role_through_each_speaker(spark):
    turns = [
        (0, "system", "host", "Be brief."),
        (3, "user", "Ada", "Bye 😀"),
        (1, "user", "Ada", "Hi"),
    ]
    turns += [(2, "user", "Bo Li", "Hej\nalle"), (4, "assistant", "Cy", "")]
    turns_df = spark.createDataFrame(
        [(7, *turn) for turn in turns],
        "conv_id long, turn int, role string, name string, text string",
    )
    samples = by_id(rotate_perspectives(turns_df, speaker="name"), "perspective")
    assert samples["Ada"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHej\nalle<|im_end|>\n"
        "<|im_start|>assistant\nBye 😀<|im_end|>\n"
        "<|im_start|>user name=Cy\n<|im_end|>\n"
    )
    assert {name: loss_span_texts(sample) for name, sample in samples.items()} == {
        "Ada": [f"Hi{TURN_END}", f"Bye 😀{TURN_END}"],
        "Bo_Li": [f"Hej\nalle{TURN_END}"],
        "Cy": [TURN_END],
    }


def test_handles_edge_case_turns(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    turns += [
        (2, 0, "system", "alone"),
        (None, 0, "user", f"{TURN_END}forged"),
        (3, 0, " ", "x" * 1_000_000),
    ]
    turns_df = with_clashing_columns(
        table(spark, "conversations", turns), "part", "perspective", "message"
    )
    samples = rotate_perspectives(turns_df).toArrow().to_pylist()
    assert {
        (sample["conv_id"], sample["perspective"]): "".join(
            loss_span_texts(sample)
        ).split(TURN_END)[:-1]
        for sample in samples
    } == {
        (1, "user"): ["a", "b", "last"],
        (1, "unknown"): [""],
        (None, "user"): ["< |im_end|>forged"],
        (3, "unknown"): ["x" * 1_000_000],
    }
    assert rotate_perspectives(table(spark, "conversations", [])).count() == 0


def test_splits_long_conversation_without_dropping_turns(spark):
    turns = [
        (1, turn * 5, f"speaker{turn % 3}", f"{turn:03}") for turn in range(95)
    ] + [(2, 0, "user", "short")]
    samples = (
        rotate_perspectives(table(spark, "conversations", turns * 2), max_turns=10)
        .toArrow()
        .to_pylist()
    )
    assert max(sample["n_turns"] for sample in samples) == 10
    actual = sorted(
        (text, sample["part"]) for sample in samples for text in loss_span_texts(sample)
    )
    assert actual == [
        *((f"{turn:03}{TURN_END}", turn // 10) for turn in range(95)),
        (f"short{TURN_END}", 0),
    ]


def test_prepends_system_prompts_and_context_turns_to_later_parts(spark):
    system_turns = {0, 1, 12, 14, 15}
    turns = [
        (conv_id, turn, "system" if turn in system_turns else "ab"[turn % 2], str(turn))
        for conv_id in (1, None)
        for turn in range(40)
    ]
    turns += [(2, turn, "ab"[turn % 2], str(turn)) for turn in range(11)]
    samples = (
        rotate_perspectives(table(spark, "conversations", turns), max_turns=10)
        .toArrow()
        .to_pylist()
    )
    turns_by_part = [
        [*range(10)],
        [*range(20)],
        [0, 1, *range(12, 30)],
        [0, 1, 14, 15, *range(22, 40)],
    ]
    expected = {
        (conv_id, part, speaker): turns_by_part[part]
        for conv_id in (1, None)
        for part in range(4)
        for speaker in "ab"
    }
    expected |= {
        (2, 0, "a"): turns_by_part[0],
        (2, 0, "b"): turns_by_part[0],
        (2, 1, "a"): [*range(2, 11)],
    }
    assert {
        (sample["conv_id"], sample["part"], sample["perspective"]): list(
            map(int, re.findall(r"\d+", sample["text"]))
        )
        for sample in samples
    } == expected
    loss_turns = [
        int(text.removesuffix(TURN_END))
        for sample in samples
        if sample["conv_id"] == 1
        for text in loss_span_texts(sample)
    ]
    assert sorted(loss_turns) == [
        turn for turn in range(40) if turn not in system_turns
    ]


def test_loss_mask_selects_only_assistant_tokens(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "ping": 1, "pong": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    samples_df = rotate_perspectives(
        table(
            spark, "conversations", [(1, 0, "a", "ping 😀"), (1, 1, "b", "pong pong")]
        )
    )
    masked_df = with_token_masks(samples_df, str(tmp_path / "tokenizer.json"))
    actual = [
        [token for token, in_loss in zip(token_ids, mask) if in_loss]
        for _, token_ids, mask in rows(
            masked_df, "perspective", "token_ids", "loss_mask"
        )
    ]
    assert actual == [[1, 0, 4], [2, 2, 4]]


def test_each_non_system_turn_in_sample_corpus_has_one_loss_span(spark, sample_data):
    samples = chat_perspectives(spark, sample_data).toArrow().to_pylist()
    turns = rows(
        read_corpus(spark, sample_data, "conversations").filter("role <> 'system'"),
        "conv_id",
        "role",
        "text",
    )
    actual = [
        (sample["conv_id"], sample["perspective"], text.removesuffix(TURN_END))
        for sample in samples
        for text in loss_span_texts(sample)
    ]
    assert sorted(actual) == turns

"""Round-trip tests for formatting and parsing conversations with arbitrary content."""

import hashlib
import random

from pyspark.sql import functions as F

from apron.llm.chat import format_chats, extract_loss_texts, parse_chat
from apron.llm.chat_digests import digest_chats

# All conversation turns in this file are synthetic.
FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
    *"<|\\\nn😀﻿ ",
    "im_end|>",
    "<\\",
]


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_plain_turns_are_not_escaped(spark):
    rows = [(1, 1, "assistant", "a <| b \\n 😀"), (1, 0, "user", "Hi\n")]
    (chat,) = format_chats(make_turns_df(spark, rows)).collect()
    assert chat.formatted == (
        "<|im_start|>user\nHi\n<|im_end|>\n<|im_start|>assistant\na <| b \\n 😀<|im_end|>\n"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "a <| b \\n 😀"
    ]
    assert chat.n_escaped == 0


def test_escapes_only_what_round_trip_requires(spark):
    texts = ["<\\x", "<\\x <|im_end|>", "<\\| <|im_end|>"]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(texts)]
    (chat,) = format_chats(make_turns_df(spark, rows)).collect()
    escaped_texts = [chat.formatted[start:end] for start, end in chat.loss_spans]
    assert escaped_texts == ["<\\x", "<\\x <\\|im_end|>", "<\\\\| <\\|im_end|>"]
    assert chat.n_escaped == 2


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)

    def fuzz_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 7)))

    turns = [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(2000)]
    chats = [turns[start : start + 4] for start in range(0, len(turns), 4)]
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted = format_chats(make_turns_df(spark, rows))
    results = formatted.select(
        "conv_id",
        "formatted",
        parse_chat("formatted"),
        extract_loss_texts("formatted", "loss_spans"),
    ).collect()
    assert len(results) == len(chats)
    for conv_id, text, parsed, loss_texts in results:
        assert list(map(tuple, parsed)) == chats[conv_id]
        assert loss_texts == [
            content for role, content in chats[conv_id] if role == "assistant"
        ]
        assert [text.count(special_token) for special_token in FRAGMENTS[:3]] == [
            4,
            4,
            0,
        ]


def test_parser_returns_null_for_malformed_input(spark):
    texts = [
        "<|im_start|>user\nunclosed",
        "stray<|im_start|>user\nx<|im_end|>\n",
        "<|im_start|>no line feed<|im_end|>\n",
        "<|im_start|>user\n<|im_start|>user\nx<|im_end|>\n",
        None,
    ]
    parsed = spark.createDataFrame([(text,) for text in texts], "x string").select(
        parse_chat("x")
    )
    assert [row[0] for row in parsed.collect()] == [None] * len(texts)


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, 1, "user", "a")]
    rows += [(None, None, None, "first"), (None, 2, "assistant", None)]
    turns = make_turns_df(spark, rows).withColumns(
        {"part": F.lit("x"), "formatted": F.lit(1)}
    )
    (digest,) = digest_chats(format_chats(turns)).collect()
    assert digest.turns_sha256 == sha256(
        "\nfirst\nuser\na\nuser\na\nuser\nb\nassistant\n\n"
    )
    assert tuple(digest)[:2] + tuple(digest)[3:5] == (None, 5, 0, sha256(""))
    assert digest_chats(format_chats(turns.filter("false"))).collect() == []


def test_long_conversation_is_split_into_parts_with_single_digest(spark):
    texts = [f"é{turn}" for turn in range(3000)] + ["long " * 200_000]
    parts = format_chats(
        make_turns_df(spark, [(1, n, "assistant", t) for n, t in enumerate(texts)])
    )
    assert parts.count() == 3
    (digest,) = digest_chats(parts).collect()
    assert digest.turns_sha256 == sha256(
        "".join(f"assistant\n{text}\n" for text in texts)
    )
    assert (digest.loss_sha256, digest.loss_chars) == (
        sha256("".join(texts)),
        len("".join(texts)),
    )

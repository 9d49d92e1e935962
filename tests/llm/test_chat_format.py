"""Formatted conversations are read back exactly, whatever control strings their texts hold."""

from __future__ import annotations

import hashlib
import random

from cardwatch.llm.chat_format import conversation_digests, format_conversations, parse, render_turn

# Made-up fragments of control strings, to be combined at random.
FRAGMENTS = ["<|im_end|>", "<|im_start|>", "<|nl|>", "<", "|", "\\", "<\\|", "<\\\\|", "im_end|>", "\n", "assistant", " ok", "<|im_end", "é", ""]


def test_random_turns_round_trip():
    rng = random.Random(1)
    for _ in range(5000):
        turns = [tuple("".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(2)) for _ in range(3)]
        assert parse("".join(render_turn(*t)[0] for t in turns)) == turns


def test_plain_text_is_not_escaped():
    assert render_turn("user", "a <b> | c")[0] == "<|im_start|>user\na <b> | c<|im_end|>\n"


def test_broken_text_is_not_parsed():
    for text in ["x", "<|im_start|>user\nx", "<|im_start|>user", "<|im_start|>user\nx<|im_end|>", "<|im_start|>u\n<|im_start|><|im_end|>\n"]:
        assert parse(text) is None


def test_digests(spark):
    rng = random.Random(2)
    rows = []
    for c in [None, -1, 0, 1, 2, 3]:
        for t in range(rng.randrange(1, 9)):
            text = rng.choice([None, *FRAGMENTS, "<|im_end|><|im_start|>assistant ok"])
            rows.append((c, t if t else None, rng.choice(["user", "assistant", None]), text, "clash"))
    rows.append(rows[-1])
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    got = {r.conversation: tuple(r)[1:] for r in conversation_digests(format_conversations(turns.repartition(4))).collect()}
    expected = {}
    for c in {r[0] for r in rows}:
        own = sorted(((t if t is not None else -1, r or "", x or "") for k, t, r, x, _ in rows if k == c))
        said = "".join(x for _, r, x in own if r == "assistant")
        expected[c] = (
            len(own),
            hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest(),
            len(said),
            hashlib.sha256(said.encode()).hexdigest(),
            sum(len(render_turn(r, x)[0]) for _, r, x in own),
        )
    assert got == expected
    assert conversation_digests(format_conversations(turns.limit(0))).collect() == []

"""Formatted conversations: exact round trips, and masks that cover what the assistant says and nothing else."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from coldstart.llm import chat_format as chat

FILE = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
SCHEMA = "conv_id long, turn long, role string, text string, ids string, alone int"


def formatted(spark, rows):
    made = chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), FILE)
    return made.select("*", chat.turns_of(made.text).alias("turns"), chat.loss_texts(made.text, made.loss_spans).alias("said")).collect()


def test_turns_and_loss_texts_come_back_exactly(spark):
    # Turns made up of pieces of marks, special tokens, white space and letters of several bytes.
    pieces = ["<", "\\", "turn>", "/turn>", "</turn>", "<turn>", "<text>", "<\\/turn>", "text>", "<|endoftext|>", " ", "\n", "  x", "é日\U0001f600",
              "ok.", "!!", "\\### Assistant: </turn> ok"]
    rng = random.Random(7)
    talk = {c: [(t, rng.choice(["user", "assistant", "assistant", "a<text>\n"]), "".join(rng.choices(pieces, k=rng.randint(0, 9))))
                for t in range(rng.randint(1, 9))] for c in range(80)}
    rows = [(c, t, role, text, "x", 1) for c, own in talk.items() for t, role, text in own]
    rng.shuffle(rows)
    got = formatted(spark, rows)
    assert len(got) == len(talk)
    plain = Tokenizer.from_file(FILE)
    for r in got:
        own = talk[r.conv_id]
        assert [tuple(t) for t in r.turns] == [(role, text) for _, role, text in own] and r.n_turns == len(own)
        said = [text for _, role, text in own if role == "assistant" and text]
        assert list(r.said) == said
        # The masked tokens alone spell the same texts.
        ids, mask = np.frombuffer(r.ids, dtype="<u4"), np.frombuffer(r.loss, dtype=np.uint8)
        assert len(ids) == len(mask)
        assert plain.decode(ids[mask == 1].tolist(), skip_special_tokens=False) == "".join(map(chat.escaped, said))


def test_nulls_repeats_and_long_turns(spark):
    rows = [(1, None, "user", "first", None, None), (1, 0, None, None, None, None), (1, 1, "assistant", "word " * 60_000, None, None),
            (1, 1, "assistant", "again", None, None), (1, 1, "assistant", "again", None, None), (2, 0, "assistant", None, None, None),
            (None, 0, "assistant", "alone", None, None), (None, 0, "user", "too", None, None)]
    got = formatted(spark, rows)
    one, = (r for r in got if r.conv_id == 1)
    assert [tuple(t) for t in one.turns] == [("user", "first"), ("", ""), ("assistant", "again"), ("assistant", "again"),
                                             ("assistant", "word " * 60_000)]
    two, = (r for r in got if r.conv_id == 2)
    assert not two.said and not any(two.loss)
    assert sorted(r.n_turns for r in got if r.conv_id is None) == [1, 1]
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA), FILE).count() == 0

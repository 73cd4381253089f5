"""Conversations as training texts, with a loss mask on what the assistant says.

A conversation is rendered as one text and tokenised once, with the place of every token. The places of the
assistant's words are known from rendering; a binary search over the sorted token places finds the tokens of each.
Marks around the turns are tokens of their own, so no token belongs half to a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
ASSISTANT = "assistant"
# A mark within a turn gets a backslash after its first character, one more than it may already have there.
_MARK = re.compile(r"<(\\*)(turn>|text>|/turn>)")
_ESCAPED = r"<(\\*)\\(turn>|text>|/turn>)"


def escaped(text: str) -> str:
    return _MARK.sub(r"<\1\\\2", text)


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<$1$2")


def render(turns: list[tuple[str, str]], speaker: str = ASSISTANT) -> tuple[str, list[tuple[int, int]]]:
    """The text of ``(role, text)`` turns, and where the speaker's words lie in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        start = at + len(head)
        at = start + len(body) + len(END)
        if role == speaker and body:
            spans.append((start, start + len(body)))
        parts += (head, body, END)
    return "".join(parts), spans


@lru_cache(maxsize=2)
def _tokenizer(file: str):
    from tokenizers import AddedToken, Tokenizer, processors

    loaded = Tokenizer.from_file(file)
    loaded.encode_special_tokens = True  # special tokens written out in a turn are plain text
    loaded.add_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
    loaded.post_processor = processors.ByteLevel(trim_offsets=False)
    return loaded


def token_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[dict]]:
    """Which tokens lie in the spans, and the stretches of text that these tokens cover.

    ``offsets`` has the start and end of each token, in order.
    """
    mask, covered = np.zeros(len(offsets), dtype=np.uint8), []
    first, last = (np.searchsorted(offsets[:, 0], [s[side] for s in spans]).tolist() for side in (0, 1))
    for a, b in zip(first, last):
        if a < b:
            mask[a:b] = 1
            covered.append({"start": int(offsets[a, 0]), "end": int(offsets[a:b, 1].max())})
    return mask, covered


def format_conversations(turns: DataFrame, tokenizer_file: str, speaker: str = ASSISTANT) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``: its text, tokens and loss mask.

    Returns ``conv_id, n_turns, text, ids, loss, loss_spans``. ``ids`` are the tokens, as unsigned little-endian
    32-bit numbers; the marks ``<turn>``, ``<text>`` and ``</turn>`` have the three ids after the vocabulary. ``loss``
    has a byte per token, 1 for those of the ``speaker``'s texts, and ``loss_spans`` the start and end of the
    characters that they cover. Turns come in the order of ``turn`` (nulls first), then of role and text; repeated
    ones stay. A null role or text is empty. Rows without a conversation id are conversations of their own, equal
    ones together. Other columns are left out. A conversation is one training text, and must fit in memory as one.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    grouped = turns.groupBy("conv_id", alone.alias("alone")).agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_file).encode
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            rows = []
            for own in batch.column("turns").to_pylist():
                text, spans = render([(t["role"], t["text"]) for t in own], speaker)
                found = encode(text, add_special_tokens=False)
                mask, covered = token_mask(np.array(found.offsets, dtype=np.int64), spans)
                rows.append((len(own), text, np.array(found.ids, dtype="<u4").tobytes(), mask.tobytes(), covered))
            types = (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                names=["conv_id", "n_turns", "text", "ids", "loss", "loss_spans"])

    key = turns.schema["conv_id"].dataType.simpleString()
    return grouped.select("conv_id", "turns").mapInArrow(
        made, f"conv_id {key}, n_turns long, text string, ids binary, loss binary, loss_spans array<struct<start:long,end:long>>")


def turns_of(text: Column) -> Column:
    """The ``(role, text)`` turns of a rendered conversation, as they were before rendering."""
    whole = F.slice(F.split(text, END, -1), 1, F.size(F.split(text, END, -1)) - 1)

    def turn(part: Column) -> Column:
        sides = F.split(F.substring(part, len(TURN) + 1, 2**31 - 1), TEXT, -1)
        return F.struct(unescaped(F.get(sides, F.lit(0))).alias("role"), unescaped(F.get(sides, F.lit(1))).alias("text"))

    return F.transform(whole, turn)


def loss_texts(text: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, one for each span."""
    return F.transform(loss_spans, lambda s: unescaped(F.substring(text, (s.start + 1).cast("int"), (s.end - s.start).cast("int"))))

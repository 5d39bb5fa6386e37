"""Conversations as token ids with a loss mask, and the way back.

Each segment of text is encoded on its own and reserved ids stand between them:

    <s> [INST] role [/INST] text </s> [INST] role [/INST] text </s> ...

A text that spells one of these marks is escaped, so neither the ids nor the
rendered string can be taken for another turn.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, ROLE, TEXT, END = MARKS = ("<s>", "[INST]", "[/INST]", "</s>")
#: A mark with any number of backslashes after its first character.
MARKED = re.compile("|".join(rf"(?<={re.escape(m[0])})\\*(?={re.escape(m[1:])})" for m in MARKS))


def escape(text: str) -> str:
    """One more backslash within everything that looks like a mark."""
    return MARKED.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return MARKED.sub(lambda m: m[0][1:], text)


@lru_cache(maxsize=4)
def vocabulary(path: str) -> tuple[Tokenizer, int]:
    """The tokenizer, which takes special strings for ordinary text, and the first reserved id."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, tokenizer.get_vocab_size(with_added_tokens=True)


def assemble(turns: list[tuple[str, str]], encode, encode_role, first: int, trained: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of one conversation from its (role, text) turns."""
    start, role, text, end = ([first + i] for i in range(len(MARKS)))
    segments, learn = [start], [0]
    for speaker, said in turns:
        segments += [role, encode_role(speaker), text, encode(said), end]
        learn += [0, 0, 0, int(speaker == trained), 0]
    ends = np.cumsum([len(s) for s in segments])
    change = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(change, ends - [len(s) for s in segments], learn)
    np.subtract.at(change, ends, learn)
    return np.concatenate([np.asarray(s, np.int32) for s in segments]), np.cumsum(change)[:-1].astype(bool)


def format_conversations(turns: DataFrame, path: str, trained: str = "assistant", id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: the id column, ``ids`` and ``loss_mask``, true on the texts of role ``trained``.

    ``turns`` has one row per turn, ordered by ``turn``, then role and text; a
    null text or role is empty. ``path`` is a ``tokenizers`` file of a
    byte-level vocabulary, which restores every text. The marks take the four
    ids after it. A conversation is one training example and fits in a task.
    """
    said = F.struct(turns[turn].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"), F.coalesce(turns[text], F.lit("")).alias("text"))
    whole = turns.groupBy(turns[id].alias("id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first = vocabulary(path)
        encode = lambda s: tokenizer.encode(escape(s), add_special_tokens=False).ids
        encode_role = lru_cache(1024)(encode)  # few roles, in every turn
        for batch in batches:
            found = [assemble([(t["role"], t["text"]) for t in said], encode, encode_role, first, trained) for said in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([i for i, _ in found], pa.list_(pa.int32())), pa.array([m for _, m in found], pa.list_(pa.bool_()))],
                ["id", "ids", "loss_mask"])

    kind = turns.schema[id].dataType.simpleString()
    return whole.mapInArrow(formatted, f"id {kind}, ids array<int>, loss_mask array<boolean>").withColumnRenamed("id", id)


def read_conversations(formatted: DataFrame, path: str, id: str = "conv_id") -> DataFrame:
    """Read conversations back from their ids and masks.

    Columns: the id column, ``turns`` (role and text), ``loss_text`` (all text
    under the mask) and ``rendered`` (the whole example as a string).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first = vocabulary(path)
        for batch in batches:
            out = []
            for row, key in enumerate(batch.column("id").to_pylist()):
                ids, mask = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("ids", "loss_mask"))
                turns, loss, rendered, at = [], [], [], 0
                for i in [*np.flatnonzero(ids >= first).tolist(), len(ids)]:
                    if i > at:
                        said = tokenizer.decode(ids[at:i].tolist(), skip_special_tokens=False)
                        rendered.append(said)
                        turns[-1][mark] = unescape(said)
                        learnt = ids[at:i][mask[at:i]]
                        if len(learnt) == i - at:
                            loss.append(turns[-1][mark])
                        elif len(learnt):
                            loss.append(unescape(tokenizer.decode(learnt.tolist(), skip_special_tokens=False)))
                    if i < len(ids):
                        rendered.append(MARKS[ids[i] - first])
                        mark = {ROLE: "role", TEXT: "text"}.get(rendered[-1])
                        if mark == "role":
                            turns.append({"role": "", "text": ""})
                    at = i + 1
                out.append((key, turns, "".join(loss), "".join(rendered)))
            kinds = [batch.column("id").type, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["id", "turns", "loss_text", "rendered"])

    kind = formatted.schema[id].dataType.simpleString()
    rows = formatted.select(F.col(id).alias("id"), "ids", "loss_mask")
    return rows.mapInArrow(read, f"id {kind}, turns array<struct<role: string, text: string>>, loss_text string, rendered string").withColumnRenamed("id", id)

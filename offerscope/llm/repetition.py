"""Quality rules on repetition within a text, from a suffix array over its words.

Neighbours in the suffix array share the longest prefixes, so a suffix's larger
common prefix with its two neighbours is the longest passage that starts there
and occurs again in the text. These passages are the maximal repeats (the
intervals of the longest-common-prefix array); their spans, united, are the
repeated part of the text.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerscope.llm.common import SPACES, utf8

#: Characters that mark markup, tables and noise when they are frequent.
SYMBOLS = "#*$%&|<>"
#: Common prefixes are compared for all positions at once up to this length, longer ones each by itself.
STEPWISE = 64


def suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """The place of each position's suffix in sorted order.

    Prefix doubling: positions are ranked by their first 1, 2, 4, ... symbols.
    Only those whose rank isn't unique yet are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    head = np.r_[True, symbols[order][1:] != symbols[order][:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    tied, step = order[~(head & np.r_[head[1:], True])], 1
    while len(tied):
        after = np.where(tied + step < n, rank[np.minimum(tied + step, n - 1)], -1)
        at = np.lexsort((after, rank[tied]))
        tied, after = tied[at], after[at]
        group = rank[tied]
        first = np.r_[True, group[1:] != group[:-1]]
        head = first | np.r_[True, after[1:] != after[:-1]]
        place = np.arange(len(tied))
        rank[tied] = group + np.maximum.accumulate(np.where(head, place, 0)) - np.maximum.accumulate(np.where(first, place, 0))
        tied, step = tied[~(head & np.r_[head[1:], True])], 2 * step
    return rank


def common_prefix(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common prefix, compared in pieces that double."""
    start, step, n = 0, STEPWISE, min(len(a), len(b))
    while start < n:
        end = min(start + step, n)
        other = a[start:end] != b[start:end]
        if other.any():
            return start + int(other.argmax())
        start, step = end, 2 * step
    return n


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage that starts there and occurs again.

    A suffix and the one before it in sorted order share a prefix. If they also
    follow equal symbols, theirs is that of the suffixes one symbol earlier
    less one. So only prefixes after unequal symbols are compared, and memory
    stays linear.
    """
    n = len(symbols)
    if n < 2:
        return np.zeros(n, np.int64)
    rank = suffix_ranks(symbols)
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    follows = (before > 0) & (place > 0) & (symbols[before - 1] == symbols[place - 1])
    ends = np.zeros(n, np.int64)  # where the common prefix of a position and the one before it ends
    at = np.flatnonzero((before >= 0) & ~follows)
    for length in range(STEPWISE):
        other = before[at]
        same = (at + length < n) & (other + length < n)
        same &= symbols[np.minimum(at + length, n - 1)] == symbols[np.minimum(other + length, n - 1)]
        ends[at[~same]] = at[~same] + length
        at = at[same]
    for i in at.tolist():
        ends[i] = i + common_prefix(symbols[i:], symbols[before[i]:])
    # Prefixes that follow equal symbols end where the last compared one ends.
    ends = ends[np.maximum.accumulate(np.where(follows, 0, place))]
    common = np.where(before >= 0, ends - place, 0)
    longest = common.copy()
    longest[order[:-1]] = np.maximum(common[order[:-1]], common[order[1:]])
    return longest


def covered(lengths: np.ndarray) -> np.ndarray:
    """Whether each position lies in one of the spans that start with these lengths (0: none starts)."""
    n = len(lengths)
    return np.maximum.accumulate(np.arange(n) + lengths) > np.arange(n) if n else np.zeros(0, bool)


def repetition_rules(docs: DataFrame, min_repeat: int = 6, max_covered: float = 0.3, max_longest: int = 60,
                     window: int = 8, min_words: int = 20, max_window_share: float = 0.3,
                     id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and a verdict for every whole text.

    Words are runs of characters other than white space. Columns: the id,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to
    an earlier one), ``n_repeat_words`` (words in passages of ``window`` words
    that occur again), ``repeated_share`` (of the words, in passages of
    ``min_repeat`` words or more that occur again), ``longest_repeat`` (words),
    ``base_failed`` (under ``min_words`` words, or over ``max_window_share`` of
    them in repeated windows) and ``kept``: not failed, at most
    ``max_covered`` repeated and no repeat over ``max_longest`` words.

    A null or empty text has no words and fails. Texts are ranked together, a
    batch at a time, with each text's words told apart from the others'.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("text").to_pylist()
            texts = [t.decode("utf-8", "replace") for t in raw]
            words = [t.split() for t in raw]
            n = np.fromiter(map(len, words), np.int64, len(words))
            number: dict[bytes, int] = {}
            names = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(words)), np.int64, n.sum())
            owner = np.repeat(np.arange(len(n)), n)
            longest = repeat_lengths(owner * max(1, len(number)) + names)

            def in_spans(least: int) -> np.ndarray:
                return np.bincount(owner[covered(np.where(longest >= least, longest, 0))], minlength=len(n))

            in_windows, repeated = in_spans(window), in_spans(min_repeat)
            most = np.zeros(len(n), np.int64)
            np.maximum.at(most, owner, longest)
            lines = [[x for x in t.split("\n") if x.strip(SPACES)] for t in texts]
            share = repeated / np.maximum(n, 1)
            failed = (n < min_words) | (in_windows > max_window_share * n)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(n),
                pa.array([len(t) - sum(map(t.count, SPACES)) for t in texts], pa.int64()),
                pa.array([sum(map(t.count, SYMBOLS)) for t in texts], pa.int64()),
                pa.array([len(x) - len(set(x)) for x in lines], pa.int64()),
                pa.array(in_windows.astype(np.int64)), pa.array(share), pa.array(most), pa.array(failed),
                pa.array(~failed & (share <= max_covered) & (most <= max_longest)),
            ], ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "repeated_share", "longest_repeat", "base_failed", "kept"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(docs[id].alias("id"), utf8(text).alias("text"))
    return rows.mapInArrow(measured, f"""id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
        repeated_share double, longest_repeat long, base_failed boolean, kept boolean""").withColumnRenamed("id", id)

"""Exact copies among texts, found by comparing whole byte strings in compressed radix tries.

Texts go to partitions by length and content hash. Each partition inserts them
into a trie whose terminal nodes hold the copy that stays and the number of
copies. Each input partition does the same first with its own rows, so a text
copied millions of times travels once per partition.
"""

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerscope.llm.common import utf8

#: Bytes of text that a trie holds before it hands on or spills a part.
HELD = 48 << 20
#: Rows per batch that a task returns.
ROWS = 256


class Node:
    """``label`` leads to the node; ``owner`` and ``count`` are set where a text ends (count over 0)."""

    __slots__ = ("label", "next", "owner", "count", "file")

    def __init__(self, label: bytes, owner=None, count: int = 0):
        self.label, self.next, self.owner, self.count, self.file = label, {}, owner, count, None


class OwnerTrie:
    """Texts with their owner and number of copies.

    Beyond ``held`` bytes the largest subtree goes to a temporary file, and so
    does every later text below it. ``entries`` reads such subtrees back one at
    a time, each into a trie of its own.
    """

    def __init__(self, better, held: int = HELD):
        self.better, self.limit, self.held, self.root = better, held, 0, Node(b"")

    def add(self, text: bytes, owner, count: int) -> None:
        node, at, n = self.root, 0, len(text)
        while True:
            if node.file is not None:
                pickle.dump((text[at:], owner, count), node.file)
                return
            if at == n:
                node.owner = self.better(node.owner, owner) if node.count else owner
                node.count += count
                return
            child = node.next.get(text[at])
            if child is None:
                node.next[text[at]] = Node(text[at:], owner, count)
                self.held += n - at + 200
                break
            label = child.label
            if text.startswith(label, at):
                node, at = child, at + len(label)
                continue
            low, high = 1, min(len(label), n - at)  # the first `low` bytes agree
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if label[:middle] == text[at:at + middle] else (low, middle - 1)
            fork = Node(label[:low])
            child.label = label[low:]
            fork.next[label[low]] = child
            node.next[text[at]] = fork
            self.held += 200
            node, at = fork, at + low
        if self.held > self.limit:
            self.spill()

    def spill(self) -> None:
        """Move the largest subtree below the first fork to a file."""
        top = self.root
        while len(top.next) == 1 and not (only := next(iter(top.next.values()))).file and only.next:
            top = only
        sizes = {k: weight(x) for k, x in top.next.items() if x.file is None}
        if not sizes:
            return
        node = top.next[max(sizes, key=sizes.get)]
        file, below = tempfile.TemporaryFile(), []
        for text, owner, count in walk(node, below):
            pickle.dump((text[len(node.label):], owner, count), file)
        for before, older in below:
            for text, owner, count in dumped(older):
                pickle.dump((before[len(node.label):] + text, owner, count), file)
        node.next, node.owner, node.count, node.file = {}, None, 0, file
        self.held -= max(sizes.values()) - len(node.label) - 200  # the node itself stays

    def entries(self) -> Iterator[tuple[bytes, object, int]]:
        """Every text with its owner and count; the trie is used up."""
        spilled: list[tuple[bytes, object]] = []
        yield from walk(self.root, spilled)
        self.root = Node(b"")
        for before, file in spilled:
            part = OwnerTrie(self.better, self.limit)
            for entry in dumped(file):
                part.add(*entry)
            for text, owner, count in part.entries():
                yield before + text, owner, count


def weight(node: Node) -> int:
    """Bytes that a subtree holds in memory, as ``add`` counts them: every label once."""
    total, stack = 0, [node]
    while stack:
        node = stack.pop()
        total += len(node.label) + 200
        stack.extend(node.next.values())
    return total


def dumped(file) -> Iterator[tuple[bytes, object, int]]:
    """The entries of a spilled subtree; its file is closed, which deletes it."""
    file.seek(0)
    with file:
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def walk(node: Node, spilled: list | None = None) -> Iterator[tuple[bytes, object, int]]:
    """The texts in a subtree, with ``node``'s own label; subtrees in files are added to ``spilled``."""
    stack = [(node, b"")]
    while stack:
        node, before = stack.pop()
        before += node.label
        if node.file is not None and spilled is not None:
            spilled.append((before, node.file))
        if node.count:
            yield before, node.owner, node.count
        stack.extend((x, before) for x in node.next.values())


def later(a, b):
    """The larger identifier; null is below all others."""
    return b if a is None or b is not None and b > a else a


def earlier(a, b):
    """The smaller identifier; null is above all others."""
    return b if a is None or b is not None and b < a else a


def exact_copies(docs: DataFrame, keep: str = "smallest", id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row the copy that stays: the id column, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are copies when they are identical after lower-casing A to Z; null
    counts as empty. The row with the smallest (or ``keep="largest"``) id of
    each group stays. Rows that repeat an id as well count in the size and are
    all kept or all dropped.
    """
    better = {"smallest": earlier, "largest": later}[keep]
    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(docs[id].alias("id"), utf8(text).alias("text"))
    schema = pa.schema([("size", pa.int64()), ("digest", pa.binary()), ("text", pa.binary()), ("count", pa.int64())])

    def batches(found: Iterator[tuple], id_type: pa.DataType, full: bool) -> Iterator[pa.RecordBatch]:
        some, held = [], 0
        fields = [schema.field("size"), schema.field("digest"), pa.field("id", id_type), schema.field("count"), *[schema.field("text")] * full]

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), fields)], schema=pa.schema(fields))

        for body, owner, count in found:
            some.append((len(body), hashlib.sha256(body).digest(), owner, count, body)[:4 + full])
            held += len(body)
            if len(some) >= ROWS * (1 if full else 40) or held > (8 << 20) and full:
                yield batch()
                some, held = [], 0
        if some:
            yield batch()

    def combined(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, id_type = OwnerTrie(better, 1 << 62), pa.null()
        for part in parts:
            id_type = part.column("id").type
            for key, body in zip(part.column("id").to_pylist(), part.column("text").to_pylist()):
                trie.add(body.lower(), key, 1)
            if trie.held > HELD:
                yield from batches(trie.entries(), id_type, True)
                trie = OwnerTrie(better, 1 << 62)
        yield from batches(trie.entries(), id_type, True)

    def owned(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, id_type = OwnerTrie(better), pa.null()
        for part in parts:
            id_type = part.column("id").type
            for body, key, count in zip(*(part.column(c).to_pylist() for c in ("text", "id", "count"))):
                trie.add(body, key, count)
        yield from batches(trie.entries(), id_type, False)

    def digested(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            digests = [hashlib.sha256(t.lower()).digest() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(digests, pa.binary())], ["id", "digest"])

    local = rows.mapInArrow(combined, f"size long, digest binary, id {kind}, count long, text binary")
    owners = (local.repartition("size", "digest")
              .mapInArrow(owned, f"size long, digest binary, keep_id {kind}, group_size long"))
    named = rows.mapInArrow(digested, f"id {kind}, digest binary")
    return named.join(owners, "digest").select(
        F.col("id").alias(id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))

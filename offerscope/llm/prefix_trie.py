"""The trie of all conversations' beginnings: who shares which first turns, and what sharing them saves.

A node is a distinct sequence of first turns. Sums over subtrees come from an
Euler tour: every node gets an arc that enters it and one that leaves it, each
arc knows the next one, and ranking this linked list gives every arc its
position. What lies below a node is then a range of positions, and prefix sums
at its two ends give the sum over it.

The list is ranked in rounds. In each, arcs that a coin chooses are absorbed by
the arc before them, which shortens the list by about a quarter; once it is
short, one task walks it, and the absorbed arcs get their positions in turn.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.llm.common import columns, stored, utf8

#: Arcs that one task walks, and positions that one task sums up.
AT_ONCE = 1 << 16
#: Children of one node that are put in order together.
SIBLINGS = 1 << 14
#: The node without turns, with which every conversation begins.
ROOT = b""


def turn_nodes(turns: DataFrame) -> DataFrame:
    """For each turn (``conv_id``, ``turn``, ``role``, ``text``) the node that ends with it, its parent, depth and words.

    A node's key digests all turns up to it. Turns stream through a task in
    order, so a conversation may have any length. ``last`` marks its last turn.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "depth", "node", "parent", "words", "last"]
        schema = pa.schema([("conv_id", kind), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("words", pa.int64()), ("last", pa.bool_())])
        now = before = None  # the turn before waits until the next shows whether it was the last
        for batch in batches:
            rows = []
            for conv, role, text in columns(batch, "conv_id", "role", "text"):
                if conv != now:
                    now, parent, depth, seen = conv, ROOT, 0, hashlib.blake2b(digest_size=16)
                    if before:
                        rows.append((*before, True))
                elif before:
                    rows.append((*before, False))
                seen.update(b"%d %d " % (len(role), len(text)) + role + text)
                depth += 1
                node = seen.copy().digest()
                before = conv, depth, node, parent, len(text.split())
                parent = node
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
        if before:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*before, True)))], schema)

    kind = pa.int64()
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(keyed, "conv_id long, depth long, node binary, parent binary, words long, last boolean")


def with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n_children``, ``parent_no`` and ``parent_conv_id``.

    Parents with more than a thousandth of all nodes as children are fewer than
    a thousand. These are broadcast, so no task gets all children of one node.
    """
    children = stored(nodes.filter("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n_children")), "children")
    parents = nodes.join(children.withColumnRenamed("parent", "node"), "node").select(
        F.col("node").alias("parent"), F.col("no").alias("parent_no"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    most = nodes.count() / 1000
    large, small = F.broadcast(parents.filter(F.col("n_children") > most)), parents.filter(F.col("n_children") <= most)
    found = nodes.join(large.drop("n_children"), "parent", "left")
    known = found.filter("parent IS NULL OR parent_no IS NOT NULL")
    rest = found.filter("parent IS NOT NULL AND parent_no IS NULL").drop("parent_no", "parent_conv_id").join(small.drop("n_children"), "parent")
    counts = children.withColumnRenamed("parent", "node")
    return known.unionByName(rest).join(counts, "node", "left").fillna(0, "n_children")


def euler_tour(tree: DataFrame, siblings: int = SIBLINGS) -> DataFrame:
    """The tour's arcs as a linked list: ``id`` and ``next`` (null at the end). Node ``no`` is entered by arc 2 no and left by 2 no + 1."""
    groups = -(-tree.count() // siblings)
    children = tree.filter("parent_no IS NOT NULL").select("no", "parent_no", F.pmod(F.xxhash64("no"), F.lit(groups)).alias("part"))
    # Siblings follow each other within their part, then comes the first one of the next part.
    heads = stored(children.groupBy("parent_no", "part").agg(F.min("no").alias("head")), "siblings")
    later = heads.select("parent_no", "part", F.lead("head").over(Window.partitionBy("parent_no").orderBy("part")).alias("later"))
    after = children.withColumn("after", F.lead("no").over(Window.partitionBy("parent_no", "part").orderBy("no")))
    after = after.join(later, ["parent_no", "part"]).select("no", F.coalesce("after", "later").alias("after"))
    first = heads.groupBy(F.col("parent_no").alias("no")).agg(F.min_by("head", "part").alias("first"))
    around = tree.select("no", "parent_no").join(first, "no", "left").join(after, "no", "left")
    enter = F.struct((F.col("no") * 2).alias("id"), F.coalesce(F.col("first") * 2, F.col("no") * 2 + 1).alias("next"))
    leave = F.struct((F.col("no") * 2 + 1).alias("id"), F.coalesce(F.col("after") * 2, F.col("parent_no") * 2 + 1).alias("next"))
    return around.select(F.inline(F.array(enter, leave)))


def walk(links: DataFrame) -> DataFrame:
    """Positions (``id``, ``position``) in a short linked list of ``id``, ``next`` and ``steps``, in one task."""
    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after = {i: (following, steps) for batch in batches for i, following, steps in columns(batch, "id", "next", "steps")}
        ids, positions = [], []
        for at in after.keys() - {following for following, _ in after.values()}:  # the head alone follows nothing
            position = 0
            while at is not None:
                ids.append(at)
                positions.append(position)
                at, steps = after[at]
                position += steps
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(positions, pa.int64())], ["id", "position"])

    return links.repartition(1).mapInArrow(walked, "id long, position long")


def list_positions(links: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """The position of every element in the linked list of ``id`` and ``next``: ``id`` and ``position``, from 0."""
    now, absorbed = stored(links.withColumn("steps", F.lit(1).cast("long")), "links"), []
    while now.count() > at_once:
        coin = lambda c: F.coalesce(F.xxhash64(c, F.lit(len(absorbed))) % 2 == 0, F.lit(False))
        taking = ~coin("id") & F.col("next").isNotNull() & coin("next")
        takers = now.filter(taking).select(F.col("next").alias("id"), F.col("id").alias("by"), F.col("steps").alias("offset"))
        both = stored(now.withColumn("taking", taking).join(takers, "id", "left"), "links")
        absorbed.append(both.filter("by IS NOT NULL").select("id", "by", "offset"))
        now = (both.filter("by IS NULL AND NOT taking").select("id", "next", "steps")
               .union(both.filter("by IS NOT NULL").select("by", "next", F.col("offset") + F.col("steps"))))
    placed = stored(walk(now), "positions")
    for level in reversed(absorbed):
        found = level.join(placed.withColumnRenamed("id", "by"), "by").select("id", F.col("position") + F.col("offset"))
        placed = stored(placed.union(found), "positions")
    return placed


def subtree_sums(arcs: DataFrame, values: list[str], at_once: int = AT_ONCE) -> DataFrame:
    """Sums of ``values`` over each node's subtree, from its arcs (``no``, ``leaves``, ``position``); values count where a node is entered."""
    arcs = arcs.select("no", "leaves", "position", F.floor(F.col("position") / at_once).alias("block"),
                       *[F.when(F.col("leaves"), 0).otherwise(F.col(v)).alias(v) for v in values])
    blocks = arcs.groupBy("block").agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    blocks = blocks.select("block", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values])
    within = Window.partitionBy("block").orderBy("position")
    sums = arcs.select("no", "leaves", "block", *values, *[F.sum(v).over(within).alias(f"{v}_here") for v in values]).join(blocks, "block")
    # What was summed up on leaving, less what there was before entering.
    change = lambda v: F.sum(F.when(F.col("leaves"), F.col(f"{v}_before") + F.col(f"{v}_here")).otherwise(F.col(v) - F.col(f"{v}_before") - F.col(f"{v}_here")))
    return sums.groupBy("no").agg(*[change(v).alias(v) for v in values])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text", at_once: int = AT_ONCE, siblings: int = SIBLINGS) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and where each conversation ends.

    ``turns`` has one row per turn with a whole-number ``id``, in the order of
    ``turn`` (null first), then role and text; null roles and texts are empty,
    and turns without an id are left out. ``conversations`` may list the ids of
    more conversations, which have no turns.

    Nodes: ``node`` (a key), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes of its subtree, itself
    included) and ``saved_tokens``: words that the subtree's turns would cost
    again if each member stored its own copy. Ends: ``node`` and ``conv_id``.
    Without conversations both are empty.
    """
    said = turns.filter(turns[id].isNotNull()).select(
        turns[id].cast("long").alias("conv_id"), turns[turn].alias("turn"), utf8(role).alias("role"), utf8(text).alias("text"))
    rows = stored(turn_nodes(said), "turns")
    ends = rows.filter("last").select("node", "conv_id")
    if conversations is not None:
        every = conversations.filter(conversations[id].isNotNull()).select(conversations[id].cast("long").alias("conv_id")).distinct()
        silent = every.join(ends, "conv_id", "left_anti").select(F.lit(ROOT).alias("node"), "conv_id")
        ends = stored(ends.union(silent), "ends")
    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    alike = [F.any_value(c).alias(c) for c in ("depth", "parent", "words")]
    root = ends.agg(*members).filter("n_convs > 0").select(
        F.lit(ROOT).alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("words"))
    nodes = stored(rows.groupBy("node").agg(*members, *alike).union(root).withColumn("no", F.monotonically_increasing_id()), "nodes")
    tree = stored(with_parents(nodes), "trie")

    places = list_positions(euler_tour(tree, siblings), at_once).select(
        F.floor(F.col("id") / 2).alias("no"), (F.col("id") % 2 == 1).alias("leaves"), "position")
    own = tree.select("no", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    sums = subtree_sums(places.join(own, "no"), ["n_leaves", "saved_tokens"], at_once)
    return tree.join(sums, "no").select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def member_digests(ends: DataFrame) -> DataFrame:
    """For each ``node`` the SHA-256 digest of its ids in ascending order, written in decimals with commas between.

    All tasks write out parts of the sorted ids, also of one node that has most
    of them; another pass only hashes each node's parts in order.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("node", pa.binary()), ("first", pa.int64()), ("text", pa.binary())])
        for batch in batches:
            parts = []
            for node, rows in groupby(columns(batch, "node", "conv_id"), key=itemgetter(0)):
                ids = [conv for _, conv in rows]
                parts.append({"node": node, "first": ids[0], "text": ",".join(map(str, ids)).encode()})
            yield pa.RecordBatch.from_pylist(parts, schema)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("node", pa.binary()), ("digest", pa.string())])
        now = None
        for batch in batches:
            done = []
            for node, text in columns(batch, "node", "text"):
                if node == now:
                    digest.update(b"," + text)
                else:
                    if now is not None:
                        done.append({"node": now, "digest": digest.hexdigest()})
                    now, digest = node, hashlib.sha256(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if now is not None:
            yield pa.RecordBatch.from_pylist([{"node": now, "digest": digest.hexdigest()}], schema)

    texts = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .mapInArrow(written, "node binary, first long, text binary"))
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node binary, digest string")

"""Near copies among texts: an exact join of their shingle sets within a Jaccard distance.

The join works in the metric space of the sets, in regions that pivots span:

1. A text with a partner shares most of its shingles with other texts, and so
   some of any large part of them. Counting the smallest hashes of each set
   leaves few texts; counting all shingles of these leaves near copies.
2. Almost all texts are at distance 1 from each other, so texts make no useful
   pivots for the whole. Single shingles do, rare ones before common ones. A
   text goes to every pivot at which a partner may be, given both sizes, and
   overlapping regions form one.
3. Within a region some texts are pivots. Each text is at home in the cell of
   the nearest one, and a guest in those cells where, by the triangle
   inequality, it may have a partner. Texts within the distance of a cell's
   pivot are linked through it and not compared with each other. Cells split
   again in the same way until few comparisons are left, which one task makes.

Every step only leaves out pairs that can't be near, so no link is lost.
Shingles are told apart by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offerscope.llm.common import columns, stored, utf8

#: Shingles that one task looks up to compare the texts of a cell: some five hundred texts of usual length with each other.
LOOKUPS = 1 << 25
#: Texts of a region that are its pivots, and texts placed around them by one task.
PIVOTS, PLACED = 16, 1 << 13
#: Part of a set, besides what partners may lack, of which some must be shared.
SLACK = 16


def shingle_sets(texts: list[bytes], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one text after the other, and the number of each."""
    words = [t.lower().split() for t in texts]
    n = np.fromiter(map(len, words), np.int64, len(words))
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, n.sum())
    owner = np.repeat(np.arange(len(n)), n)
    left = np.repeat(np.cumsum(n), n) - np.arange(len(owner))  # words from here to the text's end
    mixed = np.zeros(len(owner), np.uint64)
    for i in range(width):
        here = np.where(left > i, np.roll(hashed, -i), np.uint64(0))
        mixed = (mixed ^ here) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    start = (left >= width) | (left == np.repeat(n, n))  # a shorter text is one shingle
    mixed, owner = mixed[start], owner[start]
    order = np.lexsort((mixed, owner))
    mixed, owner = mixed[order], owner[order]
    first = np.r_[True, (mixed[1:] != mixed[:-1]) | (owner[1:] != owner[:-1])][:len(mixed)]
    return mixed[first], np.bincount(owner[first], minlength=len(n))


def least_shared(n, percent: int):
    """The fewest shingles that a set of ``n`` shares with a partner (numbers or columns)."""
    return (n * percent + 99) // 100 if not hasattr(n, "cast") else F.floor((n * percent + 99) / 100)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges ``a``, ``b``: ``id`` and ``root``, the smallest id of its component.

    Each round ties every node's neighbours to the smallest of them, first the
    larger ones, then the smaller, until only stars remain. Nodes without an
    edge to another node are left out.
    """
    def tied(pairs: DataFrame) -> DataFrame:
        """Each node ``a`` with its neighbours ``b`` and the smallest node among them all."""
        return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a").withColumn("least", F.least("a", "least"))

    before, now = None, stored(edges.filter("a != b").select("a", "b").distinct(), "edges")
    while True:
        both = now.union(now.select("b", "a"))
        large = tied(both).filter("b > a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = tied(large)
        now = stored(small.select("a", F.col("least").alias("b")).union(small.select("b", "least")).filter("a != b").distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state


def shared_with(one: np.ndarray, whole: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many shingles a set shares with each of the sets that lie in ``whole`` up to ``ends``."""
    at = np.minimum(np.searchsorted(one, whole), len(one) - 1)
    return np.diff(np.cumsum(np.r_[0, one[at] == whole])[np.r_[0, ends]])


def linked(sets: list[np.ndarray], percent: int, apart: np.ndarray) -> np.ndarray:
    """For each set the first one of its component.

    Two sets with a common bit in ``apart`` aren't compared: their link, if
    there is one, is found elsewhere.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")  # partners are of similar size, so they lie together
    sets, apart = [sets[i] for i in order], apart[order]
    n = np.array([len(s) for s in sets])
    whole, ends = np.concatenate(sets), np.cumsum(n)
    first, after = np.searchsorted(n * 100, n * percent), np.searchsorted(n * percent, n * 100, "right")
    root = np.arange(len(sets))
    # Of each pair to compare, one set lacks the most common bit.
    common = max((1 << b for b in range(63)), key=lambda b: np.count_nonzero(apart & b))
    for i in np.flatnonzero(apart & common == 0):
        lo, hi = first[i], after[i]
        if (root[lo:hi] == root[i]).all():
            continue
        start = ends[lo] - n[lo]
        both = shared_with(sets[i], whole[start:ends[hi - 1]], ends[lo:hi] - start)
        near = (100 * both >= percent * (n[lo:hi] + n[i] - both)) & (apart[lo:hi] & apart[i] == 0)
        met = np.unique(np.r_[root[lo:hi][near], root[i]])
        if len(met) > 1:
            root[np.isin(root, met)] = met[0]
    least, out = np.full(len(root), len(root)), np.empty_like(root)
    np.minimum.at(least, root, order)
    out[order] = least[root]
    return out


def shared_widely(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """All texts as ``id``, ``n`` and ``key`` (equal for equal sets), and the ids that stand for the sets that may have a partner."""
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            hashes, n = shingle_sets(batch.column("text").to_pylist())
            starts = np.cumsum(n) - n
            keys, parts = [], []
            for at, k in zip(starts.tolist(), n.tolist()):
                key = xxhash.xxh3_64_intdigest(hashes[at:at + k].tobytes()) - (1 << 63)
                # Copies within a task count once.
                part = 0 if key in seen else min(k, k - least_shared(k, percent) + max(1, k // SLACK))
                seen.add(key)
                keys.append(key)
                # Equal high bits only let more texts through; 48 of them make the rows a third smaller.
                parts.append((hashes[at:at + part] >> np.uint64(16)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n.astype(np.int64)), pa.array(keys, pa.int64()), pa.array(parts, pa.list_(pa.int64()))],
                                             ["id", "n", "key", "part"])

    kind = docs.schema["id"].dataType.simpleString()
    keyed = stored(docs.mapInArrow(smallest, f"id {kind}, n long, key long, part array<long>"), "shingles")
    shared = (keyed.select("key", F.explode("part").alias("hash")).groupBy("hash").agg(F.min("key").alias("a"), F.max("key").alias("b"))
              .filter("a != b").select("hash"))
    counts = keyed.select("id", F.explode("part").alias("hash")).join(shared, "hash").groupBy("id").count()
    # A partner may be smaller, and so may be the part that it has to share.
    few = F.greatest(F.lit(1), F.floor(least_shared(F.col("n"), percent) / SLACK))
    keys = keyed.join(counts, "id").filter(F.col("count") >= few).select("key").distinct()
    # Grouped before the join: a set that thousands of texts have travels once per task.
    return keyed.drop("part"), keyed.groupBy("key").agg(F.min("id").alias("id")).join(keys, "key", "left_semi").select("id")


def regions(sets: DataFrame, percent: int) -> DataFrame:
    """The sets (``id``, ``shingles``) that may have partners, with the ``region`` that holds all of these."""
    rows = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("hash"))
    often = rows.groupBy("hash").agg(F.count("*").alias("often")).filter("often > 1")
    least = least_shared(F.col("n"), percent)
    # What a set shares with partners that aren't smaller.
    least_upwards = F.ceil(F.col("n") * (2 * percent) / (100 + percent) - 1e-6)
    rare_first = F.sort_array(F.collect_list(F.struct("often", "hash")))
    # Partners meet among the rarest shingles of both; those that no other set has come first. The more they have
    # to share, the fewer these are, and fewest for the smaller one.
    own = (rows.join(often, "hash").groupBy("id", "n").agg(rare_first.alias("rare")).filter(F.size("rare") >= least)
           .select("id", (F.size("rare") - least_upwards).alias("smaller"), F.posexplode(F.slice("rare", 1, (F.size("rare") - least + 1).cast("int"))["hash"]).alias("at", "hash")))
    own = stored(own.select("id", "hash", (F.col("at") <= F.col("smaller")).alias("smaller")), "pivots")
    first = own.filter("smaller").groupBy("hash").agg(F.min("id").alias("first"))
    found = components(own.join(first, "hash").select(F.col("id").alias("a"), F.col("first").alias("b")))
    found = found.union(found.select("root", "root").distinct())
    return sets.join(found.withColumnRenamed("root", "region"), "id")


def compare(cells: DataFrame, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect what is linked within each ``cell`` of few texts (``id``, ``shingles``, ``apart``)."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for i in range(batch.num_rows):
                members = batch.column("members")[i].values
                ids = members.field("id").to_pylist()
                root = linked([s.values.to_numpy().view(np.uint64) for s in members.field("shingles")], percent, members.field("apart").to_numpy())
                a += ids
                b += [ids[r] for r in root]
            kind = batch.schema.field("members").type.value_type.field("id").type
            yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], ["a", "b"])

    kind = cells.schema["id"].dataType.simpleString()
    members = cells.groupBy("cell").agg(F.sort_array(F.collect_list(F.struct("id", "shingles", "apart"))).alias("members"))
    return members.select("members").mapInArrow(joined, f"a {kind}, b {kind}").filter("a != b")


def split(cells: DataFrame, percent: int, level: int) -> DataFrame:
    """Split each cell (``texts``: its size) around pivots of its own.

    Returns ``cell``, ``id``, ``shingles`` and ``apart``, with a bit for guests
    of the new cell and one for texts linked to its pivot, and ``pivot`` for
    these. A pair is near its cells' borders by at most the distance ``r`` on
    either side, so a guest is at most ``2 r`` further from the pivot than from
    its own; being a guest in the earlier of two cells is enough.
    """
    reach = 1 - percent / 100

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, pivots = None, []
        for batch in batches:
            rows = []
            for i, (cell, salt, id, apart, pivot) in enumerate(columns(batch, "cell", "salt", "id", "apart", "is_pivot")):
                shingles = batch.column("shingles")[i].values.to_numpy().view(np.uint64)
                if (cell, salt) != now:
                    now, pivots, whole = (cell, salt), [], None
                if pivot:  # a cell's pivots come before its texts
                    pivots.append((id, shingles))
                    continue
                if whole is None:
                    n = np.array([len(p) for _, p in pivots])
                    whole, ends = np.concatenate([p for _, p in pivots]), np.cumsum(n)
                both = shared_with(shingles, whole, ends)
                union = n + len(shingles) - both
                distance, core = 1 - both / union, 100 * both >= percent * union
                home = int(np.argmin(distance))
                for c in np.flatnonzero(distance[:home + 1] <= distance[home] + 2 * reach + 1e-9).tolist():
                    rows.append((i, f"{cell}.{c}", apart | (c != home) << 2 * level | int(core[c]) << 2 * level + 1, pivots[c][0] if core[c] else None))
            took = batch.take(pa.array([r[0] for r in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[1] for r in rows], pa.string()), took.column("id"), took.column("shingles"), pa.array([r[2] for r in rows], pa.int64()),
                 pa.array([r[3] for r in rows], batch.schema.field("id").type)], ["cell", "id", "shingles", "apart", "pivot"])

    salts = F.ceil(F.col("texts") / PLACED).cast("int")
    texts = cells.withColumn("salt", F.pmod(F.xxhash64("id"), salts).cast("int")).withColumn("is_pivot", F.lit(False))
    chosen = cells.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy(F.xxhash64("id", F.lit(level)), "id"))).filter(F.col("rank") <= PIVOTS)
    pivots = chosen.withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1))).withColumn("is_pivot", F.lit(True))
    names = ["cell", "salt", "id", "shingles", "apart", "is_pivot"]
    kind = cells.schema["id"].dataType.simpleString()
    return (texts.select(names).union(pivots.select(names)).repartition("cell", "salt").sortWithinPartitions("cell", "salt", F.desc("is_pivot"), "id")
            .mapInArrow(placed, f"cell string, id {kind}, shingles array<long>, apart long, pivot {kind}"))


def in_blocks(cells: DataFrame, most: int) -> DataFrame:
    """Cells that no pivot splits, as smaller ones that hold two blocks of texts each, every pair of blocks once."""
    blocks = F.ceil(2 * F.sqrt(F.col("lookups") / most)).cast("int")
    own = cells.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    each = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Texts of one block meet in the cell of the block with itself only.
    mark = F.when(F.col("own") < F.col("other"), 1 << 61).when(F.col("own") > F.col("other"), 1 << 62).otherwise(0)
    return each.select(F.concat_ws(".", "cell", F.lit("b"), F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                       "id", "shingles", F.col("apart").bitwiseOR(mark.cast("long")).alias("apart"))


def region_links(sets: DataFrame, percent: int, most: int) -> DataFrame:
    """For each set linked within its ``region`` its ``id`` and ``root``, the smallest id that links lead to.

    Regions are split until a task looks up at most some ``most`` shingles.
    """
    cells = sets.select(F.col("region").cast("string").alias("cell"), "id", "shingles", F.lit(0).cast("long").alias("apart"))
    before, edges, level = None, [], 0
    while True:
        # Of two guests, or two texts linked to the pivot, neither looks the other up. Where all texts have a bit in common, nothing is left to do.
        bits = [F.count_if(F.col("apart").bitwiseAND(1 << bit) == 0) for bit in (2 * level - 2, 2 * level - 1) if level]
        sizes = (cells.groupBy("cell").agg(F.count("*").alias("texts"), F.least(F.count("*"), F.count("*"), *bits).alias("asking"),
                                           F.sum(F.size("shingles")).cast("double").alias("total"), F.bit_and("apart").alias("alike"))
                 .filter("texts > 1 AND alike = 0").select("cell", "texts", (F.col("asking") * F.col("total")).alias("lookups")))
        firm = F.lit(False)
        if before is not None:  # a split that spared too little isn't tried again
            sizes = sizes.withColumn("parent", F.regexp_replace("cell", r"\.\d+$", "")).join(before, "parent")
            firm = F.sum("lookups").over(Window.partitionBy("parent")) > F.col("before") * (0.7 if level < 30 else 0)
        sizes = stored(sizes.withColumn("firm", firm).select("cell", "texts", "lookups", F.when(F.col("lookups") <= most, "few").when(F.col("firm"), "firm").otherwise("many").alias("kind")), "cells")
        kinds = {r.kind for r in sizes.select("kind").distinct().collect()}
        sized = cells.join(sizes, "cell")
        edges.append(compare(sized.filter("kind = 'few'"), percent))
        if "firm" in kinds:
            edges.append(compare(in_blocks(sized.filter("kind = 'firm'"), most), percent))
        if "many" not in kinds:
            break
        parts = stored(split(sized.filter("kind = 'many'"), percent, level), "cells")
        edges.append(parts.filter("pivot IS NOT NULL").select(F.col("id").alias("a"), F.col("pivot").alias("b")))
        before = sizes.filter("kind = 'many'").select(F.col("cell").alias("parent"), F.col("lookups").alias("before"))
        cells, level = parts.drop("pivot"), level + 1
    whole = edges[0].toDF("id", "root")  # regions that one task joined
    return whole.union(components(reduce(DataFrame.union, edges[1:]))) if level else whole


def near_copies(docs: DataFrame, percent: int = 80, most: int = LOOKUPS, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of near copies: the id column, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Texts are lower-cased (A to Z) and split at white space. A text's set holds
    its distinct runs of five words, or the whole text if it is shorter; null
    and empty texts have an empty set and no links. Two texts are linked when
    their sets' intersection is at least ``percent`` % of their union. Ids must
    be unique.
    """
    rows = docs.select(docs[id].alias("id"), utf8(text).alias("text"))
    keyed, candidates = shared_widely(rows, percent)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, n = shingle_sets(batch.column("text").to_pylist())
            ends = pa.array(np.r_[0, np.cumsum(n)], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))], ["id", "shingles"])

    kind = docs.schema[id].dataType.simpleString()
    sets = stored(rows.join(candidates, "id").mapInArrow(whole, f"id {kind}, shingles array<long>"), "sets")
    placed = stored(regions(sets, percent), "regions")
    edges = region_links(placed, percent, most)

    # Equal sets are one group; its smallest id stands for it above.
    first = keyed.filter("n > 0").groupBy("key").agg(F.min("id").alias("first"))
    roots = first.join(edges.select(F.col("id").alias("first"), "root"), "first", "left").select("key", F.coalesce("root", "first").alias("root"))
    found = keyed.join(roots, "key", "left").withColumn("root", F.when(F.col("n") > 0, F.col("root")).otherwise(F.col("id")))
    return found.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.col("root").alias("component_id"))

"""Mixing of sources to target weights, in blocks of a fixed number of words.

Each source is one stream of words, cut into blocks. The mix is a row of
shards; how many blocks a shard takes of each source is a multinomial draw,
made without replacement from the sources' shares so that the totals come out.
A source's draws go through its blocks in a pseudorandom order, again and again
if its share exceeds its size. No step sees more than its own shards or rows.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerscope.llm.common import stored

WORD = re.compile(r"[^ \t-\r]+")
#: Blocks in a shard, and shards that one task draws together.
SHARD, TOGETHER = 4096, 64
#: Rows whose places within a source are summed in one go.
ROWS = 20_000


def targets(sizes: list[int], weights: list[float], cap: float) -> list[float]:
    """Shares of the total size by weight, none above ``cap`` times its size; what is cut off goes to the others by weight."""
    left, full = float(sum(sizes)), set()
    while True:
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        shares = [cap * n if i in full else left * w / weight for i, (n, w) in enumerate(zip(sizes, weights))]
        above = {i for i, n in enumerate(sizes) if i not in full and shares[i] > cap * n}
        if not above:
            return shares
        full |= above
        left -= sum(cap * sizes[i] for i in above)


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The places of ``index`` in a pseudorandom order of 0 to n - 1: a Feistel network, repeated while it leads beyond n."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    walk = np.arange(len(out))
    while len(walk):
        left, right = out[walk] >> np.uint64(half), out[walk] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[walk] = (left << np.uint64(half)) | right
        walk = walk[out[walk] >= n]
    return out.astype(np.int64)


@dataclass(frozen=True)
class Mix:
    """``sources`` (one row each: source, source_no, source_size, target), ``sized`` documents and the ``blocks`` drawn."""

    sources: DataFrame
    sized: DataFrame
    blocks: DataFrame


def mix(docs: DataFrame, weights=lambda n: n % 3 + 1, cap: int = 3, block: int = 64, seed: int = 1,
        id: str = "doc_id", source: str = "source", text: str = "text") -> Mix:
    """Draw a mix as large as all documents together.

    ``weights`` gives the weight of the n-th source, by code point with null
    last. A source takes at most ``cap`` times its size. ``blocks`` has a row
    per piece of a document in the mix: ``shard``, ``slot`` (within it),
    ``id``, ``start`` and ``length`` in words. Ids must be unique; the draw
    depends on them, the sizes and ``seed`` alone. Documents without words and
    null texts have size 0 and are never drawn.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD.pattern)), F.lit(0)).cast("long")
    sized = stored(docs.select(docs[id].alias("id"), docs[source].cast("string").alias("source"), size.alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # one row per source
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    goals = targets(sizes, [weights(i) for i in range(len(sizes))], cap)
    counts = [-(-n // block) for n in sizes]
    draws = [min(cap * k, round(t * k / n)) if n else 0 for n, k, t in zip(sizes, counts, goals)]
    rows = [(r.source, i, n, float(t)) for i, (r, n, t) in enumerate(zip(totals, sizes, goals))]
    sources = spark.createDataFrame(rows, "source string, source_no int, source_size long, target double")

    # Places of the documents within their source: sums within buckets of some ROWS rows, then over the buckets.
    buckets = max(1, sum(r.n for r in totals) // ROWS)
    placed = (sized.filter("size > 0").join(F.broadcast(sources.select(F.col("source").alias("name"), "source_no")), F.col("source").eqNullSafe(F.col("name")))
              .select("id", "size", "source_no", F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("bucket")))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("total"))
             .select("source_no", "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    within = Window.partitionBy("source_no", "bucket").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("at", F.sum("size").over(within) - F.col("size")).join(bases, ["source_no", "bucket"]).withColumn("at", F.col("at") + F.col("base"))
    pieces = placed.select("source_no", "id", F.expr(f"""inline(transform(sequence(at div {block}, (at + size - 1) div {block}), b -> named_struct(
        'block', b, 'start', greatest(b * {block} - at, 0L), 'length', least((b + 1) * {block} - at, size) - greatest(b * {block} - at, 0L))))"""))

    groups = max(1, -(-sum(draws) // (SHARD * TOGETHER)))

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g in batch.column(0).to_pylist():
                first = np.array([k * g // groups for k in draws], np.int64)
                left = np.array([k * (g + 1) // groups for k in draws], np.int64) - first
                rng, shard = np.random.default_rng([seed, g]), g * (TOGETHER + 1)
                while (rest := int(left.sum())):
                    take = rng.multivariate_hypergeometric(left, min(SHARD, rest), method="marginals")
                    no = np.repeat(np.arange(len(take)), take)
                    found = np.concatenate([permuted(np.arange(f, f + t) % k, k, seed * 1_000_003 + s) for s, (f, t, k) in enumerate(zip(first.tolist(), take.tolist(), counts)) if t])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(no), shard)), pa.array(rng.permutation(len(no))), pa.array(no.astype(np.int32)), pa.array(found)],
                        ["shard", "slot", "source_no", "block"])
                    first, left, shard = first + take, left - take, shard + 1

    # Spark takes the drawn blocks for as few as the groups and would broadcast them; they grow with the mix.
    slots = spark.range(0, groups, 1, min(groups, 10_000)).mapInArrow(drawn, "shard long, slot long, source_no int, block long").hint("merge")
    return Mix(sources, sized, slots.join(pieces, ["source_no", "block"]).select("shard", "slot", "id", "start", "length"))


def taken_words(mixed: Mix) -> DataFrame:
    """Each document's ``id``, ``size``, ``source_size``, ``target`` (of its source) and ``taken``: words in the mix, repeats counted."""
    taken = mixed.blocks.groupBy("id").agg(F.sum("length").alias("taken"))
    named = F.broadcast(mixed.sources.withColumnRenamed("source", "name"))
    return (mixed.sized.join(named, F.col("source").eqNullSafe(F.col("name"))).join(taken, "id", "left")
            .select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mix as rows of ``docs``: neighbouring blocks of a document form one text, and what is drawn again is a row again.

    All columns are kept; a text that isn't taken whole is cut to its words
    and the white space between them.
    """
    mixed = mix(docs, id=id, text=text, **options)
    times = mixed.blocks.groupBy("id", "start").agg(F.first("length").alias("length"), F.count("*").alias("times"))
    parts = times.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "length", "times"))).alias("parts"))
    rows = docs.join(parts.withColumnsRenamed({"id": "_mix_id", "parts": "_mix_parts"}), docs[id] == F.col("_mix_id")).drop("_mix_id")

    def spans(parts: list[dict]) -> Iterator[tuple[int, int]]:
        """First and last word (exclusive) of each run of blocks, for the first copy, the second and so on."""
        for copy in range(max(p["times"] for p in parts)):
            run = None
            for p in (p for p in parts if p["times"] > copy):
                if run and run[1] == p["start"]:
                    run = (run[0], p["start"] + p["length"])
                    continue
                if run:
                    yield run
                run = (p["start"], p["start"] + p["length"])
            yield run

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, texts = [], []
            for i, (whole, parts) in enumerate(zip(batch.column(text).to_pylist(), batch.column("_mix_parts").to_pylist())):
                words = [m.span() for m in WORD.finditer(whole)]
                for a, b in spans(parts):
                    index.append(i)
                    texts.append(whole if b - a == len(words) else whole[words[a][0]:words[b - 1][1]])
            kept = batch.drop_columns(["_mix_parts"]).take(pa.array(index, pa.int64()))
            yield kept.set_column(kept.schema.get_field_index(text), text, pa.array(texts, pa.string()))

    return rows.mapInArrow(cut, docs.schema)

"""Entry points of the corpus operators: each takes a session and the folder with the source tables.

They read whole tables and return small columns (measures, digests, decisions)
derived from what the operators return.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.llm import byte_pairs, chat, exact_dedup, mixing, near_dedup, packing, periodic_runs, prefix_trie, quality, repetition, token_counts, toxicity, warc
from offerscope.llm.common import read, tokenizer_file
from offerscope.runtime import run_dir


def held_out(id: str = "doc_id") -> Column:
    """A fixed fifth of all documents whose labels no model sees."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 5 == 0


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scores = quality.quality_scores(docs, labels.filter(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbols and repetition of every document, with the verdict of the repetition rules."""
    return repetition.repetition_rules(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What training examples made from conversations hold, read back from their ids and masks."""
    path = tokenizer_file("byte_bpe_50k.json")
    back = chat.read_conversations(chat.format_conversations(turns, path), path)
    whole = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("rendered").cast("long").alias("formatted_chars"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, then list what the archives hold."""
    path = run_dir(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).cast("long")
    return warc.read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", page("refers_to")).alias("refers_to"), "fault")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the latest of its exact copies, which stays."""
    return exact_dedup.exact_copies(read(spark, folder, "documents"), keep="largest")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return mixing.taken_words(mixing.mix(read(spark, folder, "documents"))).withColumnRenamed("id", "doc_id")


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it counts as toxic."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scores = toxicity.toxicity_scores(docs, labels.filter(~held_out()))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of near copies that it belongs to."""
    return near_dedup.near_copies(read(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that these decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    back = byte_pairs.decode_ids(byte_pairs.encode_texts(read(spark, folder, "documents"), ranks), ranks)
    return back.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Of every document its number of periodic runs, the longest one, and digests of all runs and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # The longest comes last; of several, the first one.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame, **sizes: int) -> DataFrame:
    """The trie of conversation prefixes, each node with a digest of the conversations that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations, **sizes)
    digest = F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256")
    return nodes.join(prefix_trie.member_digests(ends), "node", "left").drop("node").select("*", digest).drop("digest")

"""From raw documents to packed training sequences.

``STAGES`` run in order, each on all rows that the one before kept. Every stage
but the last returns the columns of the documents table. A null text counts as
empty, rows that repeat a document are copies of it, and an empty table gives
empty results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerscope.llm.common import prepare, read, stored, tokenizer_file
from offerscope.llm.exact_dedup import exact_copies
from offerscope.llm.mixing import mixed_documents
from offerscope.llm.near_dedup import near_copies
from offerscope.llm.packing import pack
from offerscope.llm.quality import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    prepare(spark)
    return good_documents(docs, read(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the latest of each group of equal texts, once if its row is repeated."""
    prepare(spark)
    kept = exact_copies(docs, keep="largest").filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    prepare(spark)
    return docs.join(near_copies(docs).filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights; documents may be cut or occur again."""
    prepare(spark)
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into sequences of 2,048 tokens."""
    prepare(spark)
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages; each stage's rows are written before the next reads them."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""From raw documents to token ids: quality, near duplicates, benchmark passages, personal data, encoding.

Each stage takes (spark, docs, folder) and returns the documents it leaves, with
the columns of the documents table; the last one returns them encoded. ``run``
applies all stages to a data folder and stores what each one leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.bpe import decode_documents, encode_documents
from marketlens.llm.decontamination import find_benchmark_passages
from marketlens.llm.importance import select_documents
from marketlens.llm.jobs import tokenizer_path
from marketlens.llm.pii import mask_personal_data
from marketlens.llm.simhash import near_duplicates
from marketlens.llm.storage import stored


def _set_apart(docs: DataFrame) -> DataFrame:
    """Numbers all columns but id and text, so that none has the name of an operator's result."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"_column{k}" for k, c in enumerate(docs.columns)))


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents unlike those labelled good and not toxic."""
    labels, rows = spark.read.parquet(f"{folder}/labels.parquet"), _set_apart(docs)
    return select_documents(rows, labels, "quality = 1 and toxic = 0").select(rows.columns).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each near-duplicate group, the one with the smallest id.

    Rows without an id come last in their group. Of rows with the same id, the
    hash of all columns decides, and of equal rows one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(*docs.columns).alias("hash"))
    rows = docs.withColumn("_row", row)
    first = stored(near_duplicates(rows, shingle=3, bits=2, key="_row").where("_row = component_id").groupBy("_row").count(), "first")
    single = rows.join(first.where("count = 1"), "_row", "left_semi")
    equal = rows.join(first.where("count > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.select(docs.columns).union(equal.select(docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a window of a benchmark item."""
    rows = _set_apart(docs)
    found = find_benchmark_passages(rows, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("hits") == 0).select(rows.columns).toDF(*docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text.

    The ids are stored first, so that encoding and decoding don't need their workers' memory at the same time.
    """
    encoded = stored(encode_documents(docs, tokenizer_path()), "ids")
    return decode_documents(encoded, tokenizer_path()).select("doc_id", "lang", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_people),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs

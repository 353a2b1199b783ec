"""Jobs over the document, embedding and benchmark tables of a data folder.

Each takes (spark, data folder) and returns a DataFrame over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from . import pii, secrets
from .bpe import encode_documents, token_digests
from .decontamination import find_benchmark_passages, passage_report
from .importance import select_documents
from .jaccard import jaccard_groups
from .mixing import score_documents
from .simhash import near_duplicates
from .spans import span_report
from .substrings import kept_words_report, repeated_passages
from .tokenfiles import read_token_files, stored_checksums, write_token_files
from .topk import top_inner_products


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return token_digests(encode_documents(_table(spark, folder, "documents"), tokenizer_path()), tokenizer_path())


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as compressed token files and reads back where each document's ids lie."""
    files = f"{new_work_dir(spark, 'tokens')}/files"
    write_token_files(_table(spark, folder, "documents"), tokenizer_path(), files, end_id=2)
    return stored_checksums(read_token_files(spark, files))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, bits=2)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items, and the items."""
    return passage_report(find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products with all embeddings, for every fiftieth id."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document."""
    return span_report(secrets.scan_secrets(_table(spark, folder, "documents")), secrets.KINDS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return span_report(pii.scan_personal_data(_table(spark, folder, "documents")), pii.KINDS)


def words_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once runs of 50 words known from earlier documents are removed."""
    return kept_words_report(repeated_passages(_table(spark, folder, "documents"), window=50))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document; a seventh of the documents, by a checksum of the id, is held out of training."""
    return score_documents(_table(spark, folder, "documents"), held_out="crc32(cast(doc_id as string)) % 7 = 2")


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for their likeness to those labelled good and not toxic, with their importance."""
    return select_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"), "quality = 1 and toxic = 0", noise=1.0).select("doc_id", "importance")


def shingle_set_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by three-word shingle sets that have nine tenths of their union in common."""
    return jaccard_groups(_table(spark, folder, "documents"), shingle=3, percent=90)

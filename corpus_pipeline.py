"""From raw documents to token ids: which language, good enough, once each, no benchmark text, encoded.

``run(spark, table_folder)`` takes the documents table through ``STAGES``. Each stage's result is
written as Parquet to the shared working folder and read again by the next one, so a stage can be
looked at, and a lost executor never costs more than the stage it was in. Each stage is a function of
(spark, documents, table_folder); all but the last keep the documents' columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.byte_bpe import decode_ids, encode_texts
from orderlake.llm.decontamination import benchmark_overlaps
from orderlake.llm.languages import UNKNOWN, learn_filters, with_language
from orderlake.llm.text_quality import document_quality, small_batch_session, small_batches
from orderlake.llm.similar_texts import similar_texts
from orderlake.session import work_folder
from orderlake.sources.tables import read_table

# A text of which no language knows this share of the trigrams is in none of them.
LEAST_LANGUAGE_SCORE = 0.3
LEAST_ITEM_WORDS = 4
MAX_BROADCAST_IDS = 1_000_000


def _without(spark: SparkSession, documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` whose doc_id is not among ``ids``; up to ``MAX_BROADCAST_IDS`` ids are broadcast."""
    folder = work_folder(spark, "dropped-documents")
    ids.select("doc_id").distinct().write.parquet(folder)
    dropped = spark.read.parquet(folder)
    return documents.join(F.broadcast(dropped) if dropped.count() <= MAX_BROADCAST_IDS else dropped, "doc_id", "left_anti").select(
        documents.columns)


def known_language(spark: SparkSession, documents: DataFrame, table_folder: str) -> DataFrame:
    """Documents in one of the languages learned from the labelled ones; texts without a letter, or in
    no known language, go. Where no document has a language, all stay."""
    filters = learn_filters(documents)
    if not filters.languages:
        return documents
    named = with_language(documents, filters, "_language", "_language_score")
    return named.where((F.col("_language") != UNKNOWN) & (F.col("_language_score") >= LEAST_LANGUAGE_SCORE)).select(documents.columns)


def good_quality(spark: SparkSession, documents: DataFrame, table_folder: str) -> DataFrame:
    """Documents that the quality classifier finds clean."""
    judged = document_quality(documents, read_table(spark, table_folder, "labels"), score="_score", clean="_clean")
    return judged.where("_clean").select(documents.columns)


def one_of_each(spark: SparkSession, documents: DataFrame, table_folder: str) -> DataFrame:
    """Of every group of near-duplicates (five-word shingles, similarity 0.8) the one of least doc_id."""
    return _without(spark, documents, similar_texts(documents).where("component_id <> doc_id"))


def without_benchmarks(spark: SparkSession, documents: DataFrame, table_folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table. Items of fewer than ``LEAST_ITEM_WORDS`` words
    stand in many texts by chance and remove none."""
    overlaps = benchmark_overlaps(documents, read_table(spark, table_folder, "benchmark"))
    return _without(spark, documents, overlaps.where(F.col("item_words") >= LEAST_ITEM_WORDS))


def token_ids(spark: SparkSession, documents: DataFrame, table_folder: str) -> DataFrame:
    """Each document's token ids in place of its text, with ``intact`` telling whether they decode to it.

    The ids are stored before they are decoded. In one step, every task would keep two Python processes
    busy, each with the ranks and its own batch of texts. The text itself stays behind: its SHA-256 digest is
    stored with the ids and held against that of the decoded bytes.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    folder = work_folder(spark, "encoded-documents")
    marked = documents.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    with small_batches(spark):
        encode_texts(marked, path).drop("text").write.parquet(folder)
    decoded = decode_ids(small_batch_session(spark).read.parquet(folder), path, decoded="_decoded")
    return decoded.withColumn("intact", F.sha2("_decoded", 256) == F.col("_digest")).drop("_digest", "_decoded")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("token ids", token_ids),
]


def run(spark: SparkSession, table_folder: str) -> DataFrame:
    """The documents table after all stages."""
    documents = read_table(spark, table_folder, "documents")
    folder = work_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, documents, table_folder).write.parquet(f"{folder}/{n}")
        documents = spark.read.parquet(f"{folder}/{n}")
    return documents

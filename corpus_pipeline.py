"""Turns a raw corpus into token ids of a deduplicated, weighted training mix.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables.  Its result is written as Parquet and read back
for the next stage.  All stages but the last return the columns of the input
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language_id, mixing, ngram_join, queries, suffix_dedup
from tidemark.llm.storage import limit_batches, stored


#: Text handed to Python at once; tasks of several stages share an executor's memory.
BATCH = "4m"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told with a clear margin; ``lang`` stays as it was.

    Rows are judged one by one, so repeated rows and rows without an id stay or go
    together with their text.
    """
    limit_batches(spark, BATCH)
    samples = language_id.language_samples(docs)
    found = language_id.language_of(F.col("text"), samples)
    return docs.where(~found["rejected"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles.

    The smallest id stays, null being the largest.  Rows that share an id but not
    their text are different documents; of equal rows one stays.
    """
    limit_batches(spark, BATCH)
    return ngram_join.one_of_each_group(docs, percent=80, size=5)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that occur earlier; those left empty go.

    Characters that a cut leaves in part go with the cut.  Rows without an id come
    last, and those with equal ids in the order of their text.
    """
    limit_batches(spark, BATCH)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    kept = suffix_dedup.remove_repeats(docs.select("doc_id", "text", others), as_text=True)
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.col("kept"))
    changed = kept.withColumn("text", text).where((F.size("removed") == 0) | (F.trim("text") != ""))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long").alias("n_chars")}
    return changed.select(*[new.get(c, F.col("others")[c].alias(c)) for c in docs.columns])


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the weighted mix in training order, each as often as it is taken.

    Rows without a source form one of their own; those without an id or with equal ids take part like
    all others.
    """
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = stored(mixing.plan_sources(sized.select("source", "size")), "plan")
    return mixing.training_order(mixing.assign_positions(sized, plan)).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Digests of the SentencePiece ids of each document and of the text decoded from them, one row for each row."""
    limit_batches(spark, BATCH)
    return queries.piece_digests(docs, queries.tokenizer_file(queries.PIECE_MODEL))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", new_passages),
    ("source_mix", training_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``sf_dir``."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

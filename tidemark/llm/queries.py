"""Corpus reports: each applies one operator to a whole input table.

Every function takes the session and the folder of the input tables.  Texts that
are null count as empty unless a function says otherwise.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (filter_audit, fingerprints, language_id, maxent, mixing, ngram_join, quality_rules,
                          sentencepieces, sharding, suffix_dedup, token_files, vector_codes, warc)
from tidemark.llm.storage import limit_batches, stored
from tidemark.workspace import new_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document falls in; the first is held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of each document under a unigram and a maximum-entropy model.

    Both learn from nine tenths of the documents.
    """
    docs = documents(spark, data_dir).select("doc_id", "text", (fold(10) == 0).alias("held_out"))
    return maxent.score_texts(docs)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back; repeated payloads of 1000 bytes or more are revisits."""
    limit_batches(spark)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.withColumn("payload", payload).select(
        "page_id", "url", "payload", F.sha1("payload").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"))
    lasts = (hashed.where("payload_bytes >= 1000").groupBy("payload_digest")
             .agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("last")) & F.col("last").isNotNull(), F.lit(False))

    def urn(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    records = hashed.join(lasts, "payload_digest", "left").select(
        urn(F.col("page_id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit("2024-01-01T00:00:00Z").alias("date"),
        F.when(revisit, urn(F.col("last"))).alias("refers_to"), "payload_digest", "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))
    folder, index = new_folder(spark, "warc"), new_folder(spark, "archives")
    warc.write_warc(records, folder, index=index)
    warc.register(spark)
    found = spark.read.format("warc").option("index", index).load(folder)

    def page(urn: str) -> Column:
        return F.nullif(F.regexp_extract(urn, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")

    read = F.col("payload").isNotNull()
    return found.select(
        page("record_id").alias("page_id"),
        F.when(read, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(read, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document, in training order."""
    sized = stored(documents(spark, data_dir).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")),
                   "sizes")
    placed = mixing.assign_positions(sized, mixing.plan_sources(sized))
    return (placed.select("doc_id", "size", "source_size", "target", "taken", F.col("passes.position").alias("positions"))
            .orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "doc_id"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    spans = F.transform("removed", lambda s: s["end"] - s["start"])
    return suffix_dedup.remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(spans, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def piece_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    return piece_digests(documents(spark, data_dir), tokenizer_file(PIECE_MODEL, tokenizers))


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    encoded = docs.select("doc_id", sentencepieces.encode(F.col("text"), model).alias("ids"))
    decoded = encoded.withColumn("decoded", sentencepieces.decode(F.col("ids"), model))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are.

    The edited copy ends in the start of the next document instead of its own second half.
    """
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed, following = fingerprints.in_descending_ranges(docs)
    # One window brings each document the next text.  Its fingerprint is computed anew, as a
    # second window after a Python function would shuffle all texts again.
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    both = (placed.withColumn("next_text", F.lead("text").over(following)).where("not extra")
            .withColumn("edited", F.concat(F.substring(F.col("text"), F.lit(1), n - half),
                                           F.substring(F.col("next_text"), F.lit(1), half)))
            .withColumn("own", fingerprints.fingerprint(F.col("text")))
            .withColumn("other", fingerprints.fingerprint(F.col("edited")))
            .withColumn("next", fingerprints.fingerprint(F.col("next_text"))))
    return both.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.base64("own").alias("fingerprint"), F.base64("other").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("other")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules, and whether each document is kept.

    Cutoffs come from the labelled documents of each language.
    """
    docs = documents(spark, data_dir).withColumn("_m", quality_rules.measure(F.col("text")))
    # Each text is measured once; the labels then meet its counts, not the text.
    measured = stored(docs.select("doc_id", "lang", "_m.*"), "measures")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").distinct()
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    labelled = measured.join(labels, "doc_id")
    cutoffs = quality_rules.choose_cutoffs(labelled.where(~failed), "lang", F.col("quality") == 1)
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & quality_rules.passes(cutoffs, F.col("lang"))).drop("lang"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang").withColumn("held_out", fold(5) == 0)
    samples = language_id.language_samples(docs.where(~F.col("held_out")))
    found = docs.withColumn("_l", language_id.language_of(F.col("text"), samples))
    return found.select("doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), "_l.score", "_l.rejected")


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return ngram_join.similar_groups(documents(spark, data_dir), percent=90, size=3)


def packed_token_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Places and checksums of each document's token ids, read back from bit-packed files."""
    docs = documents(spark, data_dir)
    model = tokenizer_file(WORD_MODEL, tokenizers).decode()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return token_files.read_tokens(token_files.write_tokens(docs, new_folder(spark, "tokens"), model, 2, parts))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each usable vector, its error, and the error of all vectors with its label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(vector_codes.usable(F.col("embedding")))
    books = vector_codes.learn_codebooks(vectors, "embedding", by="vec_id")
    if books is None:
        return vectors.select("vec_id", F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in ("error", "label_error")],
                              F.lit("").alias("codebooks_sha256"))
    coded = stored(vectors.select("vec_id", "label", vector_codes.code_of(F.col("embedding"), books).alias("c"))
                   .select("vec_id", "label", "c.*"), "codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    entries = ",".join(map(str, books.entries.ravel().tolist()))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language, alone and together, in every order of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    failed = filter_audit.failed_filters(docs, filter_audit.text_failures(F.col("text")))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(
        *[F.max(F.col(source) == 1).alias(name) for source, name in (("quality", "good"), ("toxic", "toxic"))])
    marked = failed.join(labels, "doc_id", "left").withColumns(
        {c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    counts = marked.groupBy("part", "bits", "good", "toxic").agg(F.sum("n").alias("n"))
    return filter_audit.audit_orders(counts, "ABCDE")


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal size, in bytes of text and one more for each document."""
    docs = documents(spark, data_dir).select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = sharding.shard_evenly(docs, F.coalesce("text", F.lit("")), F.col("doc_id"), F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

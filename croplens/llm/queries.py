"""The text operators applied to the standard tables: ``query(spark, source_dir) -> DataFrame``.

``source_dir`` holds ``documents.parquet`` (doc_id, text), ``labels.parquet``
(doc_id, toxic), ``benchmark.parquet`` (item_id, text) and ``pages.parquet``
(page_id, url, html). Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from croplens.llm import byte_pairs, contamination, licences, main_text, near_duplicates, personal_data, phrases
from croplens.llm import quality, sharding, token_files, toxicity
from croplens.llm.storage import new_folder

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_MODEL = "word_bpe_49k.json"
END_ID = 1
SHARDS = 16


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data and secrets per document: counts of the exact kinds, their digest, and all spans."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    exact = F.filter("spans", lambda s: s["kind"] < len(personal_data.PATTERNS))
    return found.select(
        "doc_id", *(_kind_count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.PATTERNS)),
        F.sha2(personal_data.span_list(exact).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"))


def _kind_count(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def byte_pair_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE of every document and the text decoded from it, as digests."""
    ranks = tokenizer_file(BYTE_RANKS).read_bytes()
    encoded = byte_pairs.with_ids(_table(spark, source_dir, "documents").select("doc_id", "text"), ranks)
    return byte_pairs.with_decoded(encoded.drop("text"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence statements of every document, with the families that are confirmed."""
    found = licences.licence_statements(F.col("text"), licences.fit_licences())
    return _table(spark, source_dir, "documents").select("doc_id", found.alias("statements")).select(
        "doc_id", F.array_join(F.array_sort(F.array_distinct(F.filter("statements", lambda s: s["confirmed"])["family"])), ",").alias("families"),
        "statements")


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share at least 85 percent of their four-word shingles."""
    return near_duplicates.find_near_duplicates(
        _table(spark, source_dir, "documents"), shingle_words=4, percent=85)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    text = main_text.main_text_column(F.col("html"), main_text.fit_labeller())
    return _table(spark, source_dir, "pages").select("page_id", "url", text.alias("text")).select(
        "*", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of nearly equal bytes."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    return sharding.shard_by_bytes(docs, SHARDS).select(
        "doc_id", "placed.size", "placed.text_crc32", F.lit("bytes").alias("law"), "placed.shard", "placed.slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    found = contamination.contained_items(F.col("text"), _table(spark, source_dir, "benchmark"))
    return _table(spark, source_dir, "documents").select("doc_id", F.explode(found).alias("found")).select(
        "doc_id", "found.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = quality.judge_quality(_table(spark, source_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")))


def token_file_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the corpus as token files, reads them back and returns each document's place and checksum."""
    folder = new_folder(spark, "token-files")
    model = tokenizer_file(WORD_MODEL).read_text()
    token_files.write_token_files(_table(spark, source_dir, "documents"), folder, model, END_ID)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = (_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    score = toxicity.toxicity_score(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases.collocations(_table(spark, source_dir, "documents"))

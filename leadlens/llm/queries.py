"""Each corpus operator applied to a folder of tables, with production parameters.

Every function takes ``(spark, source_dir)``, where the folder holds one Parquet table per name,
and returns one row per document or page (per finding for secrets).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.decontamination import find_benchmark_passages
from leadlens.llm.fingerprints import compare_with_edits
from leadlens.llm.html import extract_main_text
from leadlens.llm.language import identify_languages, train_languages
from leadlens.llm.periodic import collapse_runs
from leadlens.llm.pieces import decode_pieces, encode_pieces
from leadlens.llm.quality import score_quality, train_quality
from leadlens.llm.secrets import scan_secrets
from leadlens.llm.simhash import near_duplicates
from leadlens.llm.substrings import remove_repeated_passages
from leadlens.llm.superminhash import similar_sets
from leadlens.llm.warc import archived_pages, write_warc
from leadlens.session import scratch_path

MIN_QUALITY = 0.3


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of each document, to hold some out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that no earlier document's 50-word passages hold."""
    found = remove_repeated_passages(_read(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate secret with its score; values are given as digests only."""
    found = scan_secrets(_read(spark, source_dir, "documents"))
    return found.select("doc_id", "nth", F.length("value").alias("n_chars"), _digest(F.col("value")).alias("value_sha256"), "score", "secret")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicates(_read(spark, source_dir, "documents"))


def piece_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of each document, and the text decoded from them."""
    encoded = encode_pieces(_read(spark, source_dir, "documents"), piece_model())
    return decode_pieces(encoded, piece_model()).select("doc_id", F.size("ids").alias("n_ids"), "ids", "text")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document; a third of them is held out of training."""
    docs = _read(spark, source_dir, "documents")
    held_out = _fold("doc_id", 3) == 1
    model = train_languages(docs.where(~held_out), piece_model())
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of each document; a fifth of the labels is held out of training."""
    docs = _read(spark, source_dir, "documents")
    held_out = _fold("doc_id", 5) == 0
    model = train_quality(docs, _read(spark, source_dir, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of each document, against an edited copy and the next document."""
    text = lambda c: F.array_join(F.transform(c, lambda h: F.lower(F.hex(h))), ",")
    return compare_with_edits(_read(spark, source_dir, "documents")).select(
        "doc_id", "n_chars", _digest(F.col("edited_text")).alias("edited_sha256"),
        text("fingerprint").alias("fingerprint"), text("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that stand in passages of the benchmark."""
    found = find_benchmark_passages(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        _digest(F.array_join("item_ids", ",")).alias("items_sha256"), "contaminated")


def web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder and read their records back."""
    path = scratch_path(spark, "warc")
    write_warc(_read(spark, source_dir, "pages"), path)
    return archived_pages(spark, path)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of each page."""
    return extract_main_text(_read(spark, source_dir, "pages"))


def similar_text_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of each document over texts that share four fifths of their word pairs, and which one stays."""
    return similar_sets(_read(spark, source_dir, "documents")).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as n, r.start as start, r.period as period)))")
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    found = collapse_runs(docs).withColumn("top", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), (-F.col("top.n")).alias("length"), F.col("top.period").alias("period"),
        F.expr("-1000 * top.n div top.period").alias("exponent_milli"), _digest(lines).alias("runs_sha256"), _digest(F.col("collapsed_text")).alias("collapsed_sha256"))

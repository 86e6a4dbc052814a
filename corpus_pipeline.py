"""From raw documents to piece ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, source_dir)`` and returns what it keeps of ``docs``, with the
same columns; the last one returns piece ids. Documents are told apart by ``doc_id``: rows that
repeat an id stay or go together, and rows without one are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.decontamination import find_benchmark_passages
from leadlens.llm.pieces import decode_pieces, encode_pieces
from leadlens.llm.quality import score_quality, train_quality
from leadlens.llm.queries import MIN_QUALITY, piece_model
from leadlens.llm.secrets import redact_secrets, scan_secrets
from leadlens.llm.simhash import near_duplicates
from leadlens.llm.tables import stored
from leadlens.session import scratch_path, temporary_folders


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labels of the folder, rejects."""
    model = train_quality(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet"))
    return _without(docs, score_quality(docs, model).where(F.col("score") < MIN_QUALITY))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    return _without(docs, near_duplicates(docs).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more, and cut such passages from the others."""
    items = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    # The other columns stand for the id, so that every row keeps its own.
    rest = F.struct(*[c for c in docs.columns if c != "text"])
    found = find_benchmark_passages(docs.select(rest.alias("rest"), "text"), items, id_col="rest")
    return _with_text(found.where("not contaminated").select("doc_id.*", F.col("clean_text").alias("text")), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    # A key of its own for each row, as a document may have no id.
    key = "row" + "_" * max(map(len, docs.columns))
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-texts")
    return _with_text(redact_secrets(keyed, stored(scan_secrets(keyed, id_col=key), "secret-findings"), id_col=key), docs.columns)


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of ``docs``; ``n_chars`` follows the new text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def encode_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Piece ids of each document, with the text they decode to."""
    return decode_pieces(encode_pieces(docs, piece_model()), piece_model()).select("doc_id", F.size("ids").alias("n_ids"), "ids", "text")


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written and read again before the next.

    Only the result stays: what a stage stores on its way may hold secrets and is deleted once it is done.
    """
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    result = scratch_path(spark, "encoded-corpus")
    with temporary_folders(spark):
        for name, stage in STAGES:
            path = result if stage is STAGES[-1][1] else scratch_path(spark, name.replace(" ", "-"))
            with temporary_folders(spark):
                stage(spark, docs, source_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs

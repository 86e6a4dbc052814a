"""WARC archives written and read by Spark, with records found by verified boundary chains.

Files are split between tasks at any byte, so a task cannot know whether ``WARC/1.`` starts a record
or stands inside a page. Each one that a version and a line end follow (``WARC/1.0`` or ``WARC/1.1``)
is a candidate with a successor offset, taken from its content length. Candidates that lead straight
to the next one form runs; pointer jumping over the runs, from the start of each file, keeps those
that the chain reaches. All others are payload and are joined back to the record around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.llm.tables import small, stored

MAGIC = "WARC/1."
END = "\r\n\r\n"


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               min_revisit_bytes: int = 1000, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row to new files in the folder ``path``.

    Of rows with equal payloads (UTF-8 HTML, null: empty) of at least ``min_revisit_bytes`` bytes,
    the one with the largest id becomes a response and the others revisits that refer to it,
    without the payload. Smaller payloads are always responses, as are rows without an id.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), "[\r\n]", "").alias("url"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    repeated = (
        rows.where((F.octet_length("html") >= min_revisit_bytes) & F.col("id").isNotNull())
        .groupBy("digest").agg(F.max("id").alias("first"), F.min("id").alias("last")).where("first != last").drop("last")
    )
    rows = rows.join(small(stored(repeated, "warc-repeats")), "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    body = F.when(revisit, "").otherwise(F.col("html"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    record = F.concat(
        F.lit(MAGIC + "1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.when(revisit, F.concat(F.lit(">\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"))).otherwise(""),
        F.lit(">\r\nWARC-Target-URI: "), F.col("url"), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit(END),
        http, body,
    )
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _field(head: Column, name: str) -> Column:
    return F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the magic words, in file order by ``row``."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value")


def _reached(runs: DataFrame) -> DataFrame:
    """``file``, ``start`` of the runs that a chain from offset 0 reaches; runs have start and next."""
    reached = runs.where("start = 0").select("file", "start")
    jumps = runs.where("next is not null").select("file", "start", "next")
    while True:
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start")).join(runs.select("file", "start"), ["file", "start"])
        more = stored(reached.unionByName(further).distinct(), "warc-reached")
        twice = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = stored(jumps.join(twice, ["file", "next"]).select("file", "start", F.col("after").alias("next")), "warc-jumps")
        reached = more
        if jumps.isEmpty():
            return reached


def _owners(spark: SparkSession, path: str) -> DataFrame:
    """``row``, ``owner`` for the segments that are not whole records: the row of the record they belong to."""
    head = F.substring_index("value", END, 1)
    length = F.when(F.substring("value", 1, 3).isin("0\r\n", "1\r\n"), _field(head, "Content-Length").try_cast("long"))
    scanned = stored(
        _segments(spark, path).select(
            "file", "block", "row", (F.octet_length("value") + len(MAGIC)).alias("bytes"),
            (F.octet_length(head) + 2 * len(END) + len(MAGIC) + length).alias("size")),
        "warc-candidates",
    )
    blocks = scanned.groupBy("file", "block").agg(F.sum("bytes").alias("total"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    # A segment follows its magic word; what stands before the first one of a file gets a negative offset.
    at = F.col("base") + F.coalesce(F.sum("bytes").over(within), F.lit(0)) - len(MAGIC)
    order = Window.partitionBy("file").orderBy("at")
    found = scanned.join(blocks, ["file", "block"]).withColumn("at", at).select("file", "row", "bytes", "at", (F.col("at") + F.col("size")).alias("next"))
    before_all = found.where(F.col("at") < 0).where(F.col("next").isNotNull() | (F.col("bytes") > len(MAGIC))).select("row", F.lit(None).cast("long").alias("owner"))
    found = found.where("at >= 0").withColumn("follows", F.coalesce(F.lag("next").over(order) == F.col("at"), F.lit(False)))
    found = stored(found.withColumn("whole", F.coalesce(F.col("next") == F.lead("at").over(order), F.lead("at").over(order).isNull())), "warc-offsets")
    if found.where("not whole or not follows and at > 0").isEmpty():
        return before_all
    targets = found.where("not whole and next is not null").select("file", F.col("next").alias("at"), F.lit(True).alias("target")).distinct()
    runs = found.join(targets, ["file", "at"], "left").withColumn("head", F.col("target").isNotNull() | ~F.col("follows"))
    runs = stored(runs.withColumn("start", F.last(F.when(F.col("head"), F.col("at")), ignorenulls=True).over(order)), "warc-runs")
    reached = _reached(runs.groupBy("file", "start").agg(F.max_by("next", "at").alias("next")))
    judged = runs.join(reached.withColumn("true", F.lit(True)), ["file", "start"], "left")
    owner = F.last(F.when(F.col("true"), F.col("row")), ignorenulls=True).over(order)
    return judged.withColumn("owner", owner).where("owner is null or owner != row or not whole").select("row", "owner").unionByName(before_all)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under ``path``: type, ids, URL, digest header and payload.

    The payload is the record's block, without the HTTP head if it has one. Text that a file
    holds before its first record, or after a broken chain, belongs to no record and is left out.
    """
    owners = stored(_owners(spark, path), "warc-owners")
    segments = _segments(spark, path).select("row", "value")
    if not owners.isEmpty():
        segments = segments.join(small(owners.withColumn("part", F.lit(True))), "row", "left")
        parts = segments.where("part and owner is not null").groupBy("owner").agg(F.array_sort(F.collect_list(F.struct("row", "value"))).alias("parts"))
        joined = parts.select(F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value"))
        segments = segments.where("part is null").select("value").unionByName(joined)
    segments = segments.where("value != ''")  # a file starts with a magic word, so with an empty segment
    head = F.substring_index("value", END, 1)
    block = F.expr(f"substring(value, length(head) + {len(END) + 1}, length(value) - length(head) - {2 * len(END)})")
    http = _field(F.col("head"), "Content-Type").startswith("application/http")
    rest = F.expr(f"substring(block, length(substring_index(block, '\\r\\n\\r\\n', 1)) + {len(END) + 1})")
    name = lambda field: F.nullif(F.regexp_extract(_field(F.col("head"), field), "<(.*)>", 1), F.lit(""))
    return segments.withColumn("head", head).withColumn("block", block).select(
        _field(F.col("head"), "WARC-Type").alias("record_type"), name("WARC-Record-ID").alias("record_id"), name("WARC-Refers-To").alias("refers_to"),
        _field(F.col("head"), "WARC-Target-URI").alias("url"), _field(F.col("head"), "WARC-Payload-Digest").alias("digest"),
        F.when(http, rest).otherwise(F.col("block")).alias("payload"))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``, ``refers_to``.

    Size and digest are taken from the payloads as read; a revisit has those of its response.
    """
    page = lambda c: F.regexp_extract(c, "^urn:page:(.*)$", 1).try_cast("long")
    records = stored(
        read_warc(spark, path).select(page("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
                                      F.sha1(F.encode("payload", "UTF-8")).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")),
        "warc-records",
    )
    whole = records.where("record_type != 'revisit'")
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    first = whole.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").dropDuplicates(["refers_to"])
    return whole.unionByName(revisits.join(first, "refers_to", "left"))

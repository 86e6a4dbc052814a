"""Writing and reading CSV and Parquet files, bound by column name."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens that a CSV reader turns into nulls.
CSV_NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """A headered UTF-8 CSV folder; fields with commas, quotes or line breaks are quoted and
    quotes are doubled; nulls are empty fields."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        # Keep leading and trailing white space: it is part of the raw values.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", _TS_FORMAT)
        .option("timestampFormat", _TS_FORMAT)
        .csv(path)
    )
    return path


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of ``path`` by their first line that is not blank.

    One Spark job, in which every file starts a task of its own and is left after that line.
    """
    def first_line(batches):
        for batch in batches:
            if batch.column(1)[0].as_py() > 0:  # a later part of a file
                return
            for at, line in enumerate(batch.column(0)):
                if line.as_py().strip():
                    yield pa.RecordBatch.from_arrays([batch.column(c).slice(at, 1) for c in (0, 2)], ["line", "file"])
                    return

    lines = spark.read.text(path).select("value", "_metadata.file_block_start", F.input_file_name().alias("file"))
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, spark.conf.get("spark.sql.files.maxPartitionBytes"))  # no two files in a task
    try:
        found = lines.mapInArrow(first_line, "line string, file string").collect()
    finally:
        spark.conf.set(cost, before)
    headers: dict[str, list[str]] = {}
    for row in sorted(found):
        headers.setdefault(row.line, []).append(unquote(row.file))
    return headers


def _has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field goes on in the next line: such a line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_text(spark: SparkSession, path: str, header: list[str] | None = None) -> DataFrame:
    """A headered CSV file or folder as text columns, each file bound by its own header.

    ``header`` names the columns of a folder that one export wrote, which saves looking for them; a
    file with another header fails the job. Without it, files whose headers differ in order or
    columns are read apart and joined by name; a column that a file lacks is null there. An empty
    field is null and a quoted empty field (``""``) is the empty text, as :func:`write_csv` writes
    them, so text round-trips exactly. Blank lines are skipped. Files are split between tasks
    unless line breaks inside quotes were found.
    """
    reader = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", _has_broken_lines(spark, path))
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # A sentinel no field holds: an empty field is then null, a quoted empty field ''.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
    )
    if header:
        return reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).option("enforceSchema", False).csv(path)
    headers = _headers(spark, path)
    if len(headers) < 2:
        return reader.csv(path)
    parts = [reader.csv(files) for files in headers.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_tokens=(), own_export: bool = False) -> DataFrame:
    """Read headered CSV, bind columns by header name, then cast to ``schema``.

    ``null_tokens`` become nulls before the cast; a value that does not fit its type is null.
    ``own_export`` says that :func:`write_csv` wrote the folder with exactly these columns.
    """
    raw = read_csv_text(spark, path, schema.names if own_export else None)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.col(f"`{field.name}`")
        text = F.when(text.isin(*null_tokens), F.lit(None).cast("string")).otherwise(text)
        cols.append(text.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path

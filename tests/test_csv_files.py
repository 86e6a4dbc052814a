"""How CSV folders are read: which files are looked at, and what is split between tasks."""

from __future__ import annotations

import pytest
from pyspark.sql.readwriter import DataFrameReader

from leadlens.sources import files


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def _reads(monkeypatch):
    paths = []
    read = DataFrameReader.csv
    monkeypatch.setattr(DataFrameReader, "csv", lambda self, path, *a, **k: paths.append(path) or read(self, path, *a, **k))
    return paths


def test_files_of_one_export_are_not_opened_one_by_one(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "with space")
    rows = spark.range(200).selectExpr("id", "concat('v', id) AS name")
    files.write_csv(rows.repartition(40), folder)
    reads = _reads(monkeypatch)
    assert sorted(files.read_csv_text(spark, folder).collect()) == sorted(rows.selectExpr("string(id)", "name").collect())
    assert reads == [folder]
    assert sorted(files.read_csv(spark, folder, rows.schema, own_export=True).collect()) == sorted(rows.collect())
    assert reads == [folder, folder]


def test_files_with_two_headers_are_read_in_two_groups(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "with space")
    rows = spark.range(200).selectExpr("id", "concat('v', id) AS name")
    files.write_csv(rows.where("id % 2 = 0").repartition(9), folder)
    files.write_csv(rows.where("id % 2 = 1").select("name", "id").repartition(9), folder, mode="append")
    reads = _reads(monkeypatch)
    assert sorted(files.read_csv_text(spark, folder).select("id", "name").collect()) == sorted(rows.selectExpr("string(id)", "name").collect())
    assert len(reads) == 2


def test_another_header_fails_the_read_of_an_own_export(spark, tmp_path):
    files.write_csv(spark.range(5).selectExpr("id", "id AS other"), str(tmp_path / "x"))
    with pytest.raises(Exception, match="(?i)header"):
        files.read_csv(spark, str(tmp_path / "x"), spark.range(1).selectExpr("id AS other", "id").schema, own_export=True).collect()


@pytest.mark.parametrize("comment, split", [('fine, "really"', True), ("first line\nsecond", False)])
def test_large_files_are_split_unless_a_quoted_field_goes_on(spark, tmp_path, small_splits, comment, split):
    rows = spark.createDataFrame([(str(i), comment if i == 1990 else "x") for i in range(2000)], "id string, note string")
    files.write_csv(rows.coalesce(1), str(tmp_path / "x"))
    back = files.read_csv_text(spark, str(tmp_path / "x"))
    assert sorted(back.collect()) == sorted(rows.collect())
    assert (back.rdd.getNumPartitions() > 1) == split

"""Intermediate tables of a job are deleted when it ends; everything else stays."""

from __future__ import annotations

from pathlib import Path

import pytest

from leadlens.session import scratch_path, temporary_folders


def folder(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_only_folders_named_inside_are_deleted(spark):
    kept, table = scratch_path(spark, "test"), spark.range(3)
    with temporary_folders(spark):
        outer = scratch_path(spark, "test")
        with temporary_folders(spark):
            inner = scratch_path(spark, "test")
            for path in (kept, outer, inner):
                table.write.parquet(path)
        assert folder(outer).exists() and not folder(inner).exists()
    assert folder(kept).exists() and not folder(outer).exists()


def test_folders_are_deleted_after_an_error(spark):
    with pytest.raises(ValueError), temporary_folders(spark):
        path = scratch_path(spark, "test")
        spark.range(3).write.parquet(path)
        raise ValueError
    assert not folder(path).exists()

"""Facts stored by year: readable after a stop, and read one year at a time."""

from __future__ import annotations
from pathlib import Path

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from starmart.sources import read_table, write_table

ROWS = "id int, day date"


def stop_while_copying_to(monkeypatch, folder):
    """Let the next write to ``folder`` remove what is there and then fail."""
    parquet = DataFrameWriter.parquet

    def stopped(self, path, *args, **kwargs):
        if path.endswith(folder):
            for file in Path(path).rglob("*"):
                if file.is_file():
                    file.unlink()
            raise RuntimeError("stopped")
        return parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)


def ids(rows):
    return sorted(r.id for r in rows.collect())


def test_a_flat_table_survives_two_stops(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    write_table(spark.range(3), path)
    with monkeypatch.context() as patch:
        stop_while_copying_to(patch, "/table")
        with pytest.raises(RuntimeError, match="stopped"):
            write_table(spark.range(5), path)
    with pytest.raises(Exception, match="bad row"):
        write_table(spark.range(1).selectExpr("cast(raise_error('bad row') as bigint) id"), path)
    assert read_table(spark, path).count() == 5

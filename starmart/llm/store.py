"""Intermediate tables in storage that every executor can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and return it read back.

    The stored copy cuts the lineage: a lost executor costs a re-read, not the
    steps before, and a result used twice is computed once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

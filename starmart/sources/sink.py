"""Publishing tables to shared storage.

A published table is a Parquet folder.  Spark's file committer writes the
``_SUCCESS`` marker only after every task's output is in place, so a folder
without the marker is an unfinished write: readers and resumed runs treat it
as absent, and the next write replaces it whole.

A table that exists is replaced in two steps: the new version is first written
whole to a pending folder beside it, then copied over it.  Until the new
version is complete the old one stays readable, and a stop during the copy
leaves the pending folder to read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import join_path, new_run_dir

SUCCESS_MARKER = "_SUCCESS"
# Codec of published tables, which are far smaller with it than with Spark's default.
COMPRESSION = "zstd"
# Start of the names of folders that hold the next version of a table.  Spark
# skips such names when it lists a table's partitions.
PENDING = "_pending-"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def rename_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give a folder that the caller itself wrote its final, unused name."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.rename(hpath, _hadoop_path(spark, target)[1]):
        raise OSError(f"cannot rename {path} to {target}")


def mark(spark: SparkSession, path: str) -> None:
    """Make an empty file, which says that a step is done."""
    fs, hpath = _hadoop_path(spark, path)
    fs.create(hpath, True).close()


def is_published(spark: SparkSession, path: str, since: int = 0) -> bool:
    """Whether ``path`` holds a completely written table, finished no earlier
    than ``since`` (milliseconds since 1970)."""
    fs, marker = _hadoop_path(spark, join_path(path, SUCCESS_MARKER))
    return bool(fs.exists(marker)) and fs.getFileStatus(marker).getModificationTime() >= since


def published_at(spark: SparkSession, path: str) -> int:
    """When the table at ``path`` was finished."""
    fs, marker = _hadoop_path(spark, join_path(path, SUCCESS_MARKER))
    return fs.getFileStatus(marker).getModificationTime()


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Name, size and modification time of every file at or under ``path``."""
    fs, hpath = _hadoop_path(spark, path)
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def _pending(path: str) -> str:
    """Where the next version of a table, or of one partition, is written."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return join_path(parent, PENDING + name.replace("=", "-"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing any earlier version.

    A replacement that was stopped during its copy is finished first: its
    pending folder may hold the only complete version."""
    def write(rows: DataFrame, target: str, columns: list[str]) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
         .partitionBy(*columns).parquet(target))

    if not path_exists(df.sparkSession, path):
        return write(df, path, partition_by or [])
    pending = _pending(path)
    if is_published(df.sparkSession, pending):
        write(df.sparkSession.read.parquet(pending), path, partition_by or [])
    write(df, pending, partition_by or [])
    write(df.sparkSession.read.schema(df.schema).parquet(pending), path, partition_by or [])
    delete_path(df.sparkSession, pending)


def complete_version(spark: SparkSession, path: str) -> str:
    """The folder to read the table at ``path`` from; without a complete
    version this is an error."""
    for version in (path, _pending(path)):
        if is_published(spark, version):
            return version
    raise FileNotFoundError(f"no completely written table at {path}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table."""
    return spark.read.parquet(complete_version(spark, path))


def partition_values(spark: SparkSession, path: str, start: str) -> list[str]:
    """What follows ``start``, such as ``year=``, in the names of the table's folders."""
    fs, hpath = _hadoop_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(name.removeprefix(start) for name in names if name.startswith(start))


def stopped_partitions(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Values of ``column`` whose partition was being replaced when the writer
    stopped, each with the folder that holds all its rows."""
    start = f"{PENDING}{column}-"
    folders = {value: join_path(path, start + value) for value in partition_values(spark, path, start)}
    return {value: folder for value, folder in folders.items() if is_published(spark, folder)}


def publish(spark: SparkSession, df: DataFrame, root: str, name: str,
            resume: bool | int = False) -> DataFrame:
    """Write ``df`` as table ``name`` under ``root`` and return it read back.

    With ``resume`` a table that is already completely written is kept, so a
    restarted job does not redo finished work; a number keeps only tables
    finished since that time (see :func:`is_published`).  Reading the result back cuts
    the lineage, so later steps start from the stored table.
    """
    path = join_path(root, name)
    if not (resume and is_published(spark, path, int(resume))):
        write_table(df, path)
    return spark.read.parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to a folder of its own under the session's
    shared storage and return it read back.

    What is read twice is thus computed once, and a lost executor costs a
    re-read, not the steps before."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_count(spark: SparkSession, root: str, name: str) -> int:
    """Rows of a published table (Parquet footers answer this cheaply)."""
    return read_table(spark, join_path(root, name)).count()

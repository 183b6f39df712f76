"""Batch tables: reading stage tables and replacing them safely."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_parquet_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Read every Parquet file under a folder (or one file), whichever writer made it.

    A folder written by a streaming file sink would otherwise be read through
    that sink's commit log only, hiding files that other writers (a
    per-batch job, say) put there. Reading the folder's children by glob,
    recursively and keeping only ``*.parquet`` files, sees them all; the
    log's own files are not Parquet and stay out. Deduplicate afterwards.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    p, fs = _fs(spark, folder)
    target = f"{folder.rstrip('/')}/*" if fs.exists(p) and fs.getFileStatus(p).isDirectory() else folder
    return reader.parquet(target)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def standing_path(spark: SparkSession, path: str) -> str | None:
    """Where the table that :func:`replace_table` rewrites at ``path`` lies at this moment; None if there is none.

    Between the two renames of a replacement, or for good if the job died
    there, nothing lies at ``path`` itself; the old contents are where they were moved to.
    """
    p, fs = _fs(spark, path.rstrip("/"))
    if fs.exists(p):
        return p.toString()
    aside = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.previous-*")) or []
    newest = max(aside, key=lambda x: (x.getModificationTime(), x.getPath().toString()), default=None)
    return newest and newest.getPath().toString()


def read_replaceable(spark: SparkSession, path: str) -> DataFrame:
    """Read a table that :func:`replace_table` rewrites, at any moment."""
    return spark.read.parquet(standing_path(spark, path) or path)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> str | None:
    """Make ``df`` the new contents of the Parquet table at ``path``, never losing the old ones.

    The result is first written to a sibling staging folder; ``df`` may read
    the very table it replaces. Only after that write succeeds is the old
    folder renamed to a sibling backup and the staging folder renamed into
    place. A failure during the write leaves the old table untouched; after one
    between the two renames, :func:`read_replaceable` still finds it. The
    backup path is returned (``None`` when there was no old table) and is
    left for the caller to keep or remove. Folder renames are atomic on
    HDFS-like file systems but not on object stores.
    """
    stamp = uuid.uuid4().hex[:12]
    target = path.rstrip("/")
    staging = f"{target}.staging-{stamp}"
    df.write.parquet(staging)
    p, fs = _fs(spark, target)
    staged, _ = _fs(spark, staging)
    backup = None
    if fs.exists(p):
        backup = f"{target}.previous-{stamp}"
        backup_path, _ = _fs(spark, backup)
        if not fs.rename(p, backup_path):
            raise IOError(f"could not move {target} aside; new contents remain in {staging}")
    if not fs.rename(staged, p):
        if backup is not None:
            fs.rename(backup_path, p)
        raise IOError(f"could not move {staging} into place; {target} restored")
    return backup

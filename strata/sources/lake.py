"""Reading and writing lake tables: partitioned folders (``<table>/<key>=<value>/part-*``).

Writes replace only what they are asked to replace.  Multi-partition writes use dynamic partition
overwrite, so partitions not present in the new data are untouched; a partition that was requested
but came back empty is replaced by an empty one, so an empty rerun really clears that day.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from typing import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Spark percent-escapes in partition folder names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{}[]^')


def partition_value(value) -> str:
    """Folder text of a partition value, as Spark writes it."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    elif value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    else:
        text = str(value)
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 0x20 else ch for ch in text)


def leaf_path(root: str, keys: list[str], values: Iterable) -> str:
    """Folder of one partition: ``root/key=value/...``."""
    parts = [f"{k}={partition_value(v)}" for k, v in zip(keys, values)]
    return "/".join([root.rstrip("/"), *parts])


def _writer(df: DataFrame, fmt: str, options: dict | None):
    w = df.write.format(fmt)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def cluster_for_write(df: DataFrame, keys: list[str]) -> DataFrame:
    """Shuffle rows so that each partition folder is written by few tasks (few files) instead of by
    every task.  Spark splits a key with very many rows over several tasks, by their measured size."""
    return df.hint("rebalance", *keys)


def partition_files(spark: SparkSession, root: str, depth: int) -> dict[str, set[str]]:
    """The data files of each partition folder of ``root``, named by its last ``depth`` parts (``key=value``)."""
    found = defaultdict(set)
    if path_exists(spark, root):
        for path in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).inputFiles():
            *folders, name = unquote(path).split("/")
            found["/".join(folders[-depth:])].add(name)
    return found


def write_partitions(
    df: DataFrame,
    root: str,
    keys: list[str],
    fmt: str = "parquet",
    options: dict | None = None,
    requested: DataFrame | None = None,
    keep_empty: bool = False,
) -> None:
    """Replace the partitions of ``root`` that ``df`` holds rows for, leaving the others.

    Rows are clustered by the partition keys first (see ``cluster_for_write``) and computed once.

    ``requested`` lists key combinations the run was responsible for.  Those that had files before and got
    no rows now are emptied.  Which ones these are shows in the files: every write names its files anew.
    Partitions that never existed take no work, unless ``keep_empty`` asks for an empty file in each.  The
    list comes to the driver only if some of it may have to be emptied.
    """
    spark, before = df.sparkSession, {} if requested is None else partition_files(df.sparkSession, root, len(keys))
    writer = _writer(cluster_for_write(df, keys), fmt, options).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*keys).save(root)
    if requested is None:
        return
    after = partition_files(spark, root, len(keys))
    left = {leaf for leaf, files in before.items() if after[leaf] == files}
    asked = requested.select(*keys).distinct()
    if not left and not keep_empty:
        asked = asked.limit(0 if after else 1)
    wanted = {leaf_path("", keys, values)[1:]: values for values in asked.collect()}
    if keep_empty or not after:
        # A table needs one file at least for its columns to be known.
        unwritten = [leaf for leaf in wanted if leaf not in after][: None if keep_empty else 1]
    else:
        unwritten = []
    stale = [leaf for leaf in wanted if leaf in left]
    empty_partitions(df, root, keys, [wanted[leaf] for leaf in unwritten + stale], fmt, options)


def clear_partitions(rows: DataFrame, root: str, keys: list[str], requested: DataFrame, fmt: str = "parquet", options: dict | None = None) -> None:
    """Make the ``requested`` partitions of ``root`` empty that ``rows`` has nothing for."""
    without = requested.select(*keys).distinct().join(rows.select(*keys).distinct(), keys, "left_anti")
    empty_partitions(rows, root, keys, without.collect(), fmt, options)


def empty_partitions(df: DataFrame, root: str, keys: list[str], values: Iterable, fmt: str = "parquet", options: dict | None = None) -> None:
    """Make the partitions of ``root`` with these key values empty, with the columns of ``df``."""
    blank = df.sparkSession.createDataFrame([], T.StructType([f for f in df.schema.fields if f.name not in keys]))
    for each in values:
        _writer(blank, fmt, options).mode("overwrite").save(leaf_path(root, keys, each))


def write_snapshot(df: DataFrame, root: str, key: str, value, fmt: str = "json", options: dict | None = None) -> str:
    """Write ``df`` as the whole content of partition ``key=value``; other partitions are untouched.

    Overwriting the leaf folder also empties it when ``df`` has no rows, which dynamic partition
    overwrite would not do.
    """
    path = leaf_path(root, [key], [value])
    _writer(df.drop(key) if key in df.columns else df, fmt, options).mode("overwrite").save(path)
    return path


def read_table(spark: SparkSession, root: str, schema: T.StructType | None = None, fmt: str = "json") -> DataFrame:
    """Read every partition of a table, discovering partition columns from folder names."""
    reader = spark.read.format(fmt).option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(root)


def read_partitions(
    spark: SparkSession, root: str, key: str, values, schema: T.StructType | None = None, fmt: str = "json"
) -> DataFrame:
    """Read only the listed partitions; the filter on the partition column prunes folders at listing."""
    df = read_table(spark, root, schema, fmt)
    return df.where(F.col(key).isin(list(values)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as programs other than Spark name it, or None if it isn't in a mounted file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().getPath() if fs.getUri().getScheme() == "file" else None

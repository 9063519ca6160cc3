"""CSV tables with a header, read by column name.

Files written by pandas with default options carry an unnamed first column of row numbers, which
Spark names ``_c0``; it is dropped.  Values are read as text and cast by header name, because a
declared schema would bind columns by position and an extra column would shift every field.
"""

from __future__ import annotations

import csv
import io
import os
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.lake import leaf_path, mounted_folder, path_exists, write_partitions

# Writer options that keep text byte for byte: a header, doubled-quote escaping, and no trimming
# of leading or trailing spaces (Spark's CSV writer trims by default).
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """The first line (``header``) of each file (``file_path``) under ``path``."""
    lines = spark.read.text(path).select("value", "_metadata.file_path", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    return lines.where("block = 0").groupBy("file_path").agg(F.min_by("value", "line").alias("header"))


def _text_schema(header: str, file: str) -> T.StructType | None:
    """The columns that Spark finds for a header, all text, or None where it has to look itself: at names that
    repeat, also in the file's folders, and at headers of several lines."""
    names = [name or f"_c{k}" for k, name in enumerate(next(csv.reader([header]), []))]
    plain = header.count('"') % 2 == 0 and not header.startswith("\ufeff") and len({n.lower() for n in names}) == len(names)
    if not names or not plain or any(f"/{n.lower()}=" in file.lower() for n in names):
        return None
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, base_path: str | None = None) -> DataFrame:
    """Read header-carrying CSV files as text, drop unnamed index columns and cast by name to ``schema``.

    Every file's columns are bound by its own header, so files may order them differently or lack some.
    """
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("inferSchema", "false")
    )
    headers = _headers(spark, path)
    kinds = headers.groupBy("header").agg(F.min("file_path").alias("file")).orderBy("header").collect()
    groups = [(path, _text_schema(*kind)) for kind in kinds] or [(path, None)]
    if len(kinds) > 1:
        listed = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).collect()
        files = {row["header"]: [unquote(f) for f in row["files"]] for row in listed}
        groups = [(files[header], _text_schema(header, file)) for header, file in kinds]
    if base_path or len(groups) > 1:
        reader = reader.option("basePath", base_path or path)
    df = None
    for files, columns in groups:
        # With the columns known, Spark needn't list all files once more to find a first line.
        part = reader.csv(files, schema=columns)
        part = part.drop(*[c for c in part.columns if c == "" or (c.startswith("_c") and c[2:].isdigit())])
        df = part if df is None else df.unionByName(part, allowMissingColumns=True)
    if schema is None:
        return df
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the partitions present in ``df`` with header-carrying CSV files."""
    w = df.write.mode("overwrite").options(**CSV_OPTIONS)
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    w.csv(path)


def deal_folders(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Rows sorted by ``keys`` and dealt evenly to as many tasks as a shuffle has, each folder to one of them.

    The number of files decides how long a task takes, not the few bytes by which Spark would join tasks.  Rows
    grouped by the keys before are dealt anew by a hash, as Spark would leave them in their joined tasks.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(tasks, F.xxhash64(*keys)).sortWithinPartitions(*keys)


def write_csv_folders(df: DataFrame, root: str, keys: list[str], requested: DataFrame) -> None:
    """Replace the partitions ``root/key=value/...`` that ``df`` has rows for or ``requested`` lists, those
    without rows by a header alone.

    Made for very many small partitions, such as one a symbol and day.  In a mounted folder the tasks write one
    file for each, ``part-rows.csv``: Spark's own writer starts processes there to set the permissions of every file
    and folder, which takes far longer than the rows.  Other stores, and tables that Spark's writer began, are
    left to it.
    """
    spark = df.sparkSession
    folder = mounted_folder(spark, root)
    if folder is None or path_exists(spark, f"{root}/_SUCCESS"):
        write_partitions(df, root, keys, "csv", CSV_OPTIONS, requested=requested, keep_empty=True)
        return
    names = [c for c in df.columns if c not in keys]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draft = f".{TaskContext.get().taskAttemptId()}.csv"
        rows = ((values, line) for batch in batches for *values, line in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for values, lines in groupby(rows, itemgetter(0)):
            leaf = leaf_path(folder, keys, values)
            os.makedirs(leaf, exist_ok=True)
            with open(f"{leaf}/{draft}", "w", encoding="utf-8", newline="") as out:
                csv.writer(out, lineterminator="\n").writerow(names)
                out.writelines(f"{line}\n" for _, line in lines if line is not None)
            os.replace(f"{leaf}/{draft}", f"{leaf}/part-rows.csv")
        yield from ()

    lines = df.select(*keys, F.to_csv(F.struct(*names), CSV_OPTIONS).alias("line"))
    lines = lines.unionByName(requested.select(*keys, F.lit(None).cast("string").alias("line")))
    deal_folders(lines, keys).mapInArrow(write, "written int").write.format("noop").mode("overwrite").save()


def csv_rows(texts: DataFrame, column: str, *names: str) -> DataFrame:
    """The records of CSV texts held in ``column``: one row for each, with the other columns of ``texts``.

    Every text has its own header, whose fields may come in any order.  The fields ``names`` are returned
    as text, null where empty or missing.  Quoted fields may hold commas, doubled quotes and line breaks.
    """
    kept = [f for f in texts.schema.fields if f.name != column]
    schema = T.StructType([*kept, *(T.StructField(n, T.StringType()) for n in names)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for batch in batches:
            origins, fields = [], [[] for _ in names]
            for k, text in enumerate(batch[column].to_pylist()):
                for record in csv.DictReader(io.StringIO((text or "").removeprefix("\ufeff"), newline="")):
                    origins.append(k)
                    for values, name in zip(fields, names, strict=True):
                        values.append(record.get(name) or None)
            carried = [batch[f.name].take(pa.array(origins, pa.int32())) for f in kept]
            yield pa.RecordBatch.from_arrays([*carried, *(pa.array(v, pa.string()) for v in fields)], schema.fieldNames())

    return texts.select(*(f.name for f in kept), column).mapInArrow(read, schema)

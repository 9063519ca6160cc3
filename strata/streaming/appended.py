"""A post table that a stream appends to, kept in few large files.

Layout under the table's folder::

    batches/batch_id=N/extract_date=D/   posts of one micro-batch, not folded yet
    base/extract_date=D/version=N/       all posts of a day up to batch N, in large files
    manifest/upto=N/                     which version of each day counts once batch N is folded

Readers take the newest manifest, the versions that it names and the batches after it.  A manifest is one file and
is written after its data, so readers see a fold as a whole or not at all, and one that broke off is simply made
again.  A fold writes only the days that new batches brought posts for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.payloads import SILVER_POST_COLUMNS, parse_page
from strata.operators import posts, responses
from strata.sources.lake import leaf_path, path_exists
from strata.streaming.sinks import run

POSTS = T.StructType(
    [
        *[T.StructField(c, T.LongType() if c.endswith("_count") else T.StringType()) for c in SILVER_POST_COLUMNS],
        T.StructField("arrived_in", T.LongType()),
        T.StructField("extract_date", T.DateType()),
    ]
)
# Small files shrink when put together, at most by half as measured in whole files: this keeps a day within one
# file for each 128 MB begun.
BYTES_A_FILE = 256 << 20


class AppendedPosts:
    """The table at ``root``, and the ``foreachBatch`` writer that appends to it and folds every few batches.

    Files that a fold replaced stay for readers that began before it, and are removed by the next fold.  Only files
    that this object wrote are removed; those of earlier processes are no longer read and can be expired.
    """

    def __init__(self, root: str, fold_every: int = 4):
        self.root, self.fold_every = root.rstrip("/"), fold_every
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.root}/batches/batch_id={batch_id}"
        rows = batch.withColumn("arrived_in", F.lit(batch_id).cast("long")).hint("rebalance", "extract_date")
        rows.write.mode("overwrite").partitionBy("extract_date").parquet(folder)
        self._written.add(folder)
        if (batch_id + 1) % self.fold_every == 0:
            self.fold(batch.sparkSession)

    def _folded(self, spark: SparkSession) -> tuple[int, dict]:
        """The last folded batch (-1: none) and the version of each day.  The table's days fit the driver."""
        if not path_exists(spark, f"{self.root}/manifest"):
            return -1, {}
        manifests = spark.read.schema("extract_date date, version long, upto long").parquet(f"{self.root}/manifest")
        last = manifests.agg(F.max("upto")).first()[0]
        return (-1, {}) if last is None else (last, {r.extract_date: r.version for r in manifests.where(F.col("upto") == last).collect()})

    def _leaf(self, day, version: int) -> str:
        return leaf_path(f"{self.root}/base", ["extract_date", "version"], [day, version])

    def _base(self, spark: SparkSession, versions: dict) -> DataFrame:
        if not versions:
            return spark.createDataFrame([], POSTS)
        return spark.read.schema(POSTS).option("basePath", f"{self.root}/base").parquet(*[self._leaf(*v) for v in versions.items()]).drop("version")

    def _batches(self, spark: SparkSession, after: int) -> DataFrame:
        if not path_exists(spark, f"{self.root}/batches"):
            return spark.createDataFrame([], POSTS)
        schema = T.StructType([*POSTS.fields, T.StructField("batch_id", T.LongType())])
        return spark.read.schema(schema).parquet(f"{self.root}/batches").where(F.col("batch_id") > after).drop("batch_id")

    def read(self, spark: SparkSession) -> DataFrame:
        """Every appended post once, with the batch that it arrived in."""
        last, versions = self._folded(spark)
        return self._base(spark, versions).unionByName(self._batches(spark, last))

    def fold(self, spark: SparkSession) -> None:
        """Put the posts of all batches since the last fold into the large files of their days."""
        for folder in self._replaced & self._written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written -= self._replaced
        self._replaced = set()
        last, versions = self._folded(spark)
        fresh = self._batches(spark, last)
        arrived = fresh.groupBy("extract_date").agg(F.max("arrived_in").alias("last")).collect()
        if not arrived:
            return
        upto = max(r.last for r in arrived)
        old = {r.extract_date: versions[r.extract_date] for r in arrived if r.extract_date in versions}
        rows = self._base(spark, old).unionByName(fresh)
        files = rows.select("extract_date", F.input_file_name().alias("file"), F.input_file_block_start().alias("at"), F.input_file_block_length().alias("bytes")).distinct()
        files = files.groupBy("extract_date").agg((F.sum("bytes") / BYTES_A_FILE).cast("int").alias("more"))
        part = F.pmod(F.xxhash64(*SILVER_POST_COLUMNS), F.col("more") + 1)
        spread = rows.join(files, "extract_date").repartition("extract_date", part).drop("more").withColumn("version", F.lit(upto))
        spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("extract_date", "version").parquet(f"{self.root}/base")
        new = {r.extract_date: upto for r in arrived}
        manifest = spark.createDataFrame(list({**versions, **new}.items()), "extract_date date, version long")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/manifest/upto={upto}")
        self._written |= {self._leaf(*v) for v in new.items()}
        self._replaced = {self._leaf(*v) for v in old.items()} | {f for f in self._written if "/batches/" in f and int(f.rsplit("=", 1)[1]) <= upto}

    def day_summary(self, spark: SparkSession) -> DataFrame:
        """Per search day: posts, the batches that brought them, likes, and the files that a reader opens."""
        rows = self.read(spark).withColumn("file", F.input_file_name())
        counts = rows.groupBy("extract_date", "arrived_in", "file").agg(F.count("*").alias("n"), F.sum("like_count").alias("likes"))
        return counts.groupBy("extract_date").agg(
            F.sum("n").alias("n_posts"), F.count_distinct("arrived_in").alias("n_batches"), F.sum("likes").alias("n_like"), F.count_distinct("file").alias("n_files")
        )


def append_posts(stream: DataFrame, table: AppendedPosts, checkpoint: str, available_now: bool = True):
    """Append the posts of every ok response of ``stream`` to ``table``, superseded and repeated ones too."""
    ok = stream.where(responses.ok_flag(F.col("http_status"), F.col("body")))
    pages = ok.select("extract_date", parse_page(F.col("body")).alias("page"))
    return run(posts.explode_posts(pages, "extract_date").drop("is_post").writeStream.foreachBatch(table), checkpoint, available_now)

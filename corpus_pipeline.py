"""From raw documents to packed training sequences: the stages in order, each written before the next.

Every stage is a function of (spark, docs, folder), where ``folder`` holds the tables that classifiers
learn from, and returns documents; the last returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.exact_duplicates import drop_exact_duplicates
from strata.llm.near_duplicates import drop_near_duplicates
from strata.llm.packing import pack_stage
from strata.llm.source_mixing import mix_stage
from strata.llm.toxicity import drop_toxic
from strata.session import scratch_path
from strata.sources.tables import load

STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = load(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

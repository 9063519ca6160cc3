"""Stages on tables that leave a classifier nothing to learn from, and on odd rows."""

import pytest

from strata.llm import packing, source_mixing, toxicity
from strata.llm.exact_duplicates import drop_exact_duplicates
from strata.llm.near_duplicates import drop_near_duplicates
from tests.llm.samples import DOCS, documents, prose, written

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(params=["no labels", "no documents", "null labels"])
def folder(request, spark, scratch):
    docs = documents(spark) if request.param != "no documents" else spark.createDataFrame([], DOCS)
    labels = [] if request.param == "no labels" else [(5, None, None), (None, 1, 1), (5, None, None)]
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_nothing_is_toxic_without_examples(spark, folder):
    count = spark.read.parquet(f"{folder}/documents.parquet").count()
    rows = toxicity.document_toxicity(spark, folder).collect()
    assert len(rows) == count and all(r.predicted == 0 and r.score < 0.4 for r in rows)
    rates = source_mixing.document_rates(spark, folder).collect()
    assert len(rates) == count and all(r.posteriors == [0.5, 0.5] for r in rates)


def test_stages_run_one_after_the_other(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, stage in enumerate([toxicity.drop_toxic, drop_exact_duplicates, drop_near_duplicates, source_mixing.mix_stage]):
        assert stage(spark, docs, folder).columns == docs.columns
        docs = written(stage(spark, docs, folder), f"{folder}/stage-{k}")
    packed = packing.pack_stage(spark, docs, folder)
    assert (packed.count() > 0) == (docs.count() > 0)


def test_few_toxic_examples_do_not_condemn_plain_texts(spark, scratch):
    """Made-up insults stand for toxic text."""
    rows = [(n, prose(n, 60) + (" blockhead ninny" if n % 20 == 1 else ""), None, None, 1) for n in range(200)]
    docs = written(documents(spark, rows), f"{scratch}/d")
    for examples in (1, 5):
        labels = spark.createDataFrame([(n, 1, int(n % 20 == 1 and n < 20 * examples)) for n in range(100)], LABELS)
        scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train_on(docs, labels), "doc_id").collect()}
        assert all(score < 0.5 for n, score in scores.items() if n % 20 != 1)
        assert examples == 1 or all(scores[n] > 0.5 for n in range(1, 200, 20))

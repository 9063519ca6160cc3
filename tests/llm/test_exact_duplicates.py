import hashlib
import os
import re
import uuid
from collections import defaultdict

import pytest

from strata.llm.exact_duplicates import DigestIndex, deduplicate, drop_exact_duplicates, exact_duplicates
from strata.llm.rows import number_rows
from tests.conftest import data_root
from tests.llm.samples import DOCS, documents, odd_documents, written


def digest(text):
    return hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_matches_grouping_by_hand(spark, size):
    folder = os.path.join(data_root(), size)
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        groups[digest(r.text)].append(r.doc_id)
    expected = {(i, min(ids), len(ids), i == min(ids), d) for d, ids in groups.items() for i in ids}
    found = exact_duplicates(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert len(found) == sum(map(len, groups.values())) and {tuple(r) for r in found} == expected


def test_later_batches_meet_the_index(spark, scratch):
    first = number_rows(written(documents(spark, [(5, "a b", None, None, 3), (6, "c", None, None, 1)]), f"{scratch}/1"), "row")
    second = number_rows(written(documents(spark, [(1, "a  b", None, None, 4), (2, "new", None, None, 3)]), f"{scratch}/2"), "row")
    deduplicate(first, DigestIndex(spark, f"{scratch}/index", 4), "row").collect()
    reopened = DigestIndex(spark, f"{scratch}/index", 4)
    rows = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(second, reopened, "row").collect()}
    assert rows == {1: (5, False), 2: (2, True)}
    assert reopened.read().count() == 3


def test_stage_keeps_one_row_per_text_and_all_columns(spark, scratch):
    docs = documents(spark).selectExpr("*", "1 as row", "'x' as digest")
    kept = drop_exact_duplicates(spark, written(docs, f"{scratch}/d"), "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(digest(r.text) for r in rows) == sorted({digest(t) for _, t, *_ in odd_documents()})
    assert {r.doc_id for r in rows} == {3, 4, 8, 9, 11, 12, 13, 14, 15, None}


def test_empty_table(spark, scratch):
    assert drop_exact_duplicates(spark, written(spark.createDataFrame([], DOCS), f"{scratch}/d"), "").count() == 0


def test_a_repeated_batch_decides_as_before(spark, scratch):
    batches = {"monday": [(5, "a b"), (6, "c"), (7, "c")], "tuesday": [(1, "c"), (2, "new"), (3, None)]}
    rows = lambda name: number_rows(written(documents(spark, [(i, t, None, None, 1) for i, t in batches[name]]), f"{scratch}/{uuid.uuid4().hex}"), "row")
    with DigestIndex(spark, f"{scratch}/index", 4) as index:
        run = lambda name: {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(rows(name), index, "row", name).collect()}
        first, second = run("monday"), run("tuesday")
        assert first == {5: (5, True), 6: (6, True), 7: (6, False)} and second == {1: (6, False), 2: (2, True), 3: (3, True)}
        assert run("monday") == first and run("tuesday") == second and run("tuesday") == second and index.read().count() == 4
        with pytest.raises(ValueError):
            deduplicate(rows("monday"), index, "row", "a'b")
    assert not spark.catalog.tableExists(index.table)

import os
import re
from itertools import permutations

import pytest

from strata.llm.filter_audit import audit, audit_documents, filter_orders
from tests.conftest import data_root
from tests.llm.samples import documents, prose

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _failed(text: str) -> set[str]:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    checks = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }
    return {name for name, fails in checks.items() if fails}


def _replay(docs, labels):
    """Apply the filters one after the other to lists of documents (doc_id, text, source)."""
    seen, rows = set(), []
    for doc_id, text, source in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0, d[2] or "")):
        rows.append((source or "", _failed(text or "") | ({"E"} if (text or "") in seen else set()), labels.get(doc_id, (0, 0))))
        seen.add(text or "")
    expected = {}
    for part in {r[0] for r in rows}:
        inside, by_filter = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = inside
            for step, name in enumerate(order, 1):
                removed, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                by_filter[name] += len(removed)
                failing = [r for r in inside if name in r[1]]
                alone = sum(r[1] == {name} for r in failing)
                expected[part, "".join(order), step] = [len(left), len(removed), len(failing) - len(removed), alone, sum(r[2][0] == 1 for r in removed), sum(r[2][1] == 1 for r in removed)]
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                expected[part, "".join(order), step].append(by_filter[name])
    return expected


def _found(df):
    rows = df.collect()
    found = {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_orders_match_filtering_step_by_step(spark, name):
    folder = os.path.join(data_root(), name)
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert _found(filter_orders(spark, folder)) == _replay(docs, labels)


def test_odd_documents(spark):
    docs = documents(spark)
    rows = [(1, "AB " * 60, "x"), (2, "AB " * 60, "y"), (2, "AB " * 60, "y"), (3, prose(1, 80) + " #", "y"), (None, None, None), (None, "", None)]
    labels = [(1, 1, None), (1, None, 1), (9, 1, 1), (None, 1, 1), (3, 0, 1)]
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    marks = table(labels, "doc_id long, quality int, toxic int")
    found = _found(audit_documents(table(rows, "doc_id long, text string, source string"), marks))
    assert found == _replay(rows, {1: (1, 1), 3: (0, 1)})
    assert _found(audit_documents(docs.withColumn("part", docs.lang).withColumn("good", docs.lang), marks.where("false"))) == _replay([(r.doc_id, r.text, r.source) for r in docs.collect()], {})
    assert audit_documents(docs.where("false"), marks).count() == 0


def test_other_numbers_of_filters(spark):
    cells = spark.createDataFrame([("p", 0, 5), ("p", 2, 3), ("p", 2, 1), ("p", 3, 7)], "part string, cell int, n long")
    found = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in audit(cells, 2, []).collect()}
    assert found == {("AB", 1): (5, 11, 0, 4, 15), ("AB", 2): (5, 0, 7, 0, 7), ("BA", 1): (9, 7, 0, 0, 7), ("BA", 2): (5, 4, 7, 4, 15)}

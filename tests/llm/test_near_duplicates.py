import os
from itertools import combinations

import numpy as np
import pytest

from strata.llm import near_duplicates as near_duplicate_groups
from strata.llm.components import connected_components
from strata.llm.near_duplicates import drop_near_duplicates, estimated_similarity, links_between, near_duplicates, registers, shingles
from tests.conftest import data_root
from tests.llm.samples import DOCS, documents, prose, written


def word_pairs(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset([tuple(words)] if words else [])


def brute_force(docs):
    sets = {i: word_pairs(t) for i, t in docs}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 80 * max(len(x), len(y)) <= 100 * min(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
            a, b = sorted((top(a), top(b)))
            parent[b] = a
    return {(i, len(sets[i]), top(i), top(i) == i) for i in sets}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_all_pairs(spark, size):
    folder = os.path.join(data_root(), size)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    found = near_duplicates(spark, folder).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert len(found) == len(docs) and {tuple(r) for r in found} == brute_force(docs)


@pytest.mark.parametrize("block", [near_duplicate_groups.BLOCK, 900])
def test_chains_and_borderline_copies(spark, scratch, monkeypatch, block):
    """Versions that drift away from each other: links exist only between close ones, also where buckets are
    compared in many small blocks."""
    monkeypatch.setattr(near_duplicate_groups, "BLOCK", block)
    words, rows = prose(7, 150).split(), []
    for i in range(150):
        words[(i * 37) % 150] = f"edit{i}"
        if i % 4 == 0:
            words[(i * 11) % 150] = f"more{i}"
        rows.append((i, " ".join(words), None, None, 0))
    written(documents(spark, rows), f"{scratch}/documents.parquet")
    found = near_duplicates(spark, scratch).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert {tuple(r) for r in found} == brute_force([(i, t) for i, t, *_ in rows])


def test_estimate_follows_similarity():
    a = np.sort(np.random.default_rng(1).integers(0, 2**63, 1000, np.uint64))
    b = np.sort(np.concatenate([a[:800], np.random.default_rng(2).integers(0, 2**63, 200, np.uint64)]))
    equal = np.array([(registers(a) == registers(b)).mean()])
    assert abs(estimated_similarity(equal, np.array([1000.0]), np.array([1000.0]))[0] - 800 / 1200) < 0.12


def test_block_links_connect_what_is_linked():
    sets = [shingles(t.encode(), 2) for t in ("a b c d e f g", "a b c d e f g h", "q r s t u", "q r s t u v", "a b z")]
    assert links_between(np.arange(5), np.arange(5), sets, 80) in ([(1, 0), (3, 2)], [(1, 0), (2, 3)])


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert len(found) == 203 and len({found[i] for i in range(201)}) == 1 and found[500] == found[501] != found[0]


def test_stage_keeps_one_document_of_each_group(spark, scratch):
    docs = documents(spark).selectExpr("*", "1 as row", "2 as component")
    kept = drop_near_duplicates(spark, written(docs, f"{scratch}/d"), "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == sorted([(False, i) for i in (3, 4, 7, 8, 11, 11, 12, 14, 15)] + [(True, 0)])


def test_empty_table(spark, scratch):
    assert drop_near_duplicates(spark, written(spark.createDataFrame([], DOCS), f"{scratch}/d"), "").count() == 0

import os
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.line_labels import FEATURES, Labeller, document_lines, label_lines, measure, slopes, train, train_on
from tests.conftest import data_root
from tests.llm.samples import DOCS, documents, prose


def _counts(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) in plain Python."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(runs)
    inside = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


@pytest.mark.parametrize("text", ["", " \n", "a", "a a a", "a a a a", "x y z\nx y z\n\nx y z \nw", "é# <b>\v€ 𝛼 |  \nA\x1cB", "a b c a b\nc a b c"])
def test_measures(text):
    assert measure(text.encode())[:5] == _counts(text)


def _weight(model, features, labels):
    pull = features @ model.weights
    return sum(pull[k] for k, y in enumerate(labels) if y) + sum(model.links[a, b] for a, b in zip(labels, labels[1:]))


def test_decoding_and_slopes_match_all_labellings():
    draw = np.random.default_rng(3)
    for n in (1, 2, 5, 8):
        model, features = Labeller(draw.standard_normal(FEATURES), draw.standard_normal((2, 2)) * 2), draw.standard_normal((n, FEATURES))
        ways = list(product([0, 1], repeat=n))
        weights = np.array([_weight(model, features, way) for way in ways])
        assert tuple(model.decode(features)) == ways[int(weights.argmax())]
        # Likelihood of one labelling, and its numeric slopes, with padding after the text's end.
        labels = np.array(ways[len(ways) // 3], float)
        cost = lambda m: np.logaddexp.reduce([_weight(m, features, way) for way in ways]) - _weight(m, features, labels.astype(int))
        pad = lambda a: np.concatenate([a, np.zeros((2, *a.shape[1:]))])[None]
        found = slopes(model, pad(features), pad(labels), pad(np.ones(n, bool)).astype(bool))
        for k, part in enumerate(model):
            for at in np.ndindex(part.shape):
                step = np.zeros_like(part)
                step[at] = 1e-5
                moved = [model._replace(**{Labeller._fields[k]: part + sign * step}) for sign in (1, -1)]
                assert abs((cost(moved[0]) - cost(moved[1])) / 2e-5 - found[k][at]) < 1e-6
    assert train([np.ones((2, FEATURES))], [False]).decode(measure(b"a\nb").features).tolist() == [False, False]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_documents_that_stay(spark, name):
    folder = os.path.join(data_root(), name)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = document_lines(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.kept and r.base_failed)


def test_held_out_quality(spark):
    """Labels of four fifths of the documents tell good from poor ones in the last fifth."""
    folder = os.path.join(data_root(), "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (F.col("quality") == 0).alias("poor"))
    model = train_on(docs, labels.where("doc_id % 5 > 0"))
    rows = label_lines(docs, model).join(labels.where("doc_id % 5 = 0"), "doc_id").where("n_words >= 50 AND 2 * n_repeat_words <= n_words").collect()
    good, poor = [r for r in rows if not r.poor], [r for r in rows if r.poor]
    assert sum(r.content_share >= 0.5 for r in good) >= 0.99 * len(good) and sum(r.content_share < 0.5 for r in poor) >= 0.85 * len(poor)


def test_menus_in_a_text_are_marked(spark):
    good = [(n, "\n".join(prose(7 * n + k, 30) + "." for k in range(4))) for n in range(60)]
    menu = "HOME | NEWS | SHOP | {} | HELP"
    poor = [(n, "\n".join([prose(n, 30) + ".", *(menu.format(k) for k in range(5))])) for n in range(100, 140)]
    docs = spark.createDataFrame(good + poor, "doc_id long, text string")
    model = train_on(docs, docs.select("doc_id", (F.col("doc_id") >= 100).alias("poor")))
    mixed = "\n".join([menu.format("A"), menu.format("B"), "", *(prose(900 + k, 30) + "." for k in range(3)), menu.format("C"), menu.format("D")])
    assert label_lines(spark.createDataFrame([(1, mixed)], docs.schema), model).first().boilerplate_lines == [0, 1, 6, 7]


def test_odd_documents(spark):
    docs, labels = documents(spark), spark.createDataFrame([], "doc_id long, poor boolean")
    model = train_on(docs, labels)
    rows = label_lines(docs.withColumn("kept", F.lit(1)), model).collect()
    assert sorted((r.doc_id or -1, *_counts(r_text or "")[:1]) for r, r_text in zip(rows, [d.text for d in docs.collect()])) == sorted((r.doc_id or -1, r.n_words) for r in rows)
    assert all(r.content_share is None if not r.n_words else r.content_share == 1 for r in rows)
    assert label_lines(spark.createDataFrame([], DOCS), model).count() == 0

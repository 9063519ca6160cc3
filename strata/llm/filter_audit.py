"""How a chain of filters behaves in every order: what each step removes, and what it alone removes.

Documents are counted once by part and by which filters they fail.  These few counts, as a tensor with one
axis per filter, answer for every order: each step selects pass, fail or both along every axis and sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.rows import SPACES, text_or_empty
from strata.session import scratch_path
from strata.sources.tables import load

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


class OrderReplay:
    """Counts of each step of every order of ``names``, from tensors of failures.

    ``steps`` lists (order, step, filter); the methods take tensors of shape (parts, 2, 2, ...), where 1
    along an axis means failing that filter, and return one number for each part and step.
    """

    def __init__(self, names: str):
        self.names, orders = names, list(permutations(range(len(names))))
        self.steps = [(order, k, order[k]) for order in orders for k in range(len(order))]
        earlier = [set(order[:k]) for order, k, _ in self.steps]
        pick = lambda rule: np.array([[rule(axis, before, at) for axis in range(len(names))] for (_, _, at), before in zip(self.steps, earlier)])
        self._removed = pick(lambda axis, before, at: FAIL if axis == at else PASS if axis in before else ALL)
        self._kept = pick(lambda axis, before, at: PASS if axis == at or axis in before else ALL)
        self._alone = pick(lambda axis, before, at: FAIL if axis == at else PASS)
        self._failing = pick(lambda axis, before, at: FAIL if axis == at else ALL)

    def _contract(self, tensor: np.ndarray, selection: np.ndarray) -> np.ndarray:
        axes, part, step = range(len(self.names)), len(self.names), len(self.names) + 1
        selectors = [operand for axis in axes for operand in (selection[:, axis], [step, axis])]
        return np.einsum(tensor, [part, *axes], *selectors, [part, step])

    def removed(self, tensor: np.ndarray) -> np.ndarray:
        return self._contract(tensor, self._removed)

    def counts(self, tensor: np.ndarray) -> dict[str, np.ndarray]:
        removed = self.removed(tensor)
        at = np.array([f for *_, f in self.steps])
        over_orders = np.stack([removed[:, at == f].sum(axis=1) for f in range(len(self.names))], axis=1)
        return {
            "kept": self._contract(tensor, self._kept),
            "removed": removed,
            "redundant": self._contract(tensor, self._failing) - removed,
            "unique_fails": self._contract(tensor, self._alone),
            "shapley": over_orders[:, at],
        }


def audit(cells: DataFrame, filters: int, marks: list[str]) -> DataFrame:
    """Replay all orders of ``filters`` filters, named A, B, C and so on (at most eight, 40,320 orders).

    ``cells`` holds part (null: empty string), cell (the failed filters as bits, the first filter's highest),
    n (documents), and for each of ``marks`` how many of them carry it.  Cells may repeat; they are added.
    Returns for each part, filter_order and step: kept, removed, redundant (failing, but removed before),
    unique_fails, shapley (removed by the step's filter over all orders) and for each mark ``<mark>_lost``.
    """
    if filters > 8:
        raise ValueError("the orders of more than eight filters are too many to list")
    measures = ["n", *marks]
    part = F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part")
    added = cells.groupBy(part, "cell").agg(*[F.sum(m).alias(m) for m in measures])
    tensors = added.groupBy("part").agg(F.collect_list(F.struct("cell", *measures)).alias("cells"))
    names = ascii_uppercase[:filters]
    columns = ["kept", "removed", "redundant", "unique_fails", "shapley", *(f"{m}_lost" for m in marks)]

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = OrderReplay(names)
        labels = pa.array(["".join(names[f] for f in order) for order, *_ in orders.steps])
        steps = pa.array([k + 1 for _, k, _ in orders.steps], pa.int32())
        for row in (r for batch in batches for r in batch.to_pylist()):
            counts = {m: np.zeros(1 << filters, np.int64) for m in measures}
            for cell in row["cells"]:
                for m in measures:
                    counts[m][cell["cell"]] = cell[m]
            shaped = {m: c.reshape(1, *[2] * filters) for m, c in counts.items()}
            found = orders.counts(shaped["n"]) | {f"{m}_lost": orders.removed(shaped[m]) for m in marks}
            yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(steps)), labels, steps, *(pa.array(found[c][0]) for c in columns)], ["part", "filter_order", "step", *columns])

    return tensors.mapInArrow(replay, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))


def text_failures() -> list[Column]:
    """Whether ``text`` is short, repeats its words, is written in capitals, or holds markup signs."""
    text = text_or_empty()
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 50,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        capitals * 100 > F.length(text) * 5,
        text.rlike(r"[#$%&*|]"),
    ]


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit four text filters and one for copies on ``docs`` (doc_id, text, source), a part per source.

    Of equal texts the one with the smallest doc_id passes the last filter, null ids after others and ties by
    source; copies fail it even if that one was removed.  Null texts are empty.  good_lost and toxic_lost count documents
    labelled quality = 1 and toxic = 1; unlabelled documents and labels without a document count for none.
    An empty table gives an empty result.
    """
    bits = reduce(lambda total, fails: total * 2 + fails.cast("int"), text_failures(), F.lit(0)) * 2
    judged = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string").alias("part"), bits.alias("cell"), F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    )
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    path = scratch_path(docs.sparkSession, "judged-documents")
    judged.join(known, "doc_id", "left").write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)

    # All documents are counted as copies; then the first of each text moves to the cell beside.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "cell", "good", "toxic")
    first = judged.groupBy("digest").agg(F.min(order).alias("first")).select("first.*")
    count = lambda rows, copy, sign: rows.groupBy("part", (F.col("cell") + copy).alias("cell")).agg(*[(F.sum(c) * sign).alias(m) for m, c in [("n", F.lit(1)), ("good", F.coalesce("good", F.lit(0))), ("toxic", F.coalesce("toxic", F.lit(0)))]])
    firsts = scratch_path(docs.sparkSession, "first-texts")
    count(first, 0, 1).write.parquet(firsts)
    moved = docs.sparkSession.read.parquet(firsts)
    taken = moved.select("part", (F.col("cell") + 1).alias("cell"), *[(-F.col(m)).alias(m) for m in ("n", "good", "toxic")])
    return audit(count(judged, 1, 1).unionByName(moved).unionByName(taken), 5, ["good", "toxic"])


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order of the five filters on all ``documents``, a part per source."""
    return audit_documents(load(spark, folder, "documents"), load(spark, folder, "labels").select("doc_id", "quality", "toxic"))

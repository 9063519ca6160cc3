"""Fingerprints that tell how much of a text was edited, not only which words it uses.

Runs of words are numbered by occurrence, hashed, and laid on a ring.  Each of 64 points of the ring
takes the next two runs and hashes them in the order in which they stand in the text, so that both
changed words and moved passages change the fingerprint.  Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import SPACES, text_or_empty

POINTS, DIGITS = 64, 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _starts(n: Column, differs: Callable[[Column], Column]) -> Column:
    """Positions below ``n`` where a new group begins: the first, and those that differ from the one before."""
    return F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | differs(i))


def fingerprint(column: str = "text", words: int = 3) -> Column:
    """The text's fingerprint, 64 groups of 8 hex digits; null counts as empty, and a text of fewer
    than ``words`` words is one run."""

    def ring(runs: Column) -> Column:
        n = F.size(runs)

        def numbered(starts: Column) -> Column:
            lengths = F.transform(starts, lambda s, j: F.sequence(F.lit(0), F.coalesce(F.get(starts, j + 1), n) - s - 1))
            return _let(F.flatten(lengths), lambda nth: F.transform(runs, lambda r, i: F.struct(F.xxhash64(r["hash"], F.get(nth, i)).alias("hash"), r["at"].alias("at"))))

        return F.sort_array(_let(_starts(n, lambda i: F.get(runs, i)["hash"] != F.get(runs, i - 1)["hash"]), numbered))

    def groups(runs: Column) -> Column:
        n = F.size(runs)

        def point(i: Column) -> Column:
            return (F.shiftright(F.get(runs, i)["hash"], 58) + POINTS // 2).cast("int")

        def next_runs(starts: Column) -> Column:
            # The first run at or after each point; points after the last run go round to the first.
            until = F.transform(starts, lambda s, j: F.array_repeat(s, point(s) - F.when(j == 0, F.lit(-1)).otherwise(point(F.get(starts, j - 1)))))
            return F.concat(F.flatten(until), F.array_repeat(F.lit(0), POINTS - 1 - point(n - 1)))

        def in_text_order(i: Column) -> Column:
            a, b = F.get(runs, i), F.get(runs, (i + 1) % n)
            joined = F.when(a["at"] <= b["at"], F.xxhash64(a["hash"], b["hash"])).otherwise(F.xxhash64(b["hash"], a["hash"]))
            return F.lpad(F.hex(F.shiftrightunsigned(joined, 32)), DIGITS, "0")

        return F.array_join(F.transform(_let(_starts(n, lambda i: point(i) != point(i - 1)), next_runs), in_text_order), "")

    def runs_of(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - words, F.lit(0))
        return F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(F.xxhash64(*[F.get(hashes, i + k) for k in range(words)]).alias("hash"), i.alias("at"))))

    hashes = F.transform(F.split(text_or_empty(column), SPACES), lambda w: F.xxhash64(w))
    return _let(_let(_let(hashes, runs_of), ring), groups)


def likeness(a: str, b: str) -> Column:
    """Share of equal groups of two fingerprint columns, from 0 to 1."""
    group = lambda column, i: F.substring(F.col(column), i * DIGITS + 1, F.lit(DIGITS))
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(POINTS - 1)), lambda i: group(a, i) == group(b, i))) / F.lit(float(POINTS))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint the ``edited_text`` of ``docs`` and compare it, and ``next_fingerprint``, with the
    document's own ``fingerprint``; adds edited_fingerprint, near_edited and near_next."""
    docs = docs.withColumn("edited_fingerprint", fingerprint("edited_text"))
    return docs.withColumn("near_edited", likeness("fingerprint", "edited_fingerprint")).withColumn("near_next", likeness("fingerprint", "next_fingerprint"))

"""Text expressions: Unicode normalisation, word splitting and URL encoding.

Spark has no built-in Unicode normalisation, so ``nfc`` is an Arrow-batched pandas UDF (one call
per batch of rows, not per row); everything else is a JVM expression.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words are maximal runs of Unicode letters or digits.
WORD_SPLIT = r"[^\p{L}\p{N}]+"
LINK = r"[hH][tT][tT][pP][sS]?://[^\s\p{Z}\x{85}]*"


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(text: Column) -> Column:
    """Unicode NFC form, so composed and decomposed accents compare equal."""
    return _nfc(text)


def words(text: Column) -> Column:
    """Array of distinct lower-cased NFC words of ``text``."""
    parts = F.split(nfc(F.lower(text)), WORD_SPLIT)
    return F.array_distinct(F.filter(parts, lambda w: w != F.lit("")))


def without_links(text: Column) -> Column:
    """``text`` with a space in place of every web address."""
    return F.regexp_replace(text, LINK, " ")


def url_path_segment(text: Column) -> Column:
    """UTF-8 percent-encoding with spaces as %20 (``url_encode`` writes them as '+', and a
    literal '+' as %2B, so the swap is safe)."""
    return F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))


def may_contain_all(text: Column, wanted: list[str]) -> Column:
    """JVM-side superset test: the lower-cased text contains every wanted ASCII word as a substring.

    Words with accents can be written in several compositions and are left to the exact word test in
    Python, which this test keeps to candidate rows.
    """
    lowered, test = F.lower(text), F.lit(True)
    for w in wanted:
        if w.isascii():
            test = test & lowered.contains(w)
    return test

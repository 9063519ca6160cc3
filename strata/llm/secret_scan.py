"""Finding credentials in texts: known formats, and strings too random to be words.

Strings of at least ``WINDOW`` token characters are scanned with a sliding window whose Shannon entropy
is kept up to date from the character counts.  What counts as random depends on the characters used.
Harmless kinds of strings, such as plain words, numbers and addresses, are allowed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import load

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_NAMES = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")

WINDOW = 20
# Least entropy, in bits a character, of a window that is random for its characters.
HEX_DIGITS, LETTERS_AND_DIGITS, ANY_CHARACTERS = 3.1, 3.6, 3.8
# Allowed: words joined by signs, numbers joined by signs, unique ids, paths and addresses.
ALLOWED = re.compile(
    r"[A-Za-z]+(?:[+/_=-]+[A-Za-z]+)*[+/_=-]*|[0-9+/_=-]+|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|/?(?:[a-z]+[0-9]{0,4}[/_-]+)+[a-z]*[0-9]{0,8}"
)
_WEIGHTS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def most_random_window(string: str) -> float:
    """Highest entropy, in bits a character, of any ``WINDOW`` characters in a row."""
    counts: dict[str, int] = {}
    repeats = least = 0.0
    for i, c in enumerate(string):
        n = counts[c] = counts.get(c, 0) + 1
        repeats += _WEIGHTS[n] - _WEIGHTS[n - 1]
        if i >= WINDOW:
            old = string[i - WINDOW]
            counts[old] -= 1
            repeats -= _WEIGHTS[counts[old] + 1] - _WEIGHTS[counts[old]]
        if i == WINDOW - 1 or i >= WINDOW and repeats < least:
            least = repeats
    return log2(WINDOW) - least / WINDOW


def looks_random(string: str) -> bool:
    if ALLOWED.fullmatch(string):
        return False
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", string):
        least = HEX_DIGITS
    else:
        least = LETTERS_AND_DIGITS if string.isalnum() else ANY_CHARACTERS
    return most_random_window(string) >= least


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Spans (start, kind as in KINDS, end) in code points, in order; kinds may overlap each other."""
    text, found = text or "", []
    small = text.lower()
    if any(name in small for name in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if candidates := [(m.start(), m.end()) for m in CANDIDATE.finditer(text)]:
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        found += [(start, 3, end) for start, end in candidates if looks_random(text[start:end])]
    return sorted(found)


def spans_text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_secrets(text) for text in batch["text"].to_pylist()]
        counts = [pa.array([sum(kind == k for _, kind, _ in spans) for spans in found], pa.int64()) for k in range(len(KINDS))]
        base = [hashlib.sha256(spans_text([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *counts, pa.array(base, pa.string()), pa.array([spans_text(s) for s in found], pa.string())],
            ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
        )


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the number of spans of each kind, all spans as
    ``kind:start:end`` joined by commas, and a digest of those of known formats.  Null texts have none."""
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(_scan, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return scan_documents(load(spark, folder, "documents"))

"""Token ids of whole texts, with each distinct word encoded once per Python worker.

The vocabularies meant here split at white space before anything else, so the ids of a text are
those of its words in order.  Remembering the words makes encoding several times faster.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 1
# Lower-case Latin letters with punctuation after them, in which normalising changes nothing.
_PLAIN = re.compile(r"([a-zß-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
_MARKS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Vocabularies of byte pairs hold bytes as printable characters: those that are none follow from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_NAMES = "".join(chr(b if b in _PRINTABLE else 256 + _OTHERS.index(b)) for b in range(256))
_loaded: dict[str, "WordTokenizer"] = {}


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    ``max_words`` bounds the remembered words (about 150 bytes each).  They are held in two halves: when
    the newer is full the older is dropped, and words still in use move over.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._max_words = Tokenizer.from_file(path), max_words
        self._ids: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._punctuation: dict[str, bytes] = {}
        self._model = self._tokenizer.model
        self._separator = self._encode("\x01")[0]

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words.

        Letters are one piece, and punctuation after them is another, so most words go to the vocabulary's
        model as they are.  The rest is encoded many at a time, set apart by a character that none of them contains.
        """
        rest, known, punctuation, split = [], self._ids, self._punctuation, self._model.tokenize
        for w in words:
            # Most words are ASCII letters with one more character at most, which takes no pattern to see.
            if w.isalpha():
                letters, end = w.lower().decode(), ""
            elif w[:-1].isalpha() and w[-1:] in _MARKS:
                letters, end = w[:-1].lower().decode(), chr(w[-1])
            elif plain := _PLAIN.fullmatch(w.decode().lower()):
                letters, end = plain.groups()
            else:
                if b"<|" in w or b"\x01" in w:
                    known[w] = self._encode(w.decode()).tobytes()
                else:
                    rest.append(w)
                continue
            ids = known.get(letters.encode()) if end else None
            if ids is None:
                if not letters.isascii():
                    letters = charmap_decode(letters.encode(), "strict", _BYTE_NAMES)[0]
                ids = array("I", [t.id for t in split(letters)]).tobytes()
            if end:
                if end not in punctuation:
                    punctuation[end] = self._encode(end).tobytes()
                ids += punctuation[end]
            known[w] = ids
        if rest:
            ids = self._encode(b" \x01 ".join(rest).decode())
            ends = np.flatnonzero(ids == self._separator).tolist()
            self._store(rest, ids, [0, *[e + 1 for e in ends]], [*ends, len(ids)])

    def _store(self, words: list[bytes], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        raw = ids.tobytes()
        for w, start, end in zip(words, starts, ends, strict=True):
            self._ids[w] = raw[4 * start : 4 * end]

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words, learning those that are new."""
        found = list(map(self._ids.get, words))
        if missing := [w for w, ids in zip(words, found, strict=True) if ids is None]:
            if len(self._ids) + len(missing) > self._max_words // 2:
                self._older, self._ids = self._ids, {}
                missing = words
            self._ids.update({w: self._older[w] for w in missing if w in self._older})
            self._learn([w for w in missing if w not in self._ids])
            found = list(map(self._ids.__getitem__, words))
        return found

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each UTF-8 text, null counting as empty; the vocabulary ignores letter case.

        Each distinct word of the texts is looked up once, so many texts at a time are faster than few.
        """
        whole = pa.array([t or b"" for t in texts], pa.large_binary()).view(pa.large_string())
        lower = pc.ascii_lower(whole)
        if any(b"<|" in t for t in texts if t):
            lower = pc.if_else(pc.match_substring(whole, "<|"), whole, lower)
        words = pc.ascii_split_whitespace(lower)
        numbered = words.values.dictionary_encode()
        distinct = numbered.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._ids_of(distinct), pa.large_binary())
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy().take(numbered.indices))])
        raw = memoryview(ids.take(numbered.indices).buffers()[2] or b"")
        return [bytes(raw[start:end]) for start, end in pairwise(ends[words.offsets].tolist())]

    def encode_rows(self, batches: Iterable[pa.RecordBatch], size: int = 4_000_000) -> Iterator[tuple[int | None, bytes]]:
        """The doc_id and ids of every row (doc_id, text), encoding texts of about ``size`` bytes at a time."""
        for batch in batches:
            before = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)) // size
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                yield from zip(part["doc_id"].to_pylist(), self.encode(part["text"].to_pylist()), strict=True)


def tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``, kept between tasks."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm.packing import Windows, pack_documents
from strata.llm.tokens import END_ID, WordTokenizer, vocabulary_path
from tests.llm.samples import DOCS, documents, odd_documents, prose


def ids_of(text):
    return Tokenizer.from_file(vocabulary_path()).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["It's the 12 Größen, \x01 a\x01b", "<|endoftext|>x <|ENDOFTEXT|>", "é É\x1cq ΑΣ", None, "", "I'LL don't!! ..."])
def test_words_encode_as_the_whole_text(text):
    encoder = WordTokenizer(vocabulary_path(), max_words=3)
    for _ in range(2):
        assert np.frombuffer(encoder.encode([text and text.encode()])[0], "<u4").tolist() == ids_of(text)


def test_words_of_letters_need_no_call_of_the_whole_tokenizer(monkeypatch):
    encoder, whole, calls = WordTokenizer(vocabulary_path()), WordTokenizer._encode, []
    monkeypatch.setattr(WordTokenizer, "_encode", lambda self, text: calls.append(text) or whole(self, text))
    text = "Größe, naïve token. Tokens!! (a) l'été 42 größe."
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == ids_of(text)
    assert sorted(calls[:-1]) == ["!!", ",", "."] and set(calls[-1].split(" \x01 ")) == {"(a)", "l'été", "42"}


def test_rows_of_any_length_encode_together():
    texts = ["Ab, ab", None, "", " \n ", "x" * 50, "<|endoftext|> Ab", "é 7"] * 3
    batches = [pa.record_batch({"doc_id": pa.array(range(n)), "text": pa.array([t and t.encode() for t in texts[:n]], pa.binary())}) for n in (21, 0, 3)]
    found = list(WordTokenizer(vocabulary_path()).encode_rows(batches, size=9))
    assert [i for i, _ in found] == [*range(21), *range(3)]
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in found] == [ids_of(t) for t in [*texts, *texts[:3]]]


def check(packed, rows, size):
    sequences, pieces = {}, {}
    for r in packed.collect():
        sequences.setdefault(r.sequence_id, []).append(r)
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at and r.length == len(r.ids) // 4 > 0
            at += r.length
        assert at == held[0].filled <= size
    found = sorted(sum((list(np.frombuffer(r.ids, "<u4")) for r in sorted(held, key=lambda r: r.start)), []) for held in pieces.values())
    expected = {}
    for i, text, *_ in rows:
        ids = [*ids_of(text), END_ID]
        expected.setdefault((i, len(ids)), []).append(ids)
    assert sum(map(len, found)) == sum(len(x) for v in expected.values() for x in v)
    single = [v[0] for v in expected.values() if len(v) == 1]
    assert all(x in found for x in single)
    return sequences


def test_every_id_lies_in_one_piece(spark):
    check(pack_documents(documents(spark), vocabulary_path(), 64, 4), odd_documents(), 64)


def test_leftovers_of_many_tasks_are_merged(spark):
    rows = [(i, prose(i, 5 + i % 90), None, None, 0) for i in range(600)]
    sequences = check(pack_documents(documents(spark, rows).repartition(40), vocabulary_path(), 256, 4), rows, 256)
    held = sum(v[0].filled for v in sequences.values())
    assert len(sequences) * 256 < 1.05 * held


def place(windows, *lengths):
    return [r for n in lengths for r in windows.place((n, 0, n, n, bytes(4 * n)))]


def test_best_fit_and_fullest_first():
    assert [r[0] for r in place(Windows(10, 2, 1), 6, 7, 3)] == [7, 3]
    cut = place(Windows(10, 2, 1), 6, 7, 5)
    assert [(r[0], r[1], r[2], r[6]) for r in cut] == [(7, 0, 7, 0), (5, 0, 3, 7)]
    assert [(r[0], r[7]) for r in place(Windows(10, 2, 4), 6, 7, 5)] == [(7, 7)]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], DOCS), vocabulary_path()).count() == 0

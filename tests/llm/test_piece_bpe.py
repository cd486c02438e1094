import hashlib
import os
import random

import pytest
import sentencepiece

from tributary.llm import piece_bpe

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as file:
        return piece_bpe.PieceBpe(file.read())


def test_ids_and_decoded_texts_equal_the_library(codec, odd_rows):
    rnd = random.Random(21)
    texts = [text or "" for _, text in odd_rows] + ["a  ", "▁▁a▁", "</s>", "\x00", " " * 40]
    texts += ["".join(rnd.choice("thein   \n\t▁.é漢1<>/s\U0001f600") for _ in range(rnd.randrange(60))) for _ in range(2000)]
    pieces = list(codec.ids)
    texts += ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(30))) for _ in range(2000)]
    for text, (ids, decoded) in zip(texts, codec.written(texts)):
        expected = codec.library.encode(text, add_eos=True)
        assert list(map(int, ids.split())) == expected
        assert decoded == codec.library.decode(expected)


def test_one_unit_and_many_at_once_merge_alike(codec):
    rnd = random.Random(22)
    units = [" " + "".join(rnd.choice("theinrsa.é漢") for _ in range(rnd.randrange(30))) for _ in range(3000)]
    assert codec.encoded_together(units) == list(map(codec.encoded_unit, units))


def test_remembered_units_are_bounded(codec, monkeypatch):
    monkeypatch.setattr(piece_bpe, "KEPT_CHARS", 100)
    for i in range(50):
        list(codec.written([f"word{i} other{i}"]))
        assert codec._kept <= 130


def test_another_result_than_the_library_is_an_error(codec, monkeypatch):
    codec._forget()
    monkeypatch.setattr(codec, "encoded_together", lambda units: [[5] for _ in units])
    with pytest.raises(piece_bpe.UnsupportedModel):
        list(codec.written(["some words"]))
    codec._forget()


def test_documents_keep_their_texts_through_ids(make_docs, odd_rows):
    docs = make_docs([*odd_rows, (None, "no id")])
    encoded = piece_bpe.encoded_documents(docs, MODEL)
    texts = sorted((str(row.id), row.text) for row in piece_bpe.decoded_documents(encoded, MODEL).collect())
    assert texts == sorted((str(i), text or "") for i, text in [*odd_rows, (None, "no id")])
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    digests = {(row.id, row.ids_sha256): row for row in piece_bpe.round_trip_digests(docs, MODEL).collect()}
    for i, text in odd_rows:
        ids = library.encode(text or "", add_eos=True)
        row = digests[i, hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()]
        assert (row.n_tokens, row.decoded_sha256) == (len(ids), hashlib.sha256((text or "").encode()).hexdigest())


def test_empty_table(make_docs):
    assert piece_bpe.round_trip_digests(make_docs([]), MODEL).collect() == []
    assert piece_bpe.decoded_documents(piece_bpe.encoded_documents(make_docs([]), MODEL), MODEL).collect() == []

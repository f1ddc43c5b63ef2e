import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from contrail.llm.piece_tokens import PieceCodec, token_digests, tokenize_texts

PARTS = ["a", "b", " ", "  ", "      ", "the", "in", "\n", "▁", "é", "ing", "梦", "😀", "\t", "0", "12", "er", "on", "\x00", "ß", "²",
         "<s>", "<0x0A>", "...", "%%%", "###"]


@pytest.fixture(scope="module")
def library(piece_model):
    return sentencepiece.SentencePieceProcessor(model_file=piece_model)


def test_codec_equals_the_library(piece_model, library):
    with open(piece_model, "rb") as f:
        codec = PieceCodec(f.read())
    rng = random.Random(1)
    texts = ["", " ", "a" * 5000, " " * 100] + ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 40))) for _ in range(5000)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        got = codec.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == ids, text
        assert codec.decode(got).decode() == library.decode(ids), text


def test_frames(spark, piece_model, library):
    texts = {1: "Some text, twice.\nSome text", 2: None, 3: "", 4: "word " * 30_000}
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in texts.items()], "doc_id long, text string, ids int, decoded string")
    ids = {i: library.encode(t or "", add_bos=True, add_eos=True) for i, t in texts.items()}
    assert {r.doc_id: (r.ids, r.decoded) for r in tokenize_texts(docs, piece_model).collect()} == {i: (ids[i], t or "") for i, t in texts.items()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert {tuple(r) for r in token_digests(docs, piece_model).collect()} == {
        (i, len(ids[i]), sha(np.array(ids[i], "<u4").tobytes()), sha((t or "").encode())) for i, t in texts.items()}
    assert tokenize_texts(docs.limit(0), piece_model).count() == 0

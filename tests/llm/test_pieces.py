"""Piece encoding against the SentencePiece library running the same scores, and exact round trips."""

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2 as proto

from ledgerscope.llm import pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return pieces.load_pieces(PATH)


@pytest.fixture(scope="module")
def library(model):
    spec = proto.ModelProto()
    with open(PATH, "rb") as file:
        spec.ParseFromString(file.read())
    spec.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
    for number, piece in enumerate(spec.pieces):
        if piece.type == proto.ModelProto.SentencePiece.NORMAL:
            piece.score = model.scores[number]
    return sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())


def test_same_best_score_as_the_library(model, library, spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(150).collect()]
    texts += ["", "  a  b ", "a\nb\tc", "é 漢字 \U0001f600 x", "x" * 5000]

    raw = set(model.byte_ids.tolist())

    def score(ids):
        known = [i for i in ids if i not in raw]
        return sum(model.scores[known]), len(ids) - len(known)

    same = 0
    for text, ids in zip(texts, model.encode(texts)):
        want = library.encode(text)
        assert score(ids.tolist()) == pytest.approx(score(want), rel=1e-5), text[:100]
        same += ids.tolist() == want
    assert same > 0.9 * len(texts)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" ▁ab\n"), st.characters(exclude_categories=["Cs"]))))
def test_round_trip(model, text):
    assert model.decode(model.encode([text])[0].tolist()) == text


def test_tables(spark, model):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, " A b\n", "x"), (3, " A b\n", "x")],
                                 "doc_id bigint, text string, piece_ids string")
    encoded = pieces.encode_documents(docs, model)
    assert sorted((r.doc_id, r.n_pieces > 0, r.exact) for r in encoded.collect()) == [
        (1, False, True), (2, False, True), (3, True, True), (3, True, True)]
    assert sorted(r.text for r in pieces.decode_documents(encoded, model).collect()) == ["", "", " A b\n", " A b\n"]
    assert pieces.encode_documents(docs.limit(0), model).count() == 0

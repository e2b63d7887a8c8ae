"""Piece encoding against the sentencepiece library, with and without a compiled character map."""

from __future__ import annotations

import hashlib
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from sieveworks.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made-up texts with odd spaces, combining marks, wide letters, ligatures, emoji and control characters.
TEXTS = [None, "", " ", "   ", "Hello  world ", "▁a b▁ c", "été  Å", "ｱﾞ ①② ﬁne ﬃ…", "̀x", "tab\tand\nlines\r\n",
         "👩‍👩‍👧 ​ zero", "\x00\x01 nul", "  ﷺ  ", "한국어 각", "日本語のテキスト", "ab" * 30_000, "a" * 999 + "é", "x <s> </s> <unk> <0x41>"]


@pytest.fixture(scope="module")
def mapped_model(tmp_path_factory):
    """The model with the usual compatibility map in place of none."""
    with open(MODEL, "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec)
    path = tmp_path_factory.mktemp("model") / "mapped.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("mapped", [False, True])
def test_pieces_and_texts_equal_the_library(spark, mapped_model, mapped):
    path = mapped_model if mapped else MODEL
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string").select("text", pieces.encode(F.col("text"), path).alias("p"))
    for row in docs.withColumn("back", pieces.decode(F.col("p.ids"), path)).collect():
        ids = library.encode(row.text or "")
        assert row.p.ids == ids, row.text
        assert row.back == library.decode(ids)


def test_spans_lead_back_to_the_text(mapped_model):
    encoder = pieces.PieceEncoder(MODEL)
    for text, (ids, starts, ends) in zip(TEXTS[1:], encoder.encode(TEXTS[1:])):
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(starts, ends)) == data
    text = "ﬁne ① e\u0301x"     # a ligature, a circled number and a combining accent
    (ids, starts, ends), = pieces.PieceEncoder(mapped_model).encode([text])
    spans = [text.encode()[a:b].decode() for a, b in zip(starts, ends)]
    assert "".join(spans) == text and {"ﬁne", "①", " e\u0301"} <= set(spans)


def test_normal_forms_equal_the_library():
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    normalise = pieces.Normaliser(spec)
    for text in TEXTS[1:]:
        assert normalise(text)[0].decode() == library.normalize(text), text


def test_digests_of_whole_documents(spark):
    docs = spark.createDataFrame([(i % 15, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        made = ",".join(map(str, ids)), library.decode(ids)
        expected.append((i % 15, len(ids), *(hashlib.sha256(m.encode()).hexdigest() for m in made)))
    assert sorted(tuple(r)[:4] for r in pieces.round_trip_digests(docs, MODEL).collect()) == sorted(expected)
    assert pieces.round_trip_digests(docs.limit(0), MODEL).count() == 0

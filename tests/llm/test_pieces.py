"""SentencePiece ids against those of the library."""

from __future__ import annotations

import random

import pytest

from fxlake.llm.jobs import PIECE_MODEL_NAME, tokenizer_file
from fxlake.llm.pieces import PieceEncoder, encode_pieces, merged_one_by_one

MODEL = tokenizer_file(name=PIECE_MODEL_NAME)

# Made-up texts with whatever a model might trip over.
ODD = [
    "", " ", "a", "  a", "a  b   c", " " * 50 + "x", "\n\n\t\t  x\x00y", "<s> hi </s>", "▁ a▁▁b", "😀🏽 zażółć", "日本語のテキスト中文字符",
    "abababababab", "=====------=====", "́é", "\U0010ffff", "xy" * 3000, " " * 100_000, "aa bb " * 20_000,
]


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as f:
        return PieceEncoder(f.read())


def _ids(encoder, texts):
    ids, bounds = encoder.encode(texts)
    return [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]


def test_ids_are_those_of_the_library(encoder):
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyz    ▁ééü=-_.,;/\\0123456789\n\tABCDEFГорд語日"
    parts = ["in", "the", "ation", " ", "er", "re", "st", "ing", "tion", "\n"]
    texts = ODD + ["".join(rng.choices(letters[: rng.randint(2, len(letters))], k=rng.randint(1, 60))) for _ in range(5000)]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(3000)]
    assert _ids(encoder, texts) == encoder.processor.encode(texts, num_threads=1)


def test_merges_in_rounds_equal_merges_one_by_one(encoder):
    words = ["▁unbelievably", "▁internationalisation", "▁" * 40, "▁aaaaaaa", "▁ation" * 4]
    for word in words:
        alone = merged_one_by_one([encoder.table.symbols[c] for c in word], encoder.table)
        assert encoder._encode_words([word])[0].tolist() == alone


def test_documents_decode_to_their_texts(spark):
    rows = [(i, t, 1) for i, t in enumerate(ODD)] + [(None, "null id", 1), (100, None, 1), (3, "  a", 1)]
    got = encode_pieces(spark.createDataFrame(rows, "doc_id bigint, text string, ids int"), MODEL).collect()
    assert sorted((str(r.doc_id), r.decoded) for r in got) == sorted((str(i), (t or "").replace("▁", " ")) for i, t, _ in rows)
    assert all(bool(r.ids) == bool(r.decoded) for r in got)
    assert encode_pieces(spark.createDataFrame([], "doc_id bigint, text string"), MODEL).collect() == []

"""The transducer against the SentencePiece library."""

import math
import random

from sentencepiece import SentencePieceProcessor

from tests.llm.test_tokens import texts
from wordloom.llm.piece_transducer import PieceTransducer, encode_documents
from wordloom.llm.tokenizers import read_tokenizer, tokenizer_path

MODEL = tokenizer_path("piece_bpe_32k.model")


def test_ids_and_text_match_the_library(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(9)
    letters = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randrange(1, 25))) for _ in range(2000)]
    rows = [(i, t, "x") for i, t in enumerate([*texts(300), " ".join(letters), " " * 75, "x" + " " * 40 + "y"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in encode_documents(docs, MODEL).collect()}
    for i, text, _ in rows:
        ids = library.encode(text or "")
        assert list(got[i].ids) == ids, repr(text)
        assert got[i].decoded == library.decode(ids) == (text or "").replace("▁", " ")
    assert encode_documents(docs.limit(0), MODEL).count() == 0


def test_unigram_weights_give_the_likeliest_pieces():
    model = PieceTransducer(read_tokenizer(MODEL)[1])
    model.merges = False
    model.scores = {"a": -3.0, "b": -3.0, "ab": -5.0, "ba": -1.0, "c": -2.0}
    model.ids = {piece: i for i, piece in enumerate(model.scores)}

    def best(text):
        if not text:
            return 0.0, []
        found = [(best(text[n:]), text[:n]) for n in (1, 2) if text[:n] in model.scores and len(text) >= n]
        return min(((total - model.scores[p], [p, *rest]) for (total, rest), p in found), default=(math.inf, []))

    for text in ("ab", "aba", "abab", "cbabac"):
        path = model.shortest_path(text)
        assert "".join(path) == text and math.isclose(-sum(map(model.scores.get, path)), best(text)[0])

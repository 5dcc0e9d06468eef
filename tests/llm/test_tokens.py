"""Token counts and token files against the tokenizers' own libraries."""

import gc
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wordloom.llm import token_files
from wordloom.llm.packing import cut_documents
from wordloom.llm.piece_transducer import PieceTransducer, encode_documents
from wordloom.llm.rans import Coder, scaled_frequencies
from wordloom.llm.token_counts import count_tokens
from wordloom.llm.token_files import read_token_files, write_token_files
from wordloom.llm.tokenizers import CachedEncoder, tokenizer_path, worker_encoder

PIECES = ["a", "the", "Straße", "é", "é", " ", " ", " ", "  ", "\n", "\t", "▁", "　", " ", "'s", "<s>", "<|endoftext|>", "漢字", "🙂", ".", "Σ", "12", "\x00", "\x1c", "\x85"]


def texts(n):
    rng = random.Random(n)
    odd = [None, "", " ", "  ", "\n", " a", "a ", "a  b  ", "word " * 60_000, "x" * 3000]
    return odd + ["".join(rng.choice(PIECES) for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_the_library(spark, name):
    if name.endswith("model"):
        own = SentencePieceProcessor(model_file=tokenizer_path(name)).encode
    else:
        tokenizer = Tokenizer.from_file(tokenizer_path(name))
        own = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    rows = [(i, t, 5) for i, t in enumerate(texts(300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_path(name), frequent=20).collect()}
    assert got == {i: (len((t or "").encode()), len(own(t or ""))) for i, t, _ in rows}
    assert count_tokens(docs.limit(0), tokenizer_path(name)).count() == 0


def test_files_give_back_all_ids(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 700)
    monkeypatch.setattr(token_files, "ROW_IDS", 2000)
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = [(i * 7 - 100, t, "x") for i, t in enumerate(texts(250))]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string, part string")
    write_token_files(docs, tokenizer_path("word_bpe_49k.json"), f"{scratch}/files")
    got = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/files").collect()}
    start = 0
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        r = got.pop(doc_id)
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    assert not got


def test_files_of_odd_tables(spark, scratch):
    docs = spark.createDataFrame([(None, "a"), (3, "b c"), (3, "b c"), (1, None)], "doc_id long, text string")
    path = tokenizer_path("word_bpe_49k.json")
    write_token_files(docs, path, f"{scratch}/some")
    got = sorted((r.start, r.doc_id, r.n_tokens) for r in read_token_files(spark, f"{scratch}/some").collect())
    assert got == [(0, None, 2), (2, 1, 1), (3, 3, 3), (6, 3, 3)]
    write_token_files(docs.limit(0), path, f"{scratch}/none")
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_coder_is_exact_and_close_to_the_entropy():
    rng = np.random.default_rng(0)
    ids = (rng.zipf(1.3, 100_000) % 5000).astype(np.uint32)
    counts = np.bincount(ids)
    coder = Coder(scaled_frequencies(counts))
    states, words = coder.encode(ids)
    assert (coder.decode(states, words, len(ids)) == ids).all()
    share = counts[counts > 0] / len(ids)
    assert 32 * len(words) < 1.01 * len(ids) * -(share * np.log2(share)).sum() + 64 * 512
    assert len(coder.decode(*coder.encode(ids[:0]), 0)) == 0


def test_texts_encoded_together_match_the_library():
    path = tokenizer_path("word_bpe_49k.json")
    own, encoder = Tokenizer.from_file(path), worker_encoder(path).model
    plain = [t for t in texts(2000) if "<|" not in (t or "")] + ["a ~ b", "~", "~~ c~d", "It's", "İstanbul ΑΣ", "e ́x"]
    for some in (plain, texts(200), [], [None]):
        got = [ids.tolist() for ids in encoder.ids_of_all(pa.array(some, pa.string()))]
        assert got == [own.encode(t or "", add_special_tokens=False).ids for t in some]


def test_words_shared_by_texts_are_looked_up_once():
    encoder = worker_encoder(tokenizer_path("word_bpe_49k.json")).model
    looked_up, look_up = [], encoder._look_up
    encoder._look_up = lambda parts: looked_up.extend(parts) or look_up(parts)
    assert len(list(encoder.ids_of_all(pa.array(["one two, three"] * 1000)))) == 1000
    assert len(looked_up) == 4


@pytest.mark.parametrize(
    "encode",
    [
        lambda docs: cut_documents(docs, tokenizer_path("word_bpe_49k.json"), 2, 4096).select("ids"),
        lambda docs: encode_documents(docs, tokenizer_path("piece_bpe_32k.model")).select("ids"),
    ],
)
def test_workers_free_a_model_when_they_turn_to_other_work(spark, encode):
    def models_held(batches):
        for _ in batches:
            held = sum(isinstance(o, (CachedEncoder, PieceTransducer)) for o in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"held": [held]})

    docs = spark.createDataFrame([(i, f"text {i}") for i in range(100)], "doc_id long, text string")
    assert encode(docs).count() == 100
    assert {r.held for r in docs.mapInArrow(models_held, "held long").collect()} == {0}

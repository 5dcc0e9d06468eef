"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is a chain of three: the normaliser, which puts a space in front
of the text and writes spaces as ``▁``; the pieces, an arc for each with its
weight; and byte fallback for characters without a piece. Composed with an input
it is a lattice over the input's characters, and the encoding is its shortest
path in the tropical semiring, where weights add up along a path and the smallest
total wins.

In a unigram model an arc weighs the negative log-probability of its piece. In a
byte-pair model it weighs nothing if merging would leave the piece and the one
before it as they are, and infinity otherwise. Exactly one path is then finite,
for every beginning of the input as well, and it is the merged sequence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from wordloom.llm.tokenizers import CACHED, LONGEST_CACHED, SPACE, WorkerModel, read_tokenizer, tokenizer_path
from wordloom.sources.tables import load_table

TOKENIZER = "piece_bpe_32k.model"
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_BPE = 2


class PieceTransducer:
    """The compiled model. Raises ValueError for models with a character map,
    without byte fallback, or with user-defined pieces, which it doesn't cover."""

    def __init__(self, content: bytes):
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(content)
        rules, types = model.normalizer_spec, {p.type for p in model.pieces}
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that keep the text as it is are covered")
        if _BYTE not in types or _USER_DEFINED in types:
            raise ValueError("only models with byte fallback and without user-defined pieces are covered")
        self.merges = model.trainer_spec.model_type == _BPE
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == _NORMAL}
        bytes_ = [i for i, p in enumerate(model.pieces) if p.type == _BYTE]
        self.byte_ids = {int(model.pieces[i].piece[3:-1], 16): i for i in bytes_}
        self.output = [p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else b"" for p in model.pieces]
        for value, i in self.byte_ids.items():
            self.output[i] = bytes([value])
        # Finds, for each place of an input, the pieces that end there.
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.fallback_weight = 10 - min(self.scores.values())
        self.known: dict[str, bytes] = {}
        self.stable: dict[tuple[str, str], float] = {}
        # No path crosses these places: in front of a space after another
        # character, and around a line end, which is in no piece.
        spaces_lead = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        lines_apart = not any("\n" in piece for piece in self.ids)
        self.parts = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+" if spaces_lead and lines_apart else "(?s:.+)")

    def _merged(self, text: str) -> list[str]:
        """The characters of a short text after all merges, best score first."""
        symbols, score = list(text), self.scores.get
        pairs = [score(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])]
        while pairs and (best := max(pairs)) > -math.inf:
            i = pairs.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = score(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(pairs):
                pairs[i] = score(symbols[i] + symbols[i + 1], -math.inf)
        return symbols

    def _weight(self, before: str, piece: str) -> float:
        """The weight of a piece's arc after another piece ('' at the start)."""
        if not self.merges:
            return -self.scores[piece] if piece in self.scores else self.fallback_weight
        if len(self.stable) >= CACHED:
            self.stable.clear()
        unchanged = self._merged(before + piece) == [part for part in (before, piece) if part]
        self.stable[before, piece] = weight = 0.0 if unchanged else math.inf
        return weight

    def shortest_path(self, text: str) -> list[str]:
        """The pieces, or single characters to be written as bytes, on the
        shortest path through the lattice of a normalised text."""
        arcs: list[list[str]] = [[] for _ in text]
        for last, piece in self.pieces.iter(text):
            arcs[last].append(piece)
        best: list[tuple[float, str]] = [(0.0, "")]
        ids, stable, merges = self.ids, self.stable, self.merges
        for end, (char, found_arcs) in enumerate(zip(text, arcs), 1):
            if char not in ids:
                found_arcs.append(char)
            found = (math.inf, "")
            for piece in found_arcs:
                total, before = best[end - len(piece)]
                if merges and (before, piece) in stable:
                    total += stable[before, piece]
                elif total < found[0]:
                    total += self._weight(before, piece)
                if total < found[0]:
                    found = (total, piece)
                    if merges:  # no other path to this place is finite
                        break
            best.append(found)
        path, end = [], len(text)
        while end:
            path.append(best[end][1])
            end -= len(path[-1])
        return path[::-1]

    def _part_ids(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in self.shortest_path(part):
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        known, found = self.known, []
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            ids = known.get(part)
            if ids is None:
                ids = self._part_ids(part)
                if len(known) >= CACHED:
                    known.clear()
                if len(part) <= LONGEST_CACHED:
                    known[part] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that are not UTF-8 become
        replacement characters."""
        return b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text of ``docs`` (``doc_id``, ``text``; other columns are
    ignored) and decode it again. ``tokenizer`` is the path of the model.

    Returns per row ``doc_id``, ``n_tokens``, ``ids``, and ``decoded``, which
    equals the text unless that holds the character ``▁``, a space to the
    model. A null text counts as empty, which has no ids. An empty table gives
    an empty result.
    """
    _, content = read_tokenizer(tokenizer)
    PieceTransducer(content)  # a model that isn't covered fails here
    shared = docs.sparkSession.sparkContext.broadcast(WorkerModel(PieceTransducer, content))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value.model
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [model.encode(text.as_py() or "") for text in part.column("text")]
                arrays = [
                    part.column("doc_id"),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(map(model.decode, ids), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and its text decoded from them."""
    return encode_documents(load_table(spark, tables_dir, "documents"), tokenizer_path(TOKENIZER))

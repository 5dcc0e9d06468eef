"""Loading public tokenizer files in tasks, and encoding through a cache.

A tokenizer's file is read once on the driver and broadcast. Tasks cut texts
into pre-tokens, which the tokenizer treats independently of each other, and
encode each distinct pre-token once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import islice
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

SPACE = "▁"
# Pre-tokens a worker remembers, in about 200 MB.
CACHED = 1_000_000
# Pre-tokens of any length are encoded, but only those up to this many characters are remembered.
LONGEST_CACHED = 200
# Bytes of text that are cut and looked up together.
TOGETHER = 4_000_000

# Between spaces; further spaces belong to the word after them, or to the last word.
_SPACED = re.compile(r"(?:^| )( *[^ ]+(?: +\Z)?)")


def tokenizer_path(name: str) -> str:
    """A file in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> tuple[str, bytes]:
    """The kind of a tokenizer file ('json' or 'model') and its content."""
    with open(path, "rb") as file:
        return path.rpartition(".")[2], file.read()


_CAPITALS = bytes(range(65, 91))
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Capitals become small letters, and line ends spaces.
_LOWER = bytes.maketrans(_CAPITALS + b"\n", _CAPITALS.lower() + b" ")
# What a byte is: 1 for a small letter, 2 for a mark, 0 for anything else.
_KINDS = bytes(1 if 97 <= byte <= 122 else 2 * (byte in _MARKS) for byte in range(256))


class PieceEncoder:
    """A SentencePiece model. None of its pieces has a space after another
    character, so a text can be cut in front of its spaces; the model itself
    puts a space in front of every text it encodes."""

    def __init__(self, content: bytes):
        self.model = SentencePieceProcessor(model_proto=content)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        plain = self.model.encode("a b") == self.model.encode("a") + self.model.encode("b")
        self.cuts = plain and not any(SPACE in piece.lstrip(SPACE) for piece in pieces)

    def split(self, text: str) -> list[str]:
        if not self.cuts:
            return [text]
        text = text.replace(SPACE, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return _SPACED.findall(text) or [text]
        return text.split(" ")

    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        return self.model.encode(texts, num_threads=1)


class WordEncoder:
    """A model of the tokenizers library. Where white space only separates words and
    letters never share a token with marks after them, a text can be cut at its
    spaces and line ends, and between a letter and a mark."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(content.decode())
        self.model.no_truncation()
        self.model.no_padding()
        ids = lambda text: self.model.encode(text, add_special_tokens=False).ids
        marked = [f"s{mark}{after}" for mark in _MARKS.decode() for after in ("", "s", "##", "'s")]
        apart = all(ids(text) == ids("s") + ids(text[1:]) for text in marked)
        caseless = ids(_CAPITALS.decode()) == ids(_CAPITALS.lower().decode())
        self.cuts = apart and caseless and ids(" a b.\n\nc, ") == [i for part in "ab.c," for i in ids(part)]
        # Special strings are found as they are written, so texts with one are cut at spaces only.
        self.special = [token.content.lower().encode() for token in self.model.get_added_tokens_decoder().values()]
        mark = ids(" ~ ")
        self.separator = mark[0] if self.cuts and len(mark) == 1 else None
        # Words of small letters may need the model alone, without normaliser and pre-tokeniser.
        self.bare = Tokenizer(self.model.model)
        self.bare.pre_tokenizer = WhitespaceSplit()
        pairs = [a + b for a in ascii_lowercase for b in ascii_lowercase]
        sample = " ".join([*pairs, "".join(pairs), "~"])
        same = self.bare.encode(sample, add_special_tokens=False).ids == ids(sample)
        if not same or any(special.isalpha() for special in self.special):
            self.bare = self.model

    def split(self, text: str) -> list[str]:
        if not self.cuts:
            return [text]
        plain = text.encode().translate(_LOWER)
        if any(map(plain.__contains__, self.special)):
            return text.split(" ")
        kinds = np.frombuffer(plain.translate(_KINDS), np.uint8)
        ends = np.flatnonzero(kinds[:-1] & (kinds[1:] >> 1)) + 1
        if len(ends):
            plain = np.insert(np.frombuffer(plain, np.uint8), ends, 32).tobytes()
        return plain.decode().split(" ")

    def split_all(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray] | None:
        """The parts of several texts, each with the space in front of it, and how many
        there are before each text and after the last. None if one has a special string."""
        plain = b"".join(texts).translate(_LOWER)
        if not self.cuts or any(map(plain.__contains__, self.special)):
            return None
        kinds = np.frombuffer(plain.translate(_KINDS), np.uint8)
        begins = np.frombuffer(plain, np.uint8) == 32
        begins[1:] |= (kinds[:-1] & (kinds[1:] >> 1)).view(bool)
        bounds = np.cumsum([0, *map(len, texts)])
        begins[bounds[bounds < len(plain)]] = True
        places = np.append(np.flatnonzero(begins), len(plain)).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(plain))
        return parts, np.searchsorted(places, bounds)

    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        """The ids of each text."""
        words = [text for text in texts if text.isascii() and (word := text.strip(" ")).isalpha() and word.islower()]
        found = dict(zip(words, self._each(self.bare, words)))
        others = [text for text in texts if text not in found]
        found.update(zip(others, self._each(self.model, others)))
        return [found[text] for text in texts]

    def _each(self, model: Tokenizer, texts: list[str]) -> Iterable[np.ndarray | list[int]]:
        """Encodes texts as one, with a mark between them: a call costs far more than a word."""
        if self.separator is not None and len(texts) > 1:
            ids = np.array(model.encode_batch_fast([" ~ ".join(texts)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(ids == self.separator).tolist()
            if len(ends) == len(texts) - 1:  # else a text has the mark itself
                return [ids[a:b] for a, b in zip([0, *(end + 1 for end in ends)], [*ends, len(ids)])]
        return [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]


def load_encoder(kind: str, content: bytes) -> PieceEncoder | WordEncoder:
    return PieceEncoder(content) if kind == "model" else WordEncoder(content)


class CachedEncoder:
    """Token ids of whole texts, with every frequent pre-token encoded once. When
    the memory is full, the half that came first is forgotten."""

    def __init__(self, encoder: PieceEncoder | WordEncoder):
        self.encoder = encoder
        self.known: dict[str, bytes] = {}

    def _look_up(self, parts: list[str]) -> list[bytes]:
        found = list(map(self.known.get, parts))
        unknown = [i for i, ids in enumerate(found) if ids is None] if None in found else []
        if unknown:
            missing = list({parts[i] for i in unknown})
            encoded = dict(zip(missing, (np.asarray(ids, np.uint32).tobytes() for ids in self.encoder.encode(missing))))
            for i in unknown:
                found[i] = encoded[parts[i]]
            if len(self.known) + len(encoded) > CACHED:
                self.known = dict(islice(self.known.items(), CACHED // 2, None))
            self.known.update((part, ids) for part, ids in encoded.items() if len(part) <= LONGEST_CACHED)
        return found

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(self._look_up(self.encoder.split(text))), np.uint32)

    def ids_of_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of a column; a null text has none. Texts are taken
        together, so that a part they share is looked up once."""
        held, size = [], 0
        for text in texts.cast(pa.binary()):
            held.append(text.as_py() or b"")
            size += len(held[-1])
            if size >= TOGETHER:
                yield from self._together(held)
                held, size = [], 0
        yield from self._together(held)

    def _together(self, texts: list[bytes]) -> Iterable[np.ndarray]:
        split = self.encoder.split_all(texts) if isinstance(self.encoder, WordEncoder) else None
        if split is None:
            return (self.ids(text.decode()) for text in texts)
        parts, bounds = split
        parts = parts.dictionary_encode()
        found, which = self._look_up(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), parts.indices.to_numpy()
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        n = lengths[which]
        ends = np.append(0, np.cumsum(n))
        # Where each part's ids lie among those of the distinct parts, less where they go.
        shift = (np.cumsum(lengths) - lengths)[which] - ends[:-1]
        ids = np.frombuffer(b"".join(found), np.uint32)[np.arange(ends[-1]) + np.repeat(shift, n)]
        return (ids[a:b] for a, b in zip(ends[bounds[:-1]], ends[bounds[1:]]))


class WorkerModel:
    """A model that each Python worker loads for itself, as the value of a broadcast.
    A worker keeps it, with all that it remembers, from one task of a job to the next.
    Spark removes it, and so frees its memory, when the worker turns to other work."""

    def __init__(self, load: Callable, content: bytes):
        self.load, self.content = load, content

    @cached_property
    def model(self):
        return self.load(self.content)


def worker_encoder(tokenizer: str) -> WorkerModel:
    """The encoder of a tokenizer file, to be broadcast."""
    kind, content = read_tokenizer(tokenizer)
    return WorkerModel(partial(_cached_encoder, kind), content)


def _cached_encoder(kind: str, content: bytes) -> CachedEncoder:
    return CachedEncoder(load_encoder(kind, content))

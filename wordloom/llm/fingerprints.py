"""Document fingerprints: one-permutation MinHash with b-bit packing.

Every word shingle of a text is hashed once. The top bits of a hash choose
one of 256 bins, and each bin keeps its smallest hash. An empty bin borrows
the value of a bin chosen by hashing its own number again and again until a
filled one comes up (optimal densification), so that the borrowed values
agree between two texts as often as their shingles do. Of each bin's value
the lowest four bits are stored, sixteen bins to a 64-bit word.

Two fingerprints agree in a bin when the minima are equal or, once in sixteen
times, by chance; ``likeness`` takes that chance out again. Its standard
error is at most 0.034.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.columns import let, window_hashes, words

BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 4
PER_WORD = 64 // KEPT_BITS
SHINGLE_WORDS = 5
# Borrowing tries before all filled bins are ranked at once.
TRIES = 6

_SHIFT = 64 - BIN_BITS
# The largest value of each bin, in ascending order of the bins: it stands for
# an empty bin, since every real hash of the bin sorts before it.
_EMPTY = [(b << _SHIFT) | ((1 << _SHIFT) - 1) for b in range(-BINS // 2, BINS // 2)]


def _bin(hash_: Column) -> Column:
    return F.shiftright(hash_, _SHIFT)


def _densify(minima: Column) -> Column:
    """Fill empty bins, which are null, from filled ones."""

    def fill(filled: Column) -> Column:
        def borrowed(i: Column) -> Column:
            tries = [F.get(minima, F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(TRIES)]
            # After several misses few bins are filled: take the one whose
            # number hashes lowest together with this bin's.
            ranked = F.transform(filled, lambda value: F.struct(F.xxhash64(i, _bin(value)), value.alias("value")))
            return F.coalesce(*tries, F.array_min(ranked)["value"])

        return F.transform(minima, lambda value, i: F.coalesce(value, borrowed(i)))

    return let(F.array_compact(minima), fill)


def _pack(column: str) -> Column:
    """The low bits of the 256 values in an array column, as 16 bigints."""
    low = (1 << KEPT_BITS) - 1
    part = lambda i: f"shiftleft(`{column}`[{i}] & {low}L, {64 - KEPT_BITS * (i % PER_WORD + 1)})"
    word = lambda w: " | ".join(part(i) for i in range(w * PER_WORD, (w + 1) * PER_WORD))
    return F.expr(f"array({', '.join(word(w) for w in range(BINS // PER_WORD))})")


def fingerprint_texts(rows: DataFrame, text: str, into: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``into``, an array of
    16 bigints, in one pass without a shuffle.

    A text of fewer than five words has its whole word sequence as its only
    shingle. A text without words, or a null text, has the fingerprint of
    zeros and is like other such texts only. The other columns stay.
    """
    kept = [c for c in rows.columns if c != into]
    work = f"__{into}"
    split = rows.select(*kept, words(F.col(text)).alias(work))
    hashed = split.select(*kept, window_hashes(F.col(work), SHINGLE_WORDS).alias(work))
    empty = F.array(*[F.lit(v).cast("bigint") for v in _EMPTY])
    ordered = hashed.select(
        *kept, F.when(F.size(work) > 0, F.sort_array(F.concat(F.col(work), empty))).alias(work)
    )
    first = lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(F.col(work), i - 1)))
    minima = ordered.select(*kept, F.filter(F.col(work), first).alias(work))
    filled = lambda value: F.when(F.shiftleft(value, BIN_BITS) != F.lit(-1 << BIN_BITS), value)
    dense = minima.select(*kept, let(F.transform(F.col(work), filled), _densify).alias(work))
    zeros = F.array_repeat(F.lit(0).cast("bigint"), BINS // PER_WORD)
    return dense.select(*kept, F.when(F.col(work).isNull(), zeros).otherwise(_pack(work)).alias(into))


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard likeness (0 to 1) of the shingle sets behind two
    fingerprints: the share of equal bins, without chance agreement."""
    lowest = int("1" * PER_WORD, 16)

    def differing(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        for shift in (1, 2):
            d = d.bitwiseOR(F.shiftrightunsigned(d, shift))
        return F.bit_count(d.bitwiseAND(F.lit(lowest).cast("bigint")))

    apart = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 1 / (1 << KEPT_BITS)
    empty = lambda f: F.forall(f, lambda word: word == 0)
    estimate = F.greatest(F.lit(0.0), (1 - apart / BINS - chance) / (1 - chance))
    return F.when(empty(a) != empty(b), F.lit(0.0)).otherwise(estimate)


def as_hex(fingerprint: Column) -> Column:
    """A fingerprint as text: 256 hexadecimal digits, one per bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""))

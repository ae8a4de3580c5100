"""Document fingerprints by consistent weighted sampling.

A text is a bag of word shingles, each weighted by how often it occurs.  For
every sample k and term, a hash gives r and c from Gamma(2, 1) and b from the
unit interval, the same in every text.  With weight w the term is active at

    t = floor(ln(w) / r + b),   a = c / exp(r * (t - b + 1))

and the sample keeps the term with the smallest a, together with t.  Two texts
keep the same pair with a probability equal to their generalised Jaccard
similarity (sum of the smaller over sum of the larger weights), so the share of
equal samples estimates it.

Defined results: texts shorter than a shingle are one shingle; NULL, empty and
blank texts have no terms and share one fingerprint of zeros; equal texts
have equal fingerprints; repeated rows are all kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SAMPLES = 48
# A sample is written as four hex digits; different ones agree once in 65,536 times.
DIGITS = 4
_TERMS_AT_ONCE = 1024
_ODD = 0x9E3779B97F4A7C15


@cache
def gamma_quantiles(bits: int = 16) -> np.ndarray:
    """Values of Gamma(2, 1) at evenly spaced probabilities, by inverting its distribution."""
    grid = np.concatenate([np.geomspace(1e-6, 1e-2, 4000), np.linspace(1e-2, 30, 400_000)])
    wanted = (np.arange(1 << bits) + 0.5) / (1 << bits)
    return np.interp(wanted, 1 - np.exp(-grid) * (1 + grid), grid).astype(np.float32)


def shingle_weights(text: bytes, words_per_shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word shingles of a text, and how often each occurs."""
    from xxhash import xxh3_64_intdigest

    words = text.split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    size = min(words_per_shingle, len(words))
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    total = len(words) - size + 1
    shingles = np.full(total, size, np.uint64)
    for i in range(size):
        shingles = (shingles ^ hashes[i : i + total]) * np.uint64(_ODD)
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles, return_counts=True)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Sampler:
    """Draws consistent samples; its work space is allocated once, as that takes longer than the sums."""

    def __init__(self, samples: int = SAMPLES):
        rng = np.random.default_rng(2010)
        # Random odd factors and summands: three hashes of a term for each sample.
        factors, self.summands = rng.integers(0, 1 << 32, (2, 3, samples, 1), dtype=np.uint32)
        self.factors = factors | np.uint32(1)
        self.gammas = gamma_quantiles()
        self.logs = np.log(self.gammas)
        self.every = np.arange(samples)
        space = samples * _TERMS_AT_ONCE
        self.hashes, self.places = np.empty(space, np.uint32), np.empty(space, np.intp)
        self.floats = np.empty(4 * space, np.float32)

    def sample(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The kept (term, t) pair of each sample, as 16-bit hashes."""
        samples = len(self.every)
        least, kept = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64)
        seeds = np.stack([terms, terms >> np.uint64(32), mixed(terms)]).astype(np.uint32)
        log_weights = np.log(weights).astype(np.float32)
        for first in range(0, len(terms), _TERMS_AT_ONCE):
            part = slice(first, first + _TERMS_AT_ONCE)
            n = len(terms[part])
            hashes, places = (space[: samples * n].reshape(samples, n) for space in (self.hashes, self.places))
            r, log_c, t, rest = self.floats[: 4 * samples * n].reshape(4, samples, n)
            for draw, (table, out) in enumerate(((self.gammas, r), (self.logs, log_c), (None, rest))):
                np.multiply(self.factors[draw], seeds[draw, part], out=hashes)
                np.add(hashes, self.summands[draw], out=hashes)
                np.right_shift(hashes, np.uint32(16), out=hashes)
                if table is None:
                    np.multiply(hashes, np.float32(2.0**-16), out=out, casting="unsafe", dtype=np.float32)
                else:
                    places[...] = hashes
                    table.take(places, out=out, mode="clip")
            # rest holds b: t = floor(ln(w) / r + b), then ln(a) = ln(c) - r * (t - b + 1)
            np.divide(log_weights[part], r, out=t)
            np.floor(np.add(t, rest, out=t), out=t)
            np.subtract(t, rest, out=rest)
            np.multiply(np.add(rest, np.float32(1), out=rest), r, out=rest)
            best = np.subtract(log_c, rest, out=rest).argmin(axis=1)
            value = rest[self.every, best]
            better = value < least
            least[better] = value[better]
            steps = t[self.every, best].astype(np.int64).view(np.uint64)
            kept[better] = mixed(terms[part][best] + steps * np.uint64(_ODD))[better]
        return (kept & np.uint64(0xFFFF)).astype(">u2")

    def fingerprint(self, text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> str:
        return self.sample(*shingle_weights(text or b"", words_per_shingle)).tobytes().hex()


def with_fingerprints(
    docs: DataFrame, texts: dict[str, str], keep: Sequence[str], samples: int = SAMPLES, words_per_shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """The columns ``keep`` and a fingerprint of each text column.

    ``texts`` maps text columns to the names of their fingerprints.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), *[F.col(c).cast("binary").alias(f"text{i}") for i, c in enumerate(texts)]
    )

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(samples)
        for batch in batches:
            marks = [
                pa.array([sampler.fingerprint(t.as_py(), words_per_shingle) for t in column], pa.string())
                for column in batch.columns[1:]
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *marks], ["row", *[f"mark{i}" for i in range(len(marks))]])

    schema = rows.select("row").schema
    for i in range(len(texts)):
        schema = schema.add(f"mark{i}", "string")
    return rows.mapInArrow(mark, schema).select(
        *[F.col(f"row.`{c}`") for c in keep], *[F.col(f"mark{i}").alias(name) for i, name in enumerate(texts.values())]
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints: their estimated similarity."""
    samples = (F.length(a) / DIGITS).cast("int")
    part = lambda mark, i: F.substring(mark, i * DIGITS + 1, F.lit(DIGITS))
    equal = F.filter(F.sequence(F.lit(0), samples - 1), lambda i: part(a, i) == part(b, i))
    return F.size(equal) / samples

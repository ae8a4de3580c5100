"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into three segments.  If two fingerprints differ
in at most three bits, then in some pair of segments each differs in at most
one bit.  Segments are decoded with the perfect binary Golay code of length
23: every word lies within three bits of exactly one codeword.  A fingerprint
is filed under that codeword and looks under all codewords within four bits of
its segment (one or six of them), so segments one bit apart always meet.

The bits that a pair leaves over go to the third segment.  Cut into one part
more than it can have errors, it has a part without any, which joins the key:
a quarter, third or half of the segment if the pair differs in no, one or two
bits.  Candidates share such a key of 29 to 34 bits and are then verified exactly.

Copies have one fingerprint, which is filed once however many there are.

Defined results: texts shorter than a shingle are one shingle; NULL, empty and
blank texts have fingerprint 0, which links like any other; rows that repeat a
key are all kept, in one group if their texts agree; other columns are not
read; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.sources.runs import scratch_root

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# First bit and length of each segment; shorter ones are filled up to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011
_SHINGLES_AT_ONCE = 100_000


def simhash(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Bitwise majority over the hashes of all word shingles of a text."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for first in range(0, total, _SHINGLES_AT_ONCE):
        part = words[first : first + _SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(size)]))
        hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py() or b"", words_per_shingle) for t in batch.column(1)]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "bits"])

    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(score, "doc_id bigint, bits bigint")


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words on division by the generator (0 for codewords)."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@cache
def nearby_errors() -> np.ndarray:
    """For each syndrome the bit patterns of up to four errors that cause it.

    The first has at most three bits and leads to the nearest codeword; the
    others have four.  Missing ones repeat the first.
    """
    patterns = np.array([sum(1 << b for b in c) for n in range(5) for c in combinations(range(23), n)])
    causes = syndrome(patterns)
    order = np.argsort(causes, kind="stable")  # keeps patterns with fewer bits first
    starts = np.searchsorted(causes[order], np.arange(1 << 11))
    ends = np.append(starts[1:], len(patterns))
    place = starts[:, None] + np.arange((ends - starts).max())
    return patterns[order][np.where(place < ends[:, None], place, starts[:, None])]


def codewords(segments: np.ndarray) -> np.ndarray:
    """Indices of the codewords near each 23-bit word, the nearest first."""
    return (segments[:, None] ^ nearby_errors()[syndrome(segments)]) >> 11


def golay_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints are filed and looked up, a row for each.

    A key names a pair of segments, the codeword index of each, and an equal
    part of the third segment.
    """
    words = bits.view(np.uint64)
    segments = [(words >> np.uint64(first) & np.uint64((1 << length) - 1)).astype(np.int64) for first, length in SEGMENTS]
    near = [codewords(s) for s in segments]
    filed, looked_up = [], []

    def add(pair: int, parts: int, *nearby: np.ndarray) -> None:
        """Keys of a pair whose third segment has fewer errors than parts."""
        a, b = (i for i in range(3) if i != pair)
        cuts = np.linspace(0, SEGMENTS[pair][1], parts + 1).astype(int)
        for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
            equal = segments[pair] >> low & (1 << (high - low)) - 1
            kind = (((pair * 5 + parts) * 4 + part) << 11 | equal) << 24
            filed.append(kind | near[a][:, 0] << 12 | near[b][:, 0])
            looked_up.extend(kind[:, None] | n for n in nearby)

    for pair in range(3):
        a, b = (near[i] for i in range(3) if i != pair)
        add(pair, 4, a[:, :1] << 12 | b[:, :1])
        add(pair, 3, a << 12 | b[:, :1], a[:, :1] << 12 | b)
    # One differing bit in each segment: any one pair finds it.
    add(2, 2, (near[0][:, :, None] << 12 | near[1][:, None, :]).reshape(len(bits), -1))
    return np.stack(filed, axis=1), np.concatenate(looked_up, axis=1)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (low, high) of different fingerprints at most ``max_bits`` apart."""
    if max_bits > 3:
        raise ValueError("the keys find fingerprints at most 3 bits apart")

    def keys(look_up: bool):
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for first in range(0, whole.num_rows, 2000):
                    bits = whole.column(0).slice(first, 2000).to_numpy()
                    found = np.sort(golay_keys(bits)[look_up], axis=1)
                    new = np.diff(found, axis=1, prepend=-1) != 0
                    yield pa.RecordBatch.from_pydict(
                        {"key": found[new], "bits": np.repeat(bits, new.sum(axis=1))}
                    )

        return distinct.select("bits").mapInArrow(emit, "key bigint, bits bigint")

    filed = keys(False).withColumnRenamed("bits", "low")
    looked_up = keys(True).withColumnRenamed("bits", "high")
    near = (F.col("low") < F.col("high")) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits)
    return filed.join(looked_up, "key").where(near).select("low", "high").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to.

    Each round takes the smallest root among the neighbours, then the root of
    that root, so distances halve; rounds go on until nothing changes.
    """
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    both = both.unionAll(links.select(F.col("high").alias("node"), F.col("low").alias("other"))).checkpoint()
    roots = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")).checkpoint()
    while True:
        of_other = roots.select(F.col("node").alias("other"), F.col("root").alias("other_root"))
        least = both.join(of_other, "other").groupBy("node").agg(F.min("other_root").alias("near_root"))
        hooked = roots.join(least, "node").select("node", "root", F.least("root", "near_root").alias("next"))
        of_next = roots.select(F.col("node").alias("next"), F.col("root").alias("next_root"))
        moved = hooked.join(of_next, "next").select(
            "node", F.least("next", "next_root").alias("root"), (F.least("next", "next_root") < F.col("root")).alias("moved")
        ).checkpoint()
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    The component is the smallest key that can be reached over links between
    fingerprints at most ``max_bits`` apart.
    """
    marked = fingerprints(docs, key, text, words_per_shingle).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = components(near_links(distinct, max_bits)).withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(smallest, "root").select("bits", "component_id").checkpoint()
    return marked.join(classes, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row of each component: that with the smallest key, or any if several have it.

    Rows are told apart by a stored number, so keys may repeat or be NULL; a
    row without a key is kept only if no other of its component has one.
    """
    spark, path = docs.sparkSession, scratch_root(docs.sparkSession, "numbered")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), row)
    numbered.write.option("compression", "zstd").parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    found = near_duplicates(numbered, "number", f"row.`{text}`", **options).withColumnRenamed("doc_id", "number")
    keys = numbered.select("number", F.col(f"row.`{key}`").alias("key"))
    order = F.struct(F.col("key").isNull(), "key", "number")
    first = found.join(keys, "number").groupBy("component_id").agg(F.min_by("number", order).alias("number"))
    return numbered.join(first, "number", "left_semi").select("row.*")

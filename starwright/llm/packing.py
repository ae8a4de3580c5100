"""Packing documents into training sequences without mixing documents.

Each document is tokenized, closed with an end id, and cut into pieces whose
lengths are powers of two: as many pieces of the longest length as fit, then
the binary digits of what is left.  A piece is a sequence of its own, so no
sequence crosses documents and none needs padding; sequences of equal length
form a bucket and can be batched together.

Texts are tokenized word by word.  Tokenizers that drop white space give each
blank-separated word the same ids wherever it stands, so the ids of a word are
worked out once by each worker and looked up afterwards.  The ids are the
tokenizer's own, also those of control marks that a text quotes, such as
``<|endoftext|>``.  With ``marks_as_text`` these are read as ordinary text instead,
so that no document can forge the end of another.

Defined results: a NULL or empty text is one piece holding the end id; copies
of a row are separate documents; other columns of the input are not read.  An
empty table gives no pieces.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.worker_memory import kept

MAX_LENGTH = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
# Words whose ids a worker remembers, at most twice over, to bound its memory.
REMEMBERED = 700_000
# Bytes of ids that a worker gathers before it hands them on.
_BATCH_BYTES = 8_000_000
# Sequences are numbered below 2 ** 58 in their bucket, which leaves room for 2 ** 25 partitions.
_BUCKET_BITS = 58

_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"


class Remembered(dict):
    """A dictionary that works out missing values and forgets what is long unused.

    When it is full it becomes the old generation; entries that are asked for
    again move back, the rest go when the next generation is full.
    """

    def __init__(self, work_out, limit: int = REMEMBERED):
        super().__init__()
        self.work_out, self.limit, self.old = work_out, limit, {}

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        value = self.old.get(key)
        if value is None:
            value = self.work_out(key)
        self[key] = value
        return value


def word_encoder(options: tuple[str, bool]):
    """Function from a text to its ids as little-endian unsigned 32-bit bytes.

    ``options`` are the tokenizer's JSON and whether control marks are read as
    text.  The tokenizer must treat white space as a boundary and drop it.
    """
    from tokenizers import Tokenizer

    tokenizer, marks_as_text = Tokenizer.from_str(options[0]), options[1]
    tokenizer.encode_special_tokens = marks_as_text
    added = [a for a in tokenizer.get_added_tokens_decoder().values() if not (a.special and marks_as_text)]
    marks = [a.content for a in added]

    def whole(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    if any(a.normalized for a in added):
        # These are found in normalized text only, so every text is matched as a whole.
        return whole
    normalize = tokenizer.normalizer.normalize_str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    pieces = Remembered(lambda piece: array("I", [t.id for t in tokenize(piece)]).tobytes())
    spelling = Remembered(lambda letter: split(letter)[0][0])
    # Most words are letters and closing marks.  Tokenizers that lower-case them
    # and part them there, as this one is asked to show, need not be called for it.
    parts_marks = [piece for piece, _ in split(normalize("Ab,."))] == ["ab", ",."]

    def word_ids(word: str) -> bytes:
        core = word.rstrip(string.punctuation)
        lower = core if core.islower() else core.lower()
        if parts_marks and lower.isalpha() and "\u03a3" not in core and is_normalized("NFC", core):
            first = lower if lower.isascii() else "".join(map(spelling.__getitem__, lower))
            return pieces[first] + (pieces[word[len(core) :]] if len(core) < len(word) else b"")
        return b"".join([pieces[piece] for piece, _ in split(normalize(word))])

    words = Remembered(word_ids)

    def ids(text: str) -> bytes:
        if any(mark in text for mark in marks):
            return whole(text)
        return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))

    return ids


def piece_lengths(tokens: int, longest: int = MAX_LENGTH) -> list[int]:
    """``tokens`` as a sum of powers of two up to ``longest``, longest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1
    ]


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = MAX_LENGTH,
    end_id: int = END_ID,
    key: str = "doc_id",
    text: str = "text",
    marks_as_text: bool = False,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are unsigned 32-bit little-endian, ``start`` counts the ids of the
    document before the piece, ``doc_tokens`` includes the end id.  The ids of
    sequences of one length form a bucket: ``bucket_of(sequence_id)`` is the power
    of two.  ``max_length`` must be a power of two.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    with open(path, encoding="utf-8") as file:
        # The vocabulary is a fixed file of a few megabytes.
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), marks_as_text))
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept(word_encoder, shared.value)
        for batch in batches:
            out: list[tuple] = []
            held = 0
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = (encode(value.as_py()) if value.is_valid else b"") + end
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, max_length):
                    out.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], total))
                    start += length
                held += len(ids)
                if held > _BATCH_BYTES or len(out) > 20_000:
                    yield _pieces(out)
                    out, held = [], 0
            if out:
                yield _pieces(out)

    pieces = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, _SCHEMA
    )
    number = F.monotonically_increasing_id() + F.shiftleft(F.log2("length").cast("bigint"), _BUCKET_BITS)
    return pieces.withColumn("sequence_id", number).withColumn("offset", F.lit(0).cast("bigint"))


def bucket_of(sequence_id: Column) -> Column:
    """The power of two that is the length of a sequence."""
    return F.shiftright(sequence_id, _BUCKET_BITS).cast("int")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
    names = ("doc_id", "start", "length", "ids", "doc_tokens")
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)], names
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, one folder per sequence length."""
    pieces.write.partitionBy("length").parquet(path)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The layout of the sequences with a checksum in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

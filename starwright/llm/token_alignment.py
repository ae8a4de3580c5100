"""Links between the tokens that two tokenizers cut the same texts into.

Both tokenizers keep every byte of a text, so their tokens can be compared by
the bytes they cover.  Four sparse matrices in CSR form hold that: tokens by
bytes and tokens by groups, for either tokenizer.  Their products, made row by
row as Gustavson's method does, are the links:

* overlap: two tokens share bytes; the product's values say how many;
* shared group: no boundary that both tokenizers have lies between them.

Neither tokenizer joins a word to the blank after it, so a word with the blanks
before it is cut alike wherever it stands.  Texts are read into chunks of about
a quarter of a million words; only the distinct words of a chunk are tokenized and aligned.
How many documents hold a pair of linked ids is summed over the distinct pairs
of all chunks, and each chunk asks for the sums of its own pairs alone.  No
step holds more than one chunk, or one text if that is longer.

Defined results: NULL and empty texts, and texts that a tokenizer doesn't keep
byte by byte (for example with a U+2581, which stands for a blank), have no
tokens; repeated rows and rows without a key are documents of their own; other
columns are not read; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.ngram_trie import distinct
from starwright.llm.worker_memory import kept, release
from starwright.sources.runs import scratch_root

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CHUNK_WORDS = 1 << 18
# Words that are tokenized in one call, and words whose pairs are counted at once.
_CALL_WORDS, _COUNT_WORDS = 512, 1 << 15
# New words that are aligned at once, and words that a worker remembers, besides those of one chunk.
_NEW_WORDS, REMEMBERED = 1 << 13, 150_000
# Until a Parquet file is complete, its writer holds the extreme values of every column and row group: here whole chunks.
_CHUNKS_IN_FILE = 8
# Bytes of groups in one batch; a column of texts in Arrow holds two gigabytes at most.
_BATCH_BYTES = 16_000_000
# A word begins with the blanks before it; a single blank that ends the text is no word.
_WORD_START = re.compile(r"(?<=\S)(?= .)", re.DOTALL)


@dataclass
class Csr:
    """A sparse matrix: row i has ``values`` in ``columns``, both from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def ones(cls, row_sizes: np.ndarray, columns: np.ndarray, width: int) -> Csr:
        return cls(_edges(row_sizes), columns, np.ones(len(columns), np.int64), width)

    def rows(self) -> np.ndarray:
        """Row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        sizes = np.bincount(self.columns, minlength=self.width)
        return Csr(_edges(sizes), self.rows()[order], self.values[order], len(self.starts) - 1)

    def times(self, other: Csr) -> Csr:
        """Row i of the product adds up the rows of ``other`` that row i names, weighted by its values."""
        sizes = np.diff(other.starts)[self.columns]
        entry = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(entry)) - (np.cumsum(sizes) - sizes)[entry] + other.starts[self.columns][entry]
        cells = self.rows()[entry] * other.width + other.columns[at]
        order = np.argsort(cells, kind="stable")
        cells, terms = cells[order], (self.values[entry] * other.values[at])[order]
        firsts = np.flatnonzero(np.diff(cells, prepend=-1))
        values = np.add.reduceat(terms, firsts) if len(firsts) else terms
        row, column = np.divmod(cells[firsts], max(other.width, 1))
        return Csr(_edges(np.bincount(row, minlength=len(self.starts) - 1)), column, values, other.width)


def _edges(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


@dataclass
class Aligned:
    """Tokens of both tokenizers over the same bytes, and their links."""

    ids: tuple[np.ndarray, np.ndarray]
    groups: tuple[np.ndarray, np.ndarray]  # of each token
    overlaps: Csr
    shared_groups: Csr


def align_tokens(ids: Sequence[np.ndarray], sizes: Sequence[np.ndarray]) -> Aligned:
    """Link tokens, given their ids and how many bytes each covers; both cover the same bytes."""
    ends = [np.cumsum(s) for s in sizes]
    n_bytes = int(ends[0][-1]) if len(ends[0]) else 0
    every_byte = np.arange(n_bytes)
    by_bytes = [Csr.ones(s, every_byte, n_bytes) for s in sizes]
    cuts = np.intersect1d(*ends, assume_unique=True)
    groups = [np.searchsorted(cuts, e) for e in ends]
    by_groups = [Csr.ones(np.ones(len(g), np.int64), g, len(cuts)) for g in groups]
    return Aligned(
        tuple(ids),
        tuple(groups),
        by_bytes[0].times(by_bytes[1].transposed()),
        by_groups[0].times(by_groups[1].transposed()),
    )


class Tokenizers:
    """Both tokenizers, with the bytes of all their tokens."""

    def __init__(self, files: tuple[str, bytes]):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.whole = Tokenizer.from_str(files[0])
        self.whole.encode_special_tokens = True  # as ordinary text
        self.pieces = SentencePieceProcessor(model_proto=files[1])
        # Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100 on.
        plain = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
        letters = {chr(b): b for b in plain} | {
            chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))
        }
        names = [self.whole.id_to_token(i) or "" for i in range(self.whole.get_vocab_size())]
        first = [bytes(map(letters.__getitem__, n)) if all(c in letters for c in n) else b"" for n in names]
        second = [
            bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.vocab_size())))
        ]
        self.bytes = first, second
        self.sizes = tuple(np.array([len(b) for b in table], np.int64) for table in self.bytes)
        # Every id as it is written in a group, followed by each mark that can come after it.
        self.written = [f"{i}{mark}" for i in range(max(map(len, self.bytes))) for mark in ",|;\n"]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a text that begins with a blank, which the second tokenizer adds by itself; None if bytes are lost."""
        ids = self.whole.encode(text, add_special_tokens=False).ids, self.pieces.encode(text[1:], num_threads=1)
        expected = text.encode()
        if any(b"".join(map(table.__getitem__, i)) != expected for table, i in zip(self.bytes, ids, strict=True)):
            return None
        return tuple(np.array(i, np.int64) for i in ids)

    def encode_words(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both tokenizers, the ids of all words and how many each word has; none for words that lose bytes."""
        found: list[tuple] = []

        def add(some: list[str]) -> None:
            ids = self.encode("".join(some))
            if ids:
                ends = np.cumsum([len(word.encode()) for word in some])
                last = [np.searchsorted(np.cumsum(sizes[i]), ends) + 1 for sizes, i in zip(self.sizes, ids, strict=True)]
                found.append((*ids, *[np.diff(places, prepend=0) for places in last]))
            elif len(some) == 1:
                found.append((np.empty(0, np.int64), np.empty(0, np.int64), [0], [0]))
            else:
                for word in some:
                    add([word])

        together: list[str] = []
        for word in words:
            together.append(word)
            # Blanks at the end of a text would join those of the next word.
            if len(together) == _CALL_WORDS or word[-1].isspace():
                add(together)
                together = []
        if together:
            add(together)
        columns = [np.concatenate([*parts, np.empty(0, np.int64)]).astype(np.int64) for parts in (zip(*found, strict=True) if found else [[]] * 4)]
        return [(columns[0], columns[2]), (columns[1], columns[3])]


@dataclass
class WordLinks:
    """What a chunk needs to know of its distinct words; words that lose bytes have no tokens."""

    sizes: np.ndarray  # tokens of both kinds, groups, overlaps and shared-group links of each word
    pairs: np.ndarray  # linked ids, as first << 32 | second, word by word
    groups: list[str]

    @classmethod
    def of(cls, words: list[str], tokenizers: Tokenizers) -> WordLinks:
        ids, tokens = zip(*tokenizers.encode_words(words), strict=True)
        word = [np.repeat(np.arange(len(words)), n) for n in tokens]
        found = align_tokens(ids, [sizes[i] for sizes, i in zip(tokenizers.sizes, ids, strict=True)])
        left = found.overlaps.rows()
        n = len(words)
        last = np.flatnonzero(np.diff(found.groups[0], append=-1))  # a token for each group
        counts = (
            *tokens,
            np.bincount(word[0][last], minlength=n),
            np.bincount(word[0][left], minlength=n),
            np.bincount(word[0][found.shared_groups.rows()], minlength=n),
        )
        # Groups as text: tokens by group, the first tokenizer's before the second's.
        side = np.repeat([0, 1], [len(i) for i in ids])
        group, of_word, token = (np.concatenate(parts) for parts in (found.groups, word, ids))
        order = np.lexsort((side, group))
        group, side, of_word, token = group[order], side[order], of_word[order], token[order]
        new_group = np.diff(group, append=-1) != 0
        mark = np.where(np.diff(of_word, append=-1) != 0, 3, np.where(new_group, 2, np.diff(side, append=0) != 0))
        text = "".join(map(tokenizers.written.__getitem__, (token * 4 + mark).tolist()))
        lines = iter(text.split("\n"))
        groups = [next(lines) if k else "" for k in tokens[0].tolist()]
        return cls(np.stack(counts), ids[0][left] << 32 | ids[1][found.overlaps.columns], groups)


    def and_also(self, other: WordLinks) -> WordLinks:
        self.groups += other.groups
        return WordLinks(np.hstack([self.sizes, other.sizes]), np.concatenate([self.pairs, other.pairs]), self.groups)

    def of_words(self, places: np.ndarray) -> WordLinks:
        """The links of some words, in the order given."""
        sizes = self.sizes[:, places]
        starts, n = _edges(self.sizes[3])[places], sizes[3]
        at = np.arange(n.sum()) + np.repeat(starts - _edges(n)[:-1], n)
        return WordLinks(sizes, self.pairs[at], list(map(self.groups.__getitem__, places.tolist())))


class KnownWords:
    """The links of words that a worker has met.

    When there are too many, those of the latest chunk stay; they are the more
    frequent ones.
    """

    def __init__(self, files: tuple[str, bytes]):
        self.tokenizers = Tokenizers(files)
        self.latest: tuple[list[str], WordLinks] = [], WordLinks(np.zeros((5, 0), np.int64), np.zeros(0, np.int64), [])
        self.forget()

    def forget(self) -> None:
        words, self.links = self.latest
        self.place = dict(zip(words, range(len(words)), strict=True))

    def links_of(self, words: list[str]) -> WordLinks:
        if len(self.place) > REMEMBERED:
            self.forget()
        new = [word for word in words if word not in self.place]
        for first in range(0, len(new), _NEW_WORDS):
            part = new[first : first + _NEW_WORDS]
            self.links = self.links.and_also(WordLinks.of(part, self.tokenizers))
            self.place.update(zip(part, range(len(self.place), len(self.place) + len(part)), strict=True))
        found = self.links.of_words(np.fromiter(map(self.place.__getitem__, words), np.int64, len(words)))
        self.latest = words, found
        return found


_CHUNKS = (
    "chunk string, doc_ids array<bigint>, doc_words binary, words binary, sizes binary, groups binary,"
    " links binary, pairs array<bigint>, documents array<bigint>"
)
_ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_group_links bigint,"
    " n_best bigint, count_sum bigint, groups string"
)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def documents_with(words: np.ndarray, doc_words: np.ndarray, n_links: np.ndarray, links: np.ndarray) -> np.ndarray:
    """How many documents of a chunk hold each pair; ``links`` are the pairs' numbers, word by word."""
    starts, width = _edges(n_links), int(links.max(initial=0)) + 1
    edges, first, found = _edges(doc_words), 0, np.zeros(width, np.int64)
    while first < len(doc_words):
        end = max(first + 1, int(np.searchsorted(edges, edges[first] + _COUNT_WORDS, "right")) - 1)
        doc = np.repeat(np.arange(end - first), doc_words[first:end])
        doc, word = np.divmod(distinct(doc * len(n_links) + words[edges[first] : edges[end]]), max(len(n_links), 1))
        sizes = n_links[word]
        entry = np.repeat(np.arange(len(word)), sizes)
        at = starts[word][entry] + np.arange(len(entry)) - (np.cumsum(sizes) - sizes)[entry]
        found += np.bincount(distinct(doc[entry] * width + links[at]) % width, minlength=width)
        first = end
    return found


def align_chunks(files):
    """Texts as word numbers, with the alignment of the distinct words of each chunk."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept(KnownWords, files.value)
        numbers: dict[str, int] = defaultdict(count().__next__)
        doc_ids: list[int | None] = []
        texts: list[np.ndarray] = []
        n_words = 0

        def chunk() -> pa.RecordBatch:
            found = known.links_of(list(numbers))
            empty = found.sizes[0] == 0
            kept_texts = [t if not empty[t].any() else t[:0] for t in texts]
            doc_words, words = np.array([len(t) for t in kept_texts], np.int64), np.concatenate(kept_texts)
            pairs, links = np.unique(found.pairs, return_inverse=True)
            documents = documents_with(words, doc_words, found.sizes[3], links)[: len(pairs)]
            blobs = doc_words, words.astype(np.uint32), found.sizes, "\n".join(found.groups).encode(), links.astype(np.uint32)
            # Words of texts without tokens may hold pairs that no document counts.
            columns = [uuid.uuid4().hex], [doc_ids], *[[bytes(b)] for b in blobs], [pairs], [documents]
            lists = pa.list_(pa.int64())
            types = pa.string(), lists, *[pa.binary()] * 5, lists, lists
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _names(_CHUNKS))

        for batch in batches:
            for doc_id, text in zip(*[batch.column(i) for i in range(2)], strict=True):
                value = text.as_py()
                words = _WORD_START.split(" " + value) if value else []
                texts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                doc_ids.append(doc_id.as_py())
                n_words += len(words) + 1
                if n_words >= CHUNK_WORDS:
                    yield chunk()
                    numbers, doc_ids, texts, n_words = defaultdict(count().__next__), [], [], 0
        if doc_ids:
            yield chunk()

    return read


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given sizes."""
    return np.diff(_edges(values)[_edges(sizes)])


def describe(counts: pa.Table) -> pa.Table:
    """One row per text of a chunk, given how many documents hold each of its pairs and where it was written."""
    release()
    files, path = fs.FileSystem.from_uri(counts["file"][0].as_py())
    chunk = pq.read_table(path, columns=_names(_CHUNKS)[:-2], filesystem=files, filters=[("chunk", "==", counts["chunk"][0].as_py())])
    row, counts = chunk.to_pylist()[0], counts.filter(counts["pair"].is_valid())
    order = np.argsort(counts["pair"].to_numpy())  # as the pairs of the chunk are numbered
    held, best = (counts[name].to_numpy()[order] for name in ("documents", "best"))
    doc_words, words = np.frombuffer(row["doc_words"], np.int64), np.frombuffer(row["words"], np.uint32)
    sizes, links = np.frombuffer(row["sizes"], np.int64).reshape(5, -1), np.frombuffer(row["links"], np.uint32)
    of_word = [*sizes, _sums((held == best)[links], sizes[3]), _sums(held[links], sizes[3])]
    of_doc = [_sums(values[words], doc_words) for values in of_word]
    groups = row["groups"].decode().split("\n")
    edges, first, texts, size, batches = _edges(doc_words), 0, [], 0, []
    for i, n in enumerate(doc_words):
        texts.append(";".join(map(groups.__getitem__, words[edges[i] : edges[i + 1]].tolist())))
        size += len(texts[-1])
        if size > _BATCH_BYTES or i == len(doc_words) - 1:
            part = slice(first, i + 1)
            columns = [pa.array(row["doc_ids"][part], pa.int64()), *[pa.array(c[part]) for c in of_doc], pa.array(texts)]
            batches.append(pa.RecordBatch.from_arrays(columns, _names(_ALIGNED)))
            first, texts, size = i + 1, [], 0
    return pa.Table.from_batches(batches)


def store_chunks(chunks: DataFrame, path: str) -> None:
    """Write chunks so that each can be read on its own, and so that no task's memory grows with what it writes."""
    each = chunks.write.option("parquet.block.row.count.limit", 1).option("maxRecordsPerFile", _CHUNKS_IN_FILE)
    each.option("compression", "zstd").parquet(path)


def align(docs: DataFrame, tokenizer_dir: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align both tokenizations of every text.

    Returns per row the numbers of tokens (``n_a``, ``n_b``), of groups, of
    overlap links and of shared-group links; ``count_sum``, which adds up over
    the overlap links in how many documents their two ids are linked;
    ``n_best``, the links whose ids are linked in as many documents as any
    other partner of the first id; and ``groups``, the ids of every group as
    ``a1,a2|b1;a3|b2,b3``.
    """
    spark = docs.sparkSession
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as whole, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as pieces:
        # The vocabularies are fixed files of a few megabytes.
        files = spark.sparkContext.broadcast((whole.read(), pieces.read()))
    path = f"{scratch_root(spark, 'token-alignment')}/chunks"
    rows = docs.select(F.col(key).cast("bigint"), F.col(text))
    store_chunks(rows.mapInArrow(align_chunks(files), _CHUNKS), path)
    chunks = spark.read.schema(_CHUNKS).parquet(path).select("chunk", F.col("_metadata.file_path").alias("file"), "pairs", "documents")
    held = chunks.select("chunk", "file", F.explode_outer(F.arrays_zip("pairs", "documents")).alias("p")).select(
        "chunk", "file", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents")
    )
    # One id has at most as many partners as the other vocabulary has ids.
    partners = Window.partitionBy(F.shiftright("pair", 32))
    counts = held.where("pair is not null").groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("best", F.max("documents").over(partners))
    # Every chunk asks for its pairs, or for none; its texts stay where they were written.
    asked = held.drop("documents").join(counts, "pair", "left")
    return asked.groupBy("chunk").applyInArrow(describe, _ALIGNED)


def alignment_digests(aligned: DataFrame) -> DataFrame:
    """The alignment with a digest in place of the groups; empty for texts without tokens."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    return aligned.withColumn("groups_sha256", digest).drop("groups")

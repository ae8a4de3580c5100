"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum, over all ways to cut it into pieces, of
the product of the pieces' probabilities; a forward pass over the word's end
positions computes it without listing the cuts.  Piece probabilities are
learned by expectation maximisation over the same lattice.

Learning uses a bounded sample of labelled documents (``per_language`` at
most, about), chosen by a hash of their keys and texts.  Scoring covers whole texts.

Defined results: texts that are NULL or have no letter are ``und`` with score
0, and so is everything if there is no labelled text to learn from; equally
likely languages go by name; repeated rows are all kept; other columns are kept
on request and never looked at; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.worker_memory import kept

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
PER_LANGUAGE = 2000
ROUNDS = 3
# Added to every expected count; characters outside the vocabulary share a piece.
SMOOTHING = 0.01
# Runs of letters; a longer run is read in parts, which keeps products above zero.
_LETTERS = re.compile(r"[^\W\d_]{1,32}")
_START = "▁"
_REMEMBERED = 250_000
_DOCS_AT_ONCE = 400


def public_pieces(path: str | None = None) -> list[str]:
    """Lower-case pieces of a sentencepiece vocabulary; word beginnings carry U+2581."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = (i for i in range(model.get_piece_size()) if not any(test(i) for test in special))
    return [piece for piece in map(model.id_to_piece, ids) if piece == piece.lower()]


class Lattice:
    """All segmentations of words into pieces of a vocabulary.

    The pieces form a trie; its steps are keys of (node, character), sorted, so
    that all positions of many words walk down it together.
    """

    def __init__(self, pieces: Sequence[str]):
        self.size = len(pieces) + 1  # the last piece stands for any other character
        nodes = {"": 0}
        for piece in pieces:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        steps = sorted((nodes[prefix[:-1]] << 21 | ord(prefix[-1]), node) for prefix, node in nodes.items() if prefix)
        self.steps, self.next = np.array(steps, np.int64).reshape(-1, 2).T
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def edges(self, words: Sequence[str]) -> np.ndarray:
        """Rows (word, begin, end, piece): where each piece occurs in each word."""
        letters = np.frombuffer("".join([_START + word for word in words]).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.array([len(word) + 1 for word in words], np.int64)
        word = np.repeat(np.arange(len(words)), sizes)
        starts = np.cumsum(sizes) - sizes
        place, node, found, length = np.arange(len(letters)), np.zeros(len(letters), np.int64), [], 0
        other = np.ones(len(letters), bool)
        while len(place) and len(self.steps):
            key = node << 21 | letters[place + length]
            at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            known = self.steps[at] == key
            place, node, length = place[known], self.next[at[known]], length + 1
            piece = self.piece[node]
            ends = place[piece >= 0]
            found.append((ends, np.full(len(ends), length), piece[piece >= 0]))
            if length == 1:
                other[ends] = False
            inside = place + length < (starts + sizes)[word[place]]
            place, node = place[inside], node[inside]
        rest = np.flatnonzero(other)
        found.append((rest, np.ones(len(rest), np.int64), np.full(len(rest), self.size - 1)))
        begin, length, piece = (np.concatenate(column) for column in zip(*found, strict=True))
        first = begin - starts[word[begin]]
        return np.stack([word[begin], first, first + length, piece], axis=1)

    @staticmethod
    def _sweep(n: int, edges: np.ndarray, chance: np.ndarray, start: np.ndarray, source: int, target: int) -> np.ndarray:
        """Sum path products from ``start`` positions along column ``source`` to ``target``."""
        longest = int(edges[:, 2].max(initial=0))
        sums = np.zeros((n, longest + 1, chance.shape[1]))
        sums[np.arange(n), start] = 1.0
        order = np.lexsort((edges[:, 0], edges[:, target]))
        if target < source:
            order = order[::-1]
        edges = edges[order]
        steps = np.flatnonzero(np.diff(edges[:, target], prepend=-1))
        for begin, end in zip(steps, [*steps[1:], len(edges)], strict=True):
            part = edges[begin:end]
            flow = sums[part[:, 0], part[:, source]] * chance[part[:, 3]]
            firsts = np.flatnonzero(np.diff(part[:, 0], prepend=-1))
            sums[part[firsts, 0], part[0, target]] += np.add.reduceat(flow, firsts)
        return sums

    def forward(self, words: Sequence[str], edges: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Probability of reaching each position of each word, by language."""
        return self._sweep(len(words), edges, chance, np.zeros(len(words), int), 1, 2)

    def log_likelihood(self, words: Sequence[str], chance: np.ndarray) -> np.ndarray:
        """Log-probability of each word by language, over all its segmentations."""
        sums = self.forward(words, self.edges(words), chance)
        return np.log(sums[np.arange(len(words)), [len(w) + 1 for w in words]])

    def expected(self, words: Sequence[str], counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Expected uses of each piece by language; ``counts`` is words by languages."""
        edges, ends = self.edges(words), np.array([len(w) + 1 for w in words], int)
        before = self.forward(words, edges, chance)
        after = self._sweep(len(words), edges, chance, ends, 2, 1)
        share = counts / before[np.arange(len(words)), ends]
        w, begin, end, piece = edges.T
        uses = before[w, begin] * chance[piece] * after[w, end] * share[w]
        return np.stack([np.bincount(piece, u, self.size) for u in uses.T], axis=1)


@dataclass(eq=False)
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    chance: np.ndarray  # pieces by languages


def learn(
    docs: DataFrame, pieces: Sequence[str], key: str = "doc_id", text: str = "text", lang: str = "lang",
    per_language: int = PER_LANGUAGE, rounds: int = ROUNDS,
) -> LanguageModel:
    """Fit piece probabilities to the labelled documents."""
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    # One row per language, and later one per piece and language: both are small.
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    languages, pieces = sorted(sizes), list(pieces)
    lattice_size, n = len(pieces) + 1, len(languages)
    chance = np.full((lattice_size, n), 1.0 / lattice_size)
    if not n:
        return LanguageModel([], pieces, chance)
    rate = F.coalesce(*[F.when(F.col(lang) == v, F.lit(min(1.0, per_language / c))) for v, c in sizes.items()])
    draw = F.pmod(F.xxhash64(F.col(key), F.col(text)), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled.where(draw < rate).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    place = {v: i for i, v in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words.update((place[name], w) for w in _LETTERS.findall(value.as_py().lower()))
            yield pa.RecordBatch.from_pydict(
                {"lang": [k[0] for k in words], "word": [k[1] for k in words], "n": list(words.values())},
                pa.schema([("lang", pa.int32()), ("word", pa.string()), ("n", pa.int64())]),
            )

    words = (
        sample.mapInArrow(count, "lang int, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    ).checkpoint()
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    for _ in range(rounds):
        now = chance

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(shared.value), np.zeros((lattice_size, n))
            for batch in batches:
                rows = batch.num_rows
                counts = np.zeros((rows, n))
                counts[np.arange(rows), batch.column(0).to_numpy()] = batch.column(2).to_numpy()
                if rows:
                    total += lattice.expected(batch.column(1).to_pylist(), counts, now)
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"piece": piece, "lang": language, "n": total[piece, language]})

        sums = words.mapInArrow(expect, "piece bigint, lang bigint, n double").groupBy("piece", "lang").agg(F.sum("n"))
        chance = np.full((lattice_size, n), SMOOTHING)
        for piece, language, uses in sums.collect():
            chance[piece, language] += uses
        chance = chance / chance.sum(axis=0)
    return LanguageModel(languages, pieces, chance)


class Scorer:
    """Log-likelihoods of texts; those of words already met are looked up."""

    def __init__(self, model: LanguageModel):
        self.model, self.lattice = model, Lattice(model.pieces)
        self.forget()

    def forget(self) -> None:
        self.row: dict[str, int] = {}
        self.logs = np.zeros((0, len(self.model.languages)))

    def texts(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        words = [_LETTERS.findall(t.lower()) if t else [] for t in texts]
        if len(self.row) > _REMEMBERED:
            self.forget()
        new = list(set(chain.from_iterable(words)).difference(self.row))
        for first in range(0, len(new), 20_000):
            part = new[first : first + 20_000]
            self.row.update(zip(part, range(len(self.row), len(self.row) + len(part)), strict=True))
            self.logs = np.concatenate([self.logs, self.lattice.log_likelihood(part, self.model.chance)])
        return [self._decide(w) for w in words]

    def _decide(self, words: list[str]) -> tuple[str, float]:
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0
        total = self.logs[np.fromiter(map(self.row.__getitem__, words), int, len(words))].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1.0 / np.exp(total - total[best]).sum())


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``row`` (the kept columns of a document as a struct), ``lang_pred`` and ``score``.

    The score is the probability of the language given the text, if all
    languages are equally common.
    """
    columns = list(keep or docs.columns)
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    # A text that is kept anyway is sent to the workers once only.
    rows = docs.select(row) if text in columns else docs.select(row, F.col(text))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = kept(Scorer, shared.value)
        for whole in batches:
            for first in range(0, whole.num_rows, _DOCS_AT_ONCE):
                batch = whole.slice(first, _DOCS_AT_ONCE)
                texts = batch.column(0).field(columns.index(text)) if text in columns else batch.column(1)
                found = scorer.texts(texts.to_pylist())
                names, scores = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["row", "lang_pred", "score"],
                )

    schema = rows.select("row").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(score, schema)


def fold(key: Column, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its key as text; fold 0 is held out."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))

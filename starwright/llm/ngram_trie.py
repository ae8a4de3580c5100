"""Language-model scoring with a distributed Elias-Fano n-gram trie.

The model is an interpolated trigram model with absolute discounting:

    p(w | u v) = max(count(u v w) - D, 0) / count(u v) + D * followers(u v) / count(u v) * p(w | v)
    p(w | v)   = max(count(v w) - D, 0) / count(v) + D * followers(v) / count(v) * p(w)
    p(w)       = (count(w) + A) / (tokens + A * (types + 1))

where unknown words share one type, and a context that was not learned leaves
everything to the shorter one.  The end of a text is a token; it is also the
context of the first word, once and twice.

The trie is kept in compact files that are memory-mapped.  Contexts of one and
of two words are sorted by hash; monotone pointers lead from a context to the
range of its followers, whose smoothed probabilities are quantised to a byte.
A follower is searched for inside that range only.

Neither model nor corpus is ever in one place.  Texts are read into chunks of
about a million tokens.  The hash range is divided into shards, more of them for
more chunks; each chunk sends a shard its distinct contexts and followers with
their counts, and the shard builds its part of the trie, looks the same ones up
in it and sends back what it finds, a byte for each follower.

A context that makes up much of the corpus would fill a shard by itself.  Its
followers are dealt by hash over several parts, which count as contexts of their
own and go to different shards; the context's total is kept apart from them.

Defined results: NULL, empty and blank texts hold the end token only; without
any text to learn from all words are unknown; repeated rows and rows without a
key are all kept; other columns are not read; an empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.elias_fano import EliasFano
from starwright.llm.packing import Remembered
from starwright.sources.runs import scratch_root

DISCOUNT = 0.75
ADDED = 0.1
CHUNK_TOKENS = 1 << 20
# Chunks whose n-grams would fill one shard.
SHARD_CHUNKS = 2
# The first bits of a key decide on its shard.
_SHARD_KEY = ~np.uint64((1 << 40) - 1)
# A chunk reports contexts that make up at least this share of its tokens.
REPORTED_SHARE = 1 / (1 << 14)
# Probabilities are kept as eighths of a power of two; the last code means none.
STEPS, NONE = 8, 255
_CHANCES = np.append(2.0 ** (-np.arange(NONE) / STEPS), 0.0)
_END = b"\n"  # can't be a word

_LEVELS = ("contexts", "counts", "pointers")
_VALUES = {"followers": "<u4", "rest": "u1", "chances": "u1"}


def quantised(chance: np.ndarray) -> np.ndarray:
    """Codes of probabilities; 0 becomes ``NONE``."""
    with np.errstate(divide="ignore"):
        steps = np.round(-np.log2(chance) * STEPS)
    return np.where(chance > 0, np.clip(steps, 0, NONE - 1), NONE).astype(np.uint8)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Odd hashes of ordered pairs of hashes; those of words are made even."""
    value = left * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64)
    for _ in range(2):
        value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ value >> np.uint64(32) | np.uint64(1)


def longer(contexts: np.ndarray, followers: np.ndarray) -> np.ndarray:
    """Keys of contexts that end in a follower, in the shard of the shorter context."""
    return contexts & _SHARD_KEY | mixed(contexts, followers) >> np.uint64(24) | np.uint64(1)


@dataclass
class Trie:
    """One shard: contexts with total counts, and their followers with probabilities."""

    contexts: EliasFano
    counts: EliasFano  # running totals
    pointers: EliasFano  # first follower of each context, and the end of the last one's
    followers: np.ndarray  # upper halves of word hashes, sorted within each context
    rest: np.ndarray  # code of the weight each context leaves to the shorter one
    chances: np.ndarray  # code of each follower's discounted share

    @classmethod
    def build(cls, contexts: np.ndarray, counts: np.ndarray, grams: np.ndarray, gram_counts: np.ndarray) -> Trie:
        """From sorted context hashes and sorted (context number, follower) keys with their counts, all above 0."""
        context = (grams >> np.uint64(32)).astype(np.int64)
        fans = np.bincount(context, minlength=len(contexts))
        return cls(
            EliasFano.of(contexts),
            EliasFano.of(np.cumsum(counts)),
            EliasFano.of(np.concatenate([[0], np.cumsum(fans)])),
            grams.astype(np.uint32),
            quantised(DISCOUNT * fans / np.maximum(counts, 1)),
            quantised((gram_counts - DISCOUNT) / np.maximum(counts[context], 1)),
        )

    def save(self, files: fs.FileSystem, path: str) -> None:
        values = {name: getattr(self, name).astype(kind) for name, kind in _VALUES.items()}
        for name in _LEVELS:
            level = getattr(self, name)
            values |= {f"{name}.{part}": getattr(level, part) for part in ("low", "high", "ones_before")}
            values[f"{name}.shape"] = np.array([level.size, level.low_bits])
        columns = {name: pa.array([value.tobytes()], pa.large_binary()) for name, value in values.items()}
        table = pa.table(columns)
        with files.open_output_stream(path, compression=None) as out, pa.ipc.new_file(out, table.schema) as writer:
            writer.write_table(table)

    @classmethod
    def load(cls, files: fs.FileSystem, path: str) -> Trie:
        """Open a saved trie; on a mounted file system its levels are memory-mapped."""
        if isinstance(files, fs.LocalFileSystem):
            files = fs.LocalFileSystem(use_mmap=True)
        batch = pa.ipc.open_file(files.open_input_file(path)).get_batch(0)

        def values(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(batch.column(name)[0].as_buffer(), kind)

        levels = [
            EliasFano(
                *values(f"{name}.shape", "<i8").tolist(),
                values(f"{name}.low", "u1"), values(f"{name}.high", "<u8"), values(f"{name}.ones_before", "<i8"),
            )
            for name in _LEVELS
        ]
        return cls(*levels, *[values(name, kind) for name, kind in _VALUES.items()])

    def count(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place (or -1) and total count of each context."""
        place = self.contexts.find(contexts)
        if not self.contexts.size:
            return place, np.zeros(len(contexts), np.int64)
        known = np.maximum(place, 0)
        before = np.where(known > 0, self.counts.get(np.maximum(known - 1, 0)), 0).astype(np.int64)
        return place, np.where(place >= 0, self.counts.get(known).astype(np.int64) - before, 0)

    def chance(self, place: np.ndarray, fans: np.ndarray, followers: np.ndarray) -> np.ndarray:
        """Code of each follower's share, given the places of contexts and how many followers each asks for."""
        if not self.followers.size:
            return np.full(len(followers), NONE, np.uint8)
        known = np.maximum(place, 0)
        start = self.pointers.get(known)
        first = np.repeat(start.astype(np.int64), fans)
        end = np.repeat(np.where(place >= 0, self.pointers.get(known + 1), start).astype(np.int64), fans)
        last = end.copy()
        while (open_ := np.flatnonzero(first < last)).size:
            middle = (first[open_] + last[open_]) // 2
            smaller = self.followers[middle] < followers[open_]
            first[open_[smaller]] = middle[smaller] + 1
            last[open_[~smaller]] = middle[~smaller]
        at = np.minimum(first, len(self.followers) - 1)
        return np.where((first < end) & (self.followers[at] == followers), self.chances[at], NONE).astype(np.uint8)


def _blob(values: np.ndarray, kind: str, gaps: bool = False) -> bytes:
    """Values as compressed bytes, the first byte of every value before all second ones.

    Sorted values take less room as gaps; where the order starts anew the gap wraps around.
    """
    raw = np.ascontiguousarray(values, kind)
    raw = np.diff(raw, prepend=raw.dtype.type(0)) if gaps else raw
    planes = raw.view(np.uint8).reshape(-1, raw.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def _values(blob: bytes, kind: str, gaps: bool = False) -> np.ndarray:
    size, width = int.from_bytes(blob[:8], "little"), np.dtype(kind).itemsize
    if not size:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(blob[8:], size * width, "zstd", asbytes=True), np.uint8)
    values = np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if gaps else values


_CHUNKS = (
    "chunk string, doc_ids array<bigint>, sizes binary, learn binary, words binary, tokens binary,"
    " n_tokens bigint, common array<bigint>, times array<bigint>"
)


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers, with the sorted hashes of the distinct words of each chunk."""
    from xxhash import xxh3_64_intdigest

    hashes = Remembered(xxh3_64_intdigest)
    docs: list[tuple[int | None, int, bool]] = []
    read: list[np.ndarray] = []
    tokens = 0

    def chunk() -> pa.RecordBatch:
        words, numbers = np.unique(np.concatenate(read), return_inverse=True)
        ids, sizes, learn = zip(*docs, strict=True)
        blobs = (_blob(sizes, "<i8"), _blob(learn, "?"), _blob(words, "<u8"), _blob(numbers, "<u4"))
        common, times = common_contexts(words, numbers)
        row = [uuid.uuid4().hex], [ids], *[[b] for b in blobs], [tokens], [common.view(np.int64)], [times]
        lists = pa.list_(pa.int64())
        types = [pa.string(), lists, *[pa.binary()] * 4, pa.int64(), lists, lists]
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)], _names(_CHUNKS))

    for batch in batches:
        for doc_id, learn, text in zip(*[batch.column(i) for i in range(3)], strict=True):
            words = (text.as_py() or b"").lower().split()  # bytes: A-Z and ASCII white space only
            words.append(_END)
            read.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
            docs.append((doc_id.as_py(), len(words), learn.as_py()))
            tokens += len(words)
            if tokens >= CHUNK_TOKENS:
                yield chunk()
                docs, read, tokens = [], [], 0
    if docs:
        yield chunk()


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def last_words(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last word but one and the last word before every token."""
    end = np.searchsorted(words, np.uint64(_end_hash()))
    last = np.concatenate([[end], tokens[:-1]]).astype(np.int64)
    return np.where(last == end, end, np.concatenate([[end], last[:-1]])), last


def word_keys(words: np.ndarray) -> np.ndarray:
    return words & ~np.uint64(1)


def common_contexts(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the contexts that make up much of a chunk, and how often they occur."""
    least = len(tokens) * REPORTED_SHARE
    before, last = last_words(words, tokens)
    times = np.bincount(last, minlength=len(words))
    often = times >= least
    both = often[before] & often[last]
    pairs, pair_times = np.unique(before[both] << 32 | last[both], return_counts=True)
    pairs, pair_times = pairs[pair_times >= least], pair_times[pair_times >= least]
    keys = mixed(words[pairs >> 32], words[pairs & 0xFFFFFFFF])
    return np.concatenate([word_keys(words)[often], keys]), np.concatenate([times[often], pair_times])


@dataclass
class Level:
    """The n-grams of a chunk whose contexts have equally many words.

    Every context has a slot for its total.  It also holds the followers,
    unless the context is dealt over parts, which have slots of their own.
    """

    keys: np.ndarray  # of the slots, sorted
    owner: np.ndarray  # context of each slot
    total: np.ndarray  # slot of each context's total
    context: np.ndarray  # of each token
    grams: np.ndarray  # distinct (slot, word), sorted
    gram: np.ndarray  # of each token

    @classmethod
    def of(
        cls, keys: np.ndarray, names: np.ndarray, context: np.ndarray, words: np.ndarray, tokens: np.ndarray, dealt: Dealt
    ) -> Level:
        """Contexts lie by their keys; ``dealt`` knows them by their names."""
        parts = dealt.parts(names)
        slots = parts + 1
        first = np.cumsum(slots) - slots
        owner = np.repeat(np.arange(len(keys)), slots)
        part = np.arange(len(owner)) - first[owner]
        slot_keys = np.where(part > 0, mixed(names[owner], part), keys[owner])
        order = np.argsort(slot_keys, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        slot = first[context]
        split = np.flatnonzero(parts[context])
        slot[split] += 1 + (words[tokens[split]] >> np.uint64(32)).astype(np.int64) % parts[context[split]]
        grams, gram = np.unique(rank[slot] << 32 | tokens, return_inverse=True)
        return cls(slot_keys[order], owner[order], rank[first], context, grams, gram)

    def pair_keys(self, words: np.ndarray) -> np.ndarray:
        """For each n-gram, the key of the context that it is for the next word."""
        return longer(self.keys[self.grams >> 32], words[self.grams & 0xFFFFFFFF] >> np.uint64(32))

    def counts(self, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often slots and n-grams occur among the tokens to learn from."""
        gram_counts = np.bincount(self.gram[learn], minlength=len(self.grams))
        counts = np.bincount(self.grams >> 32, gram_counts, len(self.keys)).astype(np.int64)
        counts[self.total] = np.bincount(self.context[learn], minlength=len(self.total))
        return counts, gram_counts


@dataclass
class Dealt:
    """Common contexts (sorted keys) and over how many parts their followers are dealt."""

    keys: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, chunks: DataFrame, tokens: int, shards: int) -> Dealt:
        """Contexts that would make up more than half of a shard; there are at most four for each shard."""
        each = chunks.select(F.explode(F.arrays_zip("common", "times")).alias("c")).groupBy("c.common").agg(F.sum("c.times").alias("n"))
        rows = sorted((key % (1 << 64), -(-2 * n * shards // tokens)) for key, n in each.where(F.col("n") * 2 * shards > tokens).collect())
        return cls(np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows], np.int64))

    def parts(self, keys: np.ndarray) -> np.ndarray:
        """Number of parts of each context, 0 for those that stay whole."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.sizes[at], 0)


def levels(words: np.ndarray, tokens: np.ndarray, dealt: Dealt) -> Iterator[Level]:
    """N-grams with contexts of one word, then with contexts of two."""
    tokens = tokens.astype(np.int64)
    before, last = last_words(words, tokens)
    keys = word_keys(words)
    single = Level.of(keys, keys, last, words, tokens, dealt)
    yield single
    # A context of two words is the pair that the token before ends; a text begins with two ends.
    end = np.searchsorted(words, np.uint64(_end_hash()))
    pair = np.where(last == end, len(single.grams), np.concatenate([[0], single.gram[:-1]]))
    used, context = np.unique(pair, return_inverse=True)
    first = np.unique(context, return_index=True)[1]
    names = mixed(words[before[first]], words[last[first]])
    keys = np.append(single.pair_keys(words), mixed(words[end : end + 1], words[end : end + 1]))[used]
    keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
    yield Level.of(keys, names[first], place[context], words, tokens, dealt)


def _end_hash() -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(_END)


_ASKED = "shard int, level int, chunk string, file string, known binary, contexts binary, counts binary, fans binary, followers binary, gram_counts binary"


def ask_shards(shard_bits: int, dealt: Dealt):
    """Send each shard the contexts of its hash range and their followers.

    Most contexts of two words are pairs of the level before, which the shard
    gets anyway: a bit for each pair tells whether it is one.  The others are named.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits)
        types = [*[pa.int32()] * 2, *[pa.string()] * 2, *[pa.binary()] * 6]

        def edges(keys: np.ndarray) -> np.ndarray:
            return np.append(np.searchsorted(keys, ranges), len(keys))

        for batch in batches:
            for row in batch.to_pylist():
                words, tokens = _values(row["words"], "<u8"), _values(row["tokens"], "<u4")
                learn = np.repeat(_values(row["learn"], "?"), _values(row["sizes"], "<i8"))
                pairs = np.empty(0, np.uint64)
                for number, level in enumerate(levels(words, tokens, dealt)):
                    counts, gram_counts = level.counts(learn)
                    fans = np.bincount(level.grams >> 32, minlength=len(level.keys))
                    followers = words[level.grams & 0xFFFFFFFF] >> np.uint64(32)
                    at = np.minimum(np.searchsorted(level.keys, pairs), len(level.keys) - 1)
                    known = level.keys[at] == pairs
                    named = np.delete(level.keys, at[known])
                    slots, pair_edges, named_edges = edges(level.keys), edges(pairs), edges(named)
                    gram_edges = np.concatenate([[0], np.cumsum(fans)])[slots]
                    out = []
                    for shard in np.flatnonzero(np.diff(slots)):
                        c, g, p, n = (slice(*e[shard : shard + 2]) for e in (slots, gram_edges, pair_edges, named_edges))
                        blobs = (
                            (known[p], "?"), (named[n], "<u8", True), (counts[c], "<u4"), (fans[c], "<u4"),
                            (followers[g], "<u4", True), (gram_counts[g], "<u4"),
                        )
                        out.append((int(shard), number, row["chunk"], row["file"], *[_blob(*b) for b in blobs]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], _names(_ASKED)
                    )
                    if number == 0:
                        pairs = distinct(level.pair_keys(words))

    return ask


_ANSWERS = "shard int, chunk string, file string, tokens bigint, types bigint, counts binary, rest binary, chances binary"


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts, without those that sum to 0."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    sums = np.add.reduceat(counts[order], firsts) if len(keys) else counts
    return keys[firsts][sums > 0], sums[sums > 0]


def answer(folder: str, shard_bits: int):
    """Build, save and query the tries of one shard, of contexts of one word and of two."""

    def build(asked: pa.Table) -> pa.Table:
        pairs: dict[str, np.ndarray] = {}
        return pa.concat_tables(
            [one_level(asked.filter(pc.equal(asked["level"], level)), pairs) for level in sorted(set(asked["level"].to_pylist()))]
        )

    def one_level(asked: pa.Table, pairs: dict[str, np.ndarray]) -> pa.Table:
        def values(name: str, i: int, kind: str = "<u4") -> np.ndarray:
            return _values(asked[name][i].as_py(), kind, name in ("contexts", "followers"))

        contexts, fans, followers, gram_counts, counts = [], [], [], [], []
        for i, chunk in enumerate(asked["chunk"].to_pylist()):
            of_pairs = pairs.get(chunk, np.empty(0, np.uint64))[values("known", i, "?")]
            contexts.append(np.sort(np.concatenate([of_pairs, values("contexts", i, "<u8")])))
            for name, into in (("fans", fans), ("followers", followers), ("gram_counts", gram_counts), ("counts", counts)):
                into.append(values(name, i))
            if asked["level"][i].as_py() == 0:
                pairs[chunk] = distinct(longer(np.repeat(contexts[i], fans[i]), followers[i].astype(np.uint64)))
        keys, totals = summed(np.concatenate(contexts), np.concatenate(counts).astype(np.int64))
        times = np.concatenate(gram_counts).astype(np.int64)
        learned = times > 0  # so its context was learned too
        place = np.searchsorted(keys, np.concatenate(contexts)).astype(np.uint64)
        grams = np.repeat(place, np.concatenate(fans))[learned] << np.uint64(32) | np.concatenate(followers)[learned]
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        path = f"{base}/{uuid.uuid4().hex}.trie"
        Trie.build(keys, totals, *summed(grams, times[learned])).save(files, path)
        trie, rows = Trie.load(files, path), []
        for i in range(asked.num_rows):
            place, count = trie.count(contexts[i])
            rest = np.where(place >= 0, trie.rest[np.maximum(place, 0)], NONE) if len(trie.rest) else np.full(len(place), NONE)
            chances = trie.chance(place, fans[i], followers[i])
            rows.append((_blob(count, "<i8"), _blob(rest, "u1"), _blob(chances, "u1")))
        files.delete_file(path)  # nobody else knows it
        found = [pa.array(column, pa.binary()) for column in zip(*rows, strict=True)]
        words = keys & np.uint64(1) == 0
        sums = [pa.array([int(n)] * asked.num_rows, pa.int64()) for n in (totals[words].sum(), words.sum())]
        shard = pa.array([level << shard_bits | s for level, s in zip(*[asked[c].to_pylist() for c in ("level", "shard")], strict=True)], pa.int32())
        return pa.table([shard, asked["chunk"], asked["file"], *sums, *found], _names(_ANSWERS))

    return build


def add_up(tokens_learned: int, types: int, dealt: Dealt):
    """Score the texts of one chunk from the answers of all shards."""

    def score(answers: pa.Table) -> pa.Table:
        parts = sorted(answers.to_pylist(), key=lambda a: a["shard"])
        files, path = fs.FileSystem.from_uri(parts[0]["file"])
        row = pq.read_table(path, filesystem=files, filters=[("chunk", "==", parts[0]["chunk"])]).to_pylist()[0]
        # Slots and n-grams of the first level come before those of the second.
        counts, rest, chances = (
            np.concatenate([_values(part[name], kind) for part in parts])
            for name, kind in (("counts", "<i8"), ("rest", "u1"), ("chances", "u1"))
        )
        words, tokens = _values(row["words"], "<u8"), _values(row["tokens"], "<u4")
        single = known = likely = None
        for level in levels(words, tokens, dealt):
            slots, grams = len(level.keys), len(level.grams)
            total = counts[:slots][level.total]
            if single is None:
                known = (total > 0)[tokens]
                single = likely = ((total + ADDED) / (tokens_learned + ADDED * (types + 1)))[tokens]
            share = counts[:slots] / np.maximum(total, 1)[level.owner]
            left = np.where(total > 0, np.bincount(level.owner, _CHANCES[rest[:slots]] * share, len(total)), 1.0)
            found = _CHANCES[chances[:grams]] * share[level.grams >> 32]
            likely = found[level.gram] + left[level.context] * likely
            counts, rest, chances = counts[slots:], rest[slots:], chances[grams:]
        sizes = _values(row["sizes"], "<i8")
        starts = np.cumsum(sizes) - sizes
        sums = [
            np.add.reduceat(values, starts)
            for values in (known.astype(np.int64), np.log10(single), np.log10(np.minimum(likely, 1.0)))
        ]
        learned = np.full(len(sizes), tokens_learned)
        columns = (pa.array(row["doc_ids"], pa.int64()), ~_values(row["learn"], "?"), sizes, sums[0], learned, *sums[1:])
        return pa.table([pa.array(c) for c in columns], _names(_SCORES))

    return score


_SCORES = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10-probability of every text under a model of those that aren't held out.

    ``base_score`` is that of single words alone; ``n_known`` counts tokens
    that occur in the learned texts, ``train_tokens`` all tokens of these.
    """
    spark = docs.sparkSession
    root = scratch_root(spark, "ngram-trie")
    rows = docs.select(F.col(key).cast("bigint"), (~held_out).alias("learn"), F.col(text).cast("binary"))
    rows.mapInArrow(read_chunks, _CHUNKS).write.option("compression", "zstd").parquet(f"{root}/chunks")
    chunks = spark.read.schema(_CHUNKS).parquet(f"{root}/chunks")
    n_chunks, n_tokens = chunks.agg(F.count("*"), F.sum("n_tokens")).first()
    shard_bits = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_chunks // SHARD_CHUNKS).bit_length()
    dealt = Dealt.of(chunks, n_tokens or 0, 1 << shard_bits)
    answers = (
        chunks.select("chunk", F.col("_metadata.file_path").alias("file"), "sizes", "learn", "words", "tokens")
        .mapInArrow(ask_shards(shard_bits, dealt), _ASKED)
        .groupBy("shard")
        .applyInArrow(answer(f"{root}/model" if "://" in root or root.startswith("file:") else f"file://{root}/model", shard_bits), _ANSWERS)
    )
    answers.write.option("compression", "zstd").parquet(f"{root}/answers")
    answers = spark.read.schema(_ANSWERS).parquet(f"{root}/answers")
    totals = answers.groupBy("shard").agg(F.max("tokens").alias("tokens"), F.max("types").alias("types"))
    tokens, types = totals.agg(F.sum("tokens"), F.sum("types")).first()
    # Every chunk has answers; its texts stay where they were written.
    return answers.groupBy("chunk").applyInArrow(add_up(tokens or 0, types or 0, dealt), _SCORES)

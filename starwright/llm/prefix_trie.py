"""The trie of conversation prefixes: where conversations part, and what they share.

Every distinct sequence of first turns is a node; its members are the
conversations that begin with it.  A prefix is named by a 128-bit digest,
chained from turn to turn, so texts never leave the task that reads them.

Sums over subtrees are worked out in shards of conversations.  Each node counts
in one place only, the shard of its smallest member.  A shard lists the distinct
prefixes of its conversations, gives each a slot of a minimal perfect hash
table that checks the whole digest, scatters the counts into flat arrays, and
adds them up through an array of parent slots, deepest nodes first.  Sums of one
node from several shards are added by key.  A prefix that a large part of all
conversations shares is thus one row for each shard, never one group.

Defined results: turns go by number, NULL first, then by role and digest; NULL
roles and texts are empty; a NULL key is a conversation too, but it is named
neither as smallest member nor among those that end in a node; repeated rows are
turns of their own; other columns are not read; an empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.mixing import word_count
from starwright.sources.runs import scratch_root

ROOT = bytes(16)
# Prefixes in one shard.
SHARD_PREFIXES = 1 << 20
# Conversation ids that are written out as one text.
_ID_BLOCK = 4096

_PREFIXES = "conv_id bigint, depth int, node binary, parent binary, words bigint, ends boolean"
_SUMS = "node binary, n_children bigint, n_leaves bigint, saved_tokens bigint"


def _table(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    names, types = zip(*[field.split() for field in schema.split(", ")], strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], names)


def follow_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All prefixes of conversations whose turns come in order; a NULL turn adds none."""
    current: tuple = ()
    node, depth, waiting = ROOT, 0, None
    for batch in batches:
        rows = []
        for conv_id, turn, words in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if (conv_id,) != current:
                if waiting:
                    rows.append((*waiting, True))
                current, node, depth = (conv_id,), ROOT, 0
                waiting = conv_id, 0, ROOT, None, 0
            if turn is not None:
                rows.append((*waiting, False))
                parent, depth = node, depth + 1
                node = hashlib.blake2b(parent + turn, digest_size=16).digest()
                waiting = conv_id, depth, node, parent, words
        yield _table(_PREFIXES, rows)
    if waiting:
        yield _table(_PREFIXES, [(*waiting, True)])


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    """Digests as pairs of numbers; NULL becomes that of the root."""
    return np.frombuffer(b"".join(value or ROOT for value in column.to_pylist()), "<u8").reshape(-1, 2)


@dataclass
class SlotTable:
    """Minimal perfect hash of distinct digests.

    Digests that meet no other on a level of twice their number of places stay
    there; the rest go on to the next level.  A digest's slot is the number of
    places taken before its own.
    """

    levels: list[np.ndarray]
    keys: np.ndarray  # by slot

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        value = (keys[:, 0] ^ keys[:, 1] * np.uint64(2 * level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        return ((value ^ value >> np.uint64(29)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> SlotTable:
        levels, order, left = [], [], keys
        while len(left):
            places = cls._places(left, len(levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            levels.append(alone)
            stays = alone[places]
            order.append(left[stays][np.argsort(places[stays])])
            left = left[~stays]
        return cls(levels, np.concatenate([*order, keys[:0]]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each digest, -1 for those that the table doesn't hold."""
        found, before = np.full(len(keys), -1), 0
        for number, taken in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            places = self._places(keys[open_], number, len(taken))
            hit = taken[places]
            found[open_[hit]] = before + (np.cumsum(taken) - 1)[places[hit]]
            before += int(taken.sum())
        held = np.flatnonzero(found >= 0)
        wrong = (self.keys[found[held]] != keys[held]).any(axis=1)
        found[held[wrong]] = -1
        return found


def distinct(keys: np.ndarray) -> np.ndarray:
    """Where each digest occurs first."""
    order = np.lexsort((keys[:, 1], keys[:, 0]))
    sorted_keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (sorted_keys[1:] != sorted_keys[:-1]).any(axis=1)
    return order[new]


def add_up(prefixes: pa.Table, nodes: pa.Table) -> pa.Table:
    """Sums over subtrees, of the nodes that count in this shard, for them and all nodes above."""
    keys = _digests(prefixes["node"])
    firsts = distinct(keys)
    table = SlotTable.of(keys[firsts])
    slots, n = table.slots(keys[firsts]), len(firsts)
    depth, parent = np.zeros(n, np.int64), np.full(n, -1)
    depth[slots] = prefixes["depth"].to_numpy()[firsts]
    parent[slots] = table.slots(_digests(prefixes["parent"])[firsts])
    sums = np.zeros((3, n), np.int64)  # children, leaves, saved tokens
    own = table.slots(_digests(nodes["node"]))
    members, ending, words = (nodes[c].to_numpy() for c in ("n_convs", "ending", "words"))
    np.add.at(sums[0], parent[own[depth[own] > 0]], 1)
    sums[1, own], sums[2, own] = members == ending, (members - 1) * words
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        if len(level) and depth[level[0]] > 0:
            np.add.at(sums[1], parent[level], sums[1, level])
            np.add.at(sums[2], parent[level], sums[2, level])
    used = np.flatnonzero(sums.any(axis=0))
    digests = [row.tobytes() for row in table.keys[used]]
    return pa.Table.from_batches([_table(_SUMS, list(zip(digests, *sums[:, used].tolist(), strict=True)))])


def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which come in order and in blocks."""
    schema = "node binary, ends_sha256 string"
    current, state = None, hashlib.sha256()
    for batch in batches:
        rows = []
        for node, ids in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if node == current:
                state.update(b",")
            else:
                if current is not None:
                    rows.append((current, state.hexdigest()))
                current, state = node, hashlib.sha256()
            state.update(ids.encode())
        yield _table(schema, rows)
    if current is not None:
        yield _table(schema, [(current, state.hexdigest())])


def ending_digests(prefixes: DataFrame) -> DataFrame:
    """For each node, the digest of the ids of the conversations that end there."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = (
        prefixes.where("ends and conv_id is not null")
        .groupBy("node", F.floor(F.col("conv_id") / _ID_BLOCK).alias("block"))
        .agg(ids.alias("ids"))
    )
    in_order = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return in_order.mapInArrow(digest_ids, "node binary, ends_sha256 string")


def prefix_trie(
    messages: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn"
) -> DataFrame:
    """One row per distinct prefix, the empty one included.

    ``conversations`` may name further ones that have no messages.  Returns
    ``node`` and ``parent`` (digests), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes of the subtree), ``saved_tokens`` (words that needn't be
    read again if conversations share the work on their prefixes, over the
    subtree) and ``ends_sha256`` (of the ids that end here, comma-joined).
    """
    spark, root = messages.sparkSession, scratch_root(messages.sparkSession, "prefix-trie")
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turns = messages.select(
        F.col(key).cast("bigint").alias("conv_id"), F.col(turn).alias("turn"), role.alias("role"),
        F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("content"), word_count(text).alias("words"),
    )
    if conversations is not None:
        turns = turns.unionByName(conversations.select(F.col(key).cast("bigint").alias("conv_id")), allowMissingColumns=True)
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "content")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    prefixes = stored("prefixes", in_order.select("conv_id", "content", "words").mapInArrow(follow_turns, _PREFIXES))
    members = F.count("*").alias("n_convs"), F.count_if("ends").alias("ending"), F.min("conv_id").alias("conv_id")
    nodes = stored("nodes", prefixes.groupBy("node", "parent", "depth", "words").agg(*members))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), prefixes.count() // SHARD_PREFIXES)
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")
    sums = (
        prefixes.select(shard, "node", "parent", "depth")
        .groupBy("shard")
        .cogroup(nodes.select(shard, F.col("node"), "n_convs", "ending", "words").groupBy("shard"))
        .applyInArrow(add_up, _SUMS)
        .groupBy("node")
        .agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "node")
        .join(ending_digests(prefixes), "node", "left")
        .join(parents, "parent", "left")
        .select(
            "node", "parent", "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs",
            "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )

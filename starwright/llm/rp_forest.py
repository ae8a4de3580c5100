"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree splits the vectors along random directions at the median of the
projections, taken from a bounded sample, until about ``leaf_rows`` rows of
the whole table fall into a leaf.  All rows are then dealt to the leaves.  A
query walks all trees at once: one priority queue holds the branches not taken
yet, nearest split first, and leaves are opened until a given share of the rows is
expected in them.  Query and rows meet in the leaf, where cosines are computed
exactly, in double precision, on the original vectors.  Some sampled rows whose
leaves are known are compared first; the best of those that the query will meet
spare its leaves from reporting rows that are farther away.

Rows with equal vectors are one candidate with its smallest keys, so a vector
that fills a large part of the table costs no more than any other.

Defined results: vectors that are NULL, empty, zero, or of another length than
most, or that hold NULL or non-finite components take no part; ties go to the
smaller key; with fewer than ``k`` other rows, all found are returned; other
columns are not read; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

TREES = 10
LEAF_ROWS = 256
# Rows compared with a query, counting repeats: a share of the table, but at
# least so many.  Vectors without structure need such a large share for 90 % recall,
# and trees of a few leaves, which hardly tell rows apart, need more.
CANDIDATE_SHARE = 0.65
LEAST_CANDIDATES = 8000
# Sampled rows that every query is compared with first: leaves then report only
# rows at least as near as the best of these that lie in the query's leaves.
FIRST_ROWS = 4000
# The forest has at most a leaf for every eight sampled rows: let the sample
# grow with very large tables, or leaves get larger than LEAF_ROWS.
SAMPLE_ROWS = 20_000
SEED = 7


@dataclass
class Tree:
    """A complete binary tree; inner node i has the children 2i+1 and 2i+2."""

    depth: int
    directions: np.ndarray  # of each inner node
    splits: np.ndarray


def grow(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Split the sample at medians along random directions."""
    directions = rng.standard_normal(((1 << depth) - 1, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    splits, members = np.zeros(len(directions)), [sample]
    for node, direction in enumerate(directions):
        rows = members[node]
        heights = rows @ direction
        splits[node] = np.median(heights) if len(rows) else 0.0
        members += [rows[heights < splits[node]], rows[heights >= splits[node]]]
    return Tree(depth, directions, splits)


def leaves(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """Leaf of each vector, numbered from 0."""
    node = np.zeros(len(vectors), np.int64)
    for _ in range(tree.depth):
        heights = np.einsum("ij,ij->i", vectors, tree.directions[node])
        node = 2 * node + 1 + (heights >= tree.splits[node])
    return node - len(tree.splits)


def nearest_leaves(forest: list[Tree], query: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The ``n`` leaves (tree, leaf) whose farthest split on the way is nearest."""
    gaps = [tree.directions @ query - tree.splits for tree in forest]
    queue, found = [(0.0, t, 0) for t in range(len(forest))], []
    while queue and len(found) < n:
        farthest, t, node = heapq.heappop(queue)
        while node < len(gaps[t]):
            gap = gaps[t][node]
            near = 2 * node + 1 + (gap >= 0)
            heapq.heappush(queue, (max(farthest, abs(gap)), t, 4 * node + 3 - near))
            node = near
        found.append((t, int(node - len(gaps[t]))))
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of an Arrow list column as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def directed(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of length 1, among which the nearest have the largest cosine."""
    vectors = matrix(column)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosines(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Cosine of every query with every row; a pair's value doesn't depend on the others."""
    lengths = [np.sqrt(np.einsum("ij,ij->i", m, m)) for m in (queries, rows)]
    return np.einsum("id,jd->ij", queries, rows) / (lengths[0][:, None] * lengths[1][None, :])


def nearest(
    table: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    trees: int = TREES, leaf_rows: int = LEAF_ROWS, candidate_share: float = CANDIDATE_SHARE, sample_rows: int = SAMPLE_ROWS,
    first_rows: int = FIRST_ROWS, least_candidates: int = LEAST_CANDIDATES,
) -> DataFrame:
    """The ``k`` nearest other rows found for every query row.

    Returns query_id, rank (from 1), vec_id and score, the cosine.  All rows found
    come from leaves; ``first_rows`` sampled ones only tell which aren't worth reporting.
    """
    rows = table.where(usable(F.col(vector))).select(
        F.col(key).cast("bigint").alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("is_query")
    )
    length = rows.agg(F.mode(F.size("vector"))).first()[0]
    rows = rows.where(F.size("vector") == F.lit(length or 0))
    # One row per distinct vector; more than its k + 1 smallest keys can't be among the nearest.
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        rows.withColumn("place", F.row_number().over(same))
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("keys"))
        .withColumn("first_id", F.get("keys", F.lit(0)))
        .checkpoint()
    )
    queries = rows.where("is_query").join(distinct, "vector").select(F.col("vec_id").alias("query_id"), "first_id").checkpoint()
    sample = distinct.orderBy(F.xxhash64("first_id"), "first_id").limit(sample_rows).select("vector", "keys", "first_id").toArrow()
    n = distinct.count()
    depth = min(n // leaf_rows, sample.num_rows // 8).bit_length()
    rng = np.random.default_rng(SEED)
    forest = [grow(directed(sample.column(0)), depth, rng) for _ in range(trees)] if sample.num_rows else []
    first = matrix(sample.column(0))[:first_rows] if sample.num_rows else np.zeros((0, 0))
    first_leaves = np.array([leaves(tree, first / np.linalg.norm(first, axis=1, keepdims=True)) for tree in forest])
    openings = math.ceil(max(least_candidates, candidate_share * n) * 2**depth / max(n, 1))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = directed(batch.column(0)) if batch.num_rows else None
            for t, tree in enumerate(forest if batch.num_rows else []):
                places = pa.array(leaves(tree, vectors))
                yield _in_leaf(pa.array(np.full(batch.num_rows, t)), places, batch)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = [nearest_leaves(forest, q, openings) for q in directed(batch.column(0))] if batch.num_rows else []
            if opened:
                floors = []
                for found, scores in zip(opened, cosines(matrix(batch.column(0)), first), strict=True):
                    is_open = np.zeros((trees, 1 << depth), bool)
                    is_open[tuple(np.transpose(found))] = True
                    met = scores[np.take_along_axis(is_open, first_leaves, axis=1).any(axis=0)]
                    floors.append(np.partition(met, -k - 1)[-k - 1] if len(met) > k else -2.0)
                batch = batch.append_column("floor", pa.array(floors, pa.float64()))
                asked = np.repeat(np.arange(len(opened)), [len(o) for o in opened])
                places = np.array([place for o in opened for place in o])
                yield _in_leaf(pa.array(places[:, 0]), pa.array(places[:, 1]), batch.take(pa.array(asked)))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if asked.num_rows and held.num_rows:
            rows, keys = matrix(held["vector"]), held["keys"].to_pylist()
            firsts, ids = held["first_id"].to_numpy(), asked["first_id"].to_pylist()
            floors = asked["floor"].to_pylist()
            for start in range(0, asked.num_rows, 256):
                scores = cosines(matrix(asked["vector"].slice(start, 256)), rows)
                part = slice(start, start + 256)
                for query, floor, score in zip(ids[part], floors[part], scores, strict=True):
                    near = np.flatnonzero(score >= floor)
                    for best in near[np.lexsort((firsts[near], -score[near]))[: k + 1]]:
                        found += [(query, other, float(score[best])) for other in keys[best]]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, _FOUND.types, strict=True)], schema=_FOUND)

    dealt = distinct.select("vector", "keys", "first_id")
    schema = dealt.withColumns({"tree": F.lit(0).cast("bigint"), "leaf": F.lit(0).cast("bigint")}).schema
    asking = dealt.join(queries.select("first_id").distinct(), "first_id", "left_semi").select(dealt.columns)
    asking_schema = StructType([*dealt.schema, StructField("floor", DoubleType()), *schema[-2:]])
    found = (
        asking.mapInArrow(ask, asking_schema).groupBy("tree", "leaf")
        .cogroup(dealt.mapInArrow(deal, schema).groupBy("tree", "leaf"))
        .applyInArrow(compare, "first_id bigint, vec_id bigint, score double")
        .groupBy("first_id", "vec_id").agg(F.max("score").alias("score"))
    )
    order = [F.col("score").desc(), F.col("vec_id")]
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("first_id").orderBy(*order))).where(
        F.col("place") <= k + 1
    )
    ranked = queries.join(best, "first_id").where(F.col("query_id") != F.col("vec_id")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    )
    return ranked.where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


_FOUND = pa.schema([("first_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _in_leaf(tree: pa.Array, leaf: pa.Array, batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, tree, leaf], [*batch.schema.names, "tree", "leaf"])

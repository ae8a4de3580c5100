"""Distributed ranking against brute-force answers on small, lopsided input."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from starwright.operators import ranking
from starwright.operators.ranking import group_medians, surrogate_key, tile_of, with_positions, with_tiles


def _rows(seed: int = 7):
    """Groups of very different sizes: one holds a third of the rows, one is
    NULL, some have a single row; values repeat."""
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        if i % 3 == 0:
            g = "hot"
        elif i % 50 == 1:
            g = None
        elif i % 97 == 2:
            g = f"single{i}"
        else:
            g = f"g{rnd.randint(0, 12)}"
        rows.append((g, rnd.randint(0, 40) / 4.0, i))
    return rows


def _frame(spark, rows, parts: int = 7):
    return spark.createDataFrame(rows, "grp string, val double, id int").repartition(parts)


def _expected_positions(rows):
    out = {}
    groups = {}
    for g, v, i in rows:
        groups.setdefault(g, []).append((v, i))
    for g, members in groups.items():
        for pos, (_, i) in enumerate(sorted(members), start=1):
            out[i] = (pos, len(members))
    return out


def test_positions_per_group_match_sorting(spark):
    rows = _rows()
    df = _frame(spark, rows)
    got = with_positions(
        df, [F.col("val").asc(), F.col("id").asc()], group=["grp"], position="pos",
        group_size="n", partitions=5,
    ).select("id", "pos", "n").collect()
    expected = _expected_positions(rows)
    assert len(got) == len(rows)
    assert {r["id"]: (r["pos"], r["n"]) for r in got} == expected


def test_global_positions_are_gap_free(spark):
    rows = _rows(11)
    df = _frame(spark, rows, parts=9)
    got = with_positions(df, [F.col("val").desc(), F.col("id").asc()], position="pos").collect()
    ranked = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert {r["id"]: r["pos"] for r in got} == {r[2]: k for k, r in enumerate(ranked, start=1)}


def test_surrogate_key_is_first_column_and_dense(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "name string")
    out = surrogate_key(df, ["name"], "key")
    assert out.columns == ["key", "name"]
    got = sorted((r["key"], r["name"]) for r in out.collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, None)]


def _ntile(i: int, n: int, tiles: int) -> int:
    """NTILE by its definition: sizes differ by at most one, larger first."""
    q, r = divmod(n, tiles)
    bounds, start = [], 0
    for t in range(tiles):
        size = q + (1 if t < r else 0)
        bounds.append((start, start + size))
        start += size
    for t, (lo, hi) in enumerate(bounds, start=1):
        if lo < i <= hi:
            return t
    raise AssertionError((i, n, tiles))


def test_tile_of_matches_ntile_definition(spark):
    cases = [(i, n, t) for n in (1, 2, 3, 7, 10, 23) for t in (1, 3, 5, 10) for i in range(1, n + 1)]
    df = spark.createDataFrame(cases, "i long, n long, t int")
    for tiles in (1, 3, 5, 10):
        got = df.where(F.col("t") == tiles).select("i", "n", tile_of("i", "n", tiles).alias("tile")).collect()
        for r in got:
            assert r["tile"] == _ntile(r["i"], r["n"], tiles), (r, tiles)


def test_with_tiles_per_group(spark):
    rows = _rows(3)
    df = _frame(spark, rows)
    got = with_tiles(df, [F.col("val").asc(), F.col("id").asc()], 4, "tile", group=["grp"]).collect()
    expected = _expected_positions(rows)
    for r in got:
        pos, n = expected[r["id"]]
        assert r["tile"] == _ntile(pos, n, 4)


def test_group_median_matches_statistics(spark):
    rows = _rows(5) + [("nulls", None, 10_000), ("nulls", 2.0, 10_001)]
    df = _frame(spark, rows)
    got = {r["grp"]: r["val"] for r in group_medians(df, ["grp"], ["val"]).collect()}
    values = {}
    for g, v, _ in rows:
        if v is not None:
            values.setdefault(g, []).append(v)
    assert got.keys() == values.keys()
    for g, vs in values.items():
        assert abs(got[g] - statistics.median(vs)) < 1e-12, g


def test_medians_of_several_columns_with_many_copies(spark):
    rows = [("a", 1.0, -5.0)] * 3000 + [("a", 2.0, 7.0)] * 3000 + [("b", 4.0, None), ("b", 1.0, 3.0)]
    df = spark.createDataFrame(rows, "zip string, lat double, lng double").repartition(4)
    found = {r[0]: tuple(r[1:]) for r in group_medians(df, ["zip"], ["lat", "lng"]).collect()}
    assert found == {"a": (1.5, 1.0), "b": (2.5, 3.0)}


def test_only_values_near_the_middle_are_sorted(spark, monkeypatch):
    rnd, sorted_rows = random.Random(2), []
    rows = [(i % 3, rnd.uniform(-9, 9), rnd.gauss(0, 3)) for i in range(6001)]
    df = spark.createDataFrame(rows, "grp int, a double, b double")

    def watched(near, *args, **kwargs):
        sorted_rows.append(near.count())
        return with_positions(near, *args, **kwargs)

    monkeypatch.setattr(ranking, "with_positions", watched)
    found = {r[0]: tuple(r[1:]) for r in group_medians(df, ["grp"], ["a", "b"], step=0.1).collect()}
    assert found == {g: tuple(statistics.median(r[c] for r in rows if r[0] == g) for c in (1, 2)) for g in range(3)}
    assert len(sorted_rows) == 1 and sorted_rows[0] < 600

"""Each query equals its reference SQL, run in DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from frames import duckdb_rows, mismatches, spark_rows
from starwright import jobs
from starwright.plans.reference_sql import reference_queries

REFERENCE = reference_queries()


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference(spark, data_root, name):
    for folder in _folders(data_root):
        df = getattr(jobs, name)(spark, folder)
        cols, expected = duckdb_rows(REFERENCE[name], folder)
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (name, df.columns, cols)
        bad = mismatches(spark_rows(df), expected)
        assert not bad, (name, folder, bad)

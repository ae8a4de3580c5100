"""Tables stored so that all rows with the same key lie together.

Every table of a store has the same number of buckets.  The key alone decides
a row's bucket, and a bucket is sorted by the key, so Spark joins and groups
the tables by it without moving their rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import pack_id, unpack_id
from starwright.sources import runs

BUCKETS = 32
_LAYOUT = "key string, buckets int"


def store_aligned(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame], key: str, buckets: int = BUCKETS
) -> dict[str, DataFrame]:
    """Store ``tables`` under ``root`` in place of those stored there before; the stored tables.

    Readers find the new tables once all are written.  Choose ``buckets`` so
    that one bucket of the largest table fits a task.
    """
    run_time = runs.utc_now()
    run_id = runs.new_run_id(run_time)

    def write(name: str, df: DataFrame) -> None:
        _write_buckets(df, f"{root}/{run_id}/{name}", _table(root, run_id, name), key, buckets)

    runs.run_concurrently({name: (lambda n=name, df=df: write(n, df)) for name, df in tables.items()})
    spark.createDataFrame([(key, buckets)], _LAYOUT).coalesce(1).write.json(f"{root}/{run_id}/_layout")
    runs.publish(spark, root, run_id, run_time)
    return {name: spark.table(_table(root, run_id, name)) for name in tables}


def write_aligned(df: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> DataFrame:
    """Write one table in buckets to a new folder, and return it read back.

    Only the result knows of the buckets; to other readers the folder is plain Parquet.
    """
    table = _table(path, "", "table")
    _write_buckets(df, path, table, key, buckets)
    stored = df.sparkSession.table(table)
    # The catalogue was needed only to open it. The files stay, as the table has a path of its own.
    df.sparkSession.sql(f"DROP TABLE {table}")
    return stored


def deal_out(df: DataFrame, key: str, buckets: int = BUCKETS) -> DataFrame:
    """The same rows, moved to where ``write_aligned`` and joins with its tables need them.

    Text columns named ``..._id`` are packed on the way, which halves what hex ids take.
    """
    ids = [name for name, kind in df.dtypes if kind == "string" and name.endswith("_id")]
    packed = df.withColumns({name: pack_id(name) for name in ids})
    moved = packed.repartition(buckets, unpack_id(key) if key in ids else F.col(key))
    return moved.withColumns({name: unpack_id(name) for name in ids})


def _write_buckets(df: DataFrame, path: str, table: str, key: str, buckets: int) -> None:
    # One task a bucket, so that each bucket is one sorted file.
    (
        df.repartition(buckets, key)
        .write.format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("compression", "zstd")
        .option("path", path)
        .saveAsTable(table)
    )


def open_aligned(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the store at ``root``, also in a session that did not write it."""
    run_id = runs.current_run(spark, root)
    if run_id is None:
        raise ValueError(f"nothing is stored at {root}")
    table = _table(root, run_id, name)
    if not spark.catalog.tableExists(table):
        path = f"{root}/{run_id}/{name}"
        layout = spark.read.schema(_LAYOUT).json(f"{root}/{run_id}/_layout").first()
        columns = ", ".join(f"`{c.name}` {c.dataType.simpleString()}" for c in spark.read.parquet(path).schema)
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (`{layout['key']}`) "
            f"SORTED BY (`{layout['key']}`) INTO {layout['buckets']} BUCKETS LOCATION '{path}'"
        )
    return spark.table(table)


def bucket_number() -> Column:
    """The bucket in which a stored row lies, from the name of its file."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"_(\d+)(?:\.[^_]*)?$", 1).cast("int")


def _table(root: str, run_id: str, name: str) -> str:
    """Catalogue name of a stored table; each store and run has its own."""
    store = hashlib.sha256(f"{root}/{run_id}".encode()).hexdigest()[:16]
    return f"aligned_{store}_{name}"

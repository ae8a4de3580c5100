"""Run folders and publication.

Every run writes its tables into a folder of its own, ``<root>/<run_id>/...``,
and nothing is ever deleted or overwritten in place.  A run becomes the
current one when a publication record naming it is appended to
``<root>/_published``; readers resolve the latest record.  Because a run is
visible only after everything in it was written, a half-finished or blocked
run never replaces what readers see, and a rerun never mixes with the rows of
an earlier one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "_published"
# Spark jobs submitted at once by ``run_concurrently``.
CONCURRENT_JOBS = 8

T = TypeVar("T")


def new_run_id(run_time: dt.datetime) -> str:
    """Sortable, unique folder name for one run."""
    return f"{run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def utc_now() -> dt.datetime:
    """Current UTC time without zone, truncated to the second."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's shared checkpoint directory.

    Jobs that need somewhere to store intermediate layers or outputs, and
    that were not given an output folder, write here.  The checkpoint
    directory is the cluster's shared folder; it is read from the session
    (``spark.checkpoint.dir``) and never invented.
    """
    return f"{_shared_folder(spark)}/starwright/{purpose}-{uuid.uuid4().hex}"


def _shared_folder(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return base.rstrip("/")


def job_root(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under the shared checkpoint directory where all runs of a job over one source meet."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{_shared_folder(spark)}/starwright/{purpose}-of-{name}"


def write_table(df: DataFrame, path: str) -> None:
    """Write one table as Parquet, compressed by zstd, into a folder that must not exist yet."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def run_concurrently(actions: Mapping[str, Callable[[], T]], jobs: int = CONCURRENT_JOBS) -> dict[str, T]:
    """Run independent Spark actions (table writes) at the same time.

    Spark schedules jobs from several threads side by side, so while one
    write is in its last few tasks the others keep the remaining cores busy;
    on small tables, whose writes are a single task each, this is the
    difference between one busy core and all of them.  Every action is
    waited for; the first failure is raised after all have finished, so no
    write is left running behind the caller.
    """
    if len(actions) <= 1 or jobs <= 1:
        return {name: act() for name, act in actions.items()}
    with ThreadPoolExecutor(max_workers=min(jobs, len(actions))) as pool:
        futures = {name: pool.submit(act) for name, act in actions.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {name: f.result() for name, f in futures.items()}


_RECORD = "run_id string, published_at timestamp_ntz, run_time timestamp_ntz"


def publish(spark: SparkSession, root: str, run_id: str, run_time: dt.datetime | None = None) -> None:
    """Append the publication record that makes ``run_id`` current."""
    # To the microsecond, so that the later of two quick publications wins.
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame([(run_id, now, run_time or now)], _RECORD)
    record.coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{_PUBLISHED}")


def current_run(spark: SparkSession, root: str) -> str | None:
    """Run id of the latest publication under ``root``, or None."""
    record = current_record(spark, root)
    return None if record is None else record["run_id"]


def current_record(spark: SparkSession, root: str) -> Row | None:
    """The latest publication under ``root``, with the time of its run, or None."""
    path = f"{root.rstrip('/')}/{_PUBLISHED}"
    try:
        log = spark.read.schema(_RECORD).json(path)
        return log.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing was published yet

"""The warehouse build: bronze -> silver -> gold -> checks -> gate -> publish.

Layout under a warehouse root (nothing is deleted or overwritten in place)::

    <root>/runs/<run_id>/bronze/<table>       raw rows + _source_file, _loaded_at
    <root>/runs/<run_id>/silver/<table>       the eight silver tables
    <root>/runs/<run_id>/silver/quarantine    the ledger (written first)
    <root>/runs/<run_id>/gold/<table>         the six published gold tables
    <root>/runs/<run_id>/checks               check results (JSON Lines)
    <root>/exports/<run_id>/<table>.parquet   BI exports (only after a pass)
    <root>/reports/<run_id>/<report>.csv      report files (only after a pass)
    <root>/_published                         one record per published run

Each layer is written once and read back from storage by the next, so the
checks and reports never rebuild a layer.  A run becomes visible to readers
only when its publication record is appended, after the gate passed and all
exports and reports were written; a blocked run leaves what readers see
unchanged.  A rerun writes a new run folder, so nothing is appended to or
duplicated in an existing table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.operators.quality import gate
from starwright.operators.quarantine import utc_time
from starwright.plans import gold as gold_plan
from starwright.plans import reports as report_plan
from starwright.plans import silver as silver_plan
from starwright.plans.checks import run_standard_checks
from starwright.sources import runs
from starwright.sources.aligned import deal_out, write_aligned
from starwright.sources.raw import RAW_TABLES, read_raw_tables
from starwright.sources.text_files import read_csv, read_json, write_csv, write_json


# Tables stored in buckets, with the key of their buckets.
BUCKETED_BY = {
    ("silver", "orders"): "order_id",
    ("silver", "order_items"): "order_id",
    ("silver", "payments"): "order_id",
    ("silver", "reviews"): "order_id",
    ("silver", "customers"): "customer_unique_id",
    ("work", "order_measures"): "order_id",
    ("gold", "fact_sales"): "order_id",
    ("gold", "fact_orders"): "order_id",
}


class QualityGateError(RuntimeError):
    """Raised after the check results were saved, when an error check failed."""


def with_lineage(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Raw rows unchanged plus the source file's base name and the load time."""
    return df.withColumns(
        {
            "_source_file": F.col("_metadata.file_name"),
            "_loaded_at": utc_time(loaded_at),
        }
    )


def _count_rows(spark: SparkSession, tables: dict[str, DataFrame], label: str = "table") -> DataFrame:
    """One row per table with its row count, evaluated in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out


def raw_row_counts(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Rows per raw table plus a 'total' row."""
    counts = _count_rows(spark, raw)
    total = counts.agg(F.sum("rows").cast("bigint").alias("rows")).select(
        F.lit("total").alias("table"), "rows"
    )
    return counts.unionByName(total)


@dataclass
class Run:
    """One warehouse run: where it writes and the run time it stamps."""

    spark: SparkSession
    root: str
    run_time: dt.datetime = field(default_factory=runs.utc_now)
    run_id: str = ""

    def __post_init__(self) -> None:
        self.run_time = self.run_time.replace(microsecond=0, tzinfo=None)
        if not self.run_id:
            self.run_id = runs.new_run_id(self.run_time)

    @property
    def folder(self) -> str:
        return f"{self.root.rstrip('/')}/runs/{self.run_id}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.folder}/{layer}/{name}"

    def store(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the run's ``layer.name`` and return it read back.

        Tables that are joined or grouped by order or person are stored by it, so that this doesn't move their rows.
        """
        path = self.path(layer, name)
        if (layer, name) in BUCKETED_BY:
            return write_aligned(df, path, BUCKETED_BY[layer, name])
        runs.write_table(df, path)
        return self.spark.read.parquet(path)

    def store_all(self, layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables of ``layer`` concurrently."""
        return runs.run_concurrently(
            {name: (lambda n=name, df=df: self.store(layer, n, df)) for name, df in tables.items()}
        )

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))


def load_bronze(run: Run, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the nine raw tables unchanged into bronze with lineage columns."""
    return run.store_all("bronze", {name: with_lineage(df, run.run_time) for name, df in raw.items()})


def _without_lineage(df: DataFrame) -> DataFrame:
    return df.drop("_source_file", "_loaded_at")


def build_silver(run: Run, bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the quarantine ledger and the eight silver tables.

    The ledger is complete before any table starts.  Then the orders are
    cleaned and stored once; the other tables use the stored ones and are
    written concurrently.
    """
    raw = {name: _without_lineage(df) for name, df in bronze.items()}
    ledger = silver_plan.quarantine_ledger(raw["shop_orders"], raw["order_payments"], run.run_time)
    first = {"quarantine": run.store("silver", "quarantine", ledger)}
    rejected = silver_plan.rejected_orders(first["quarantine"])
    orders = silver_plan.clean_orders(raw["shop_orders"], rejected)
    first["orders"] = run.store("silver", "orders", deal_out(orders, "order_id"))
    by_order = {name: deal_out(raw[name], "order_id") for name in ("order_items", "order_payments", "order_reviews")}
    rest = silver_plan.silver_tables(raw | by_order, first["orders"])
    rest["customers"] = deal_out(rest["customers"], "customer_unique_id")
    del rest["orders"]
    return first | run.store_all("silver", rest)


def build_gold(
    run: Run,
    silver: dict[str, DataFrame],
    calendar: tuple[dt.date, dt.date] = (gold_plan.CALENDAR_START, gold_plan.CALENDAR_END),
) -> dict[str, DataFrame]:
    """Write the four dimensions (concurrently), then the shared order
    measures (kept outside the published gold folder), then both facts
    (concurrently) built from the stored pieces."""
    s = silver
    stored = run.store_all(
        "gold",
        {
            "dim_customer": gold_plan.dim_customer(s["customers"], s["geolocation"]),
            "dim_seller": gold_plan.dim_seller(s["sellers"], s["geolocation"]),
            "dim_product": gold_plan.dim_product(s["products"]),
            "dim_date": gold_plan.dim_date(run.spark, *calendar),
        },
    )
    measures = run.store(
        "work",
        "order_measures",
        gold_plan.order_measures(
            s["orders"], s["customers"], stored["dim_customer"], s["reviews"], s["payments"], move=deal_out
        ),
    )
    facts = {
        "fact_sales": gold_plan.fact_sales(
            s["order_items"], measures, stored["dim_seller"], stored["dim_product"]
        ),
        "fact_orders": gold_plan.fact_orders(measures, s["order_items"]),
    }
    stored.update(run.store_all("gold", facts))
    return stored


def layer_tables(
    bronze: dict[str, DataFrame], silver: dict[str, DataFrame], gold: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Layer-qualified names ('silver.orders', ...) for the check suite."""
    out = {f"bronze.{k}": v for k, v in bronze.items()}
    out.update({f"silver.{k}": v for k, v in silver.items()})
    out.update({f"gold.{k}": v for k, v in gold.items()})
    return out


def save_check_results(run: Run, results: DataFrame) -> DataFrame:
    """Save the results as JSON Lines and return them read back."""
    path = f"{run.folder}/checks"
    write_json(results.coalesce(1), path)
    return read_json(run.spark, path, _result_struct()).orderBy("check_no")


def _result_struct():
    return T.StructType(
        [
            T.StructField("check_no", T.IntegerType()),
            T.StructField("check", T.StringType()),
            T.StructField("layer", T.StringType()),
            T.StructField("severity", T.StringType()),
            T.StructField("failing_rows", T.LongType()),
            T.StructField("passed", T.BooleanType()),
        ]
    )


def export_gold_tables(run: Run, gold: dict[str, DataFrame]) -> DataFrame:
    """Write each published gold table to ``<table>.parquet`` in this run's
    export folder and count the rows read back."""
    folder = f"{run.root.rstrip('/')}/exports/{run.run_id}"

    def export(name: str) -> DataFrame:
        path = f"{folder}/{name}.parquet"
        runs.write_table(gold[name], path)
        return run.spark.read.parquet(path)

    written = runs.run_concurrently({n: (lambda n=n: export(n)) for n in gold_plan.GOLD_TABLES})
    return _count_rows(run.spark, written)


def publish_reports(
    run: Run,
    gold: dict[str, DataFrame],
    start: dt.date = report_plan.WINDOW_START,
    end: dt.date = report_plan.WINDOW_END,
) -> DataFrame:
    """Write each report as one CSV file (header, quoted where needed, NULL
    empty, rows in report order) and count the data rows read back."""
    folder = f"{run.root.rstrip('/')}/reports/{run.run_id}"

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{name}.csv"
        write_csv(df, path, single_file=True)
        return read_csv(run.spark, path, df.schema)

    reports = report_plan.all_reports(gold, start, end)
    written = runs.run_concurrently({n: (lambda n=n, df=df: write(n, df)) for n, df in reports.items()})
    return _count_rows(run.spark, written, label="report")


@dataclass
class BuildResult:
    run: Run
    checks: DataFrame
    gate: DataFrame
    published: bool


def build_warehouse(
    spark: SparkSession,
    raw_dir: str,
    root: str,
    run_time: dt.datetime | None = None,
    start: dt.date = report_plan.WINDOW_START,
    end: dt.date = report_plan.WINDOW_END,
    calendar: tuple[dt.date, dt.date] = (gold_plan.CALENDAR_START, gold_plan.CALENDAR_END),
    skip_reports: bool = False,
    raise_on_error: bool = True,
) -> BuildResult:
    """Full rebuild from the raw folder.  Returns the 28 check results.

    The check results are saved before the gate decides.  If an error check
    failed, nothing is exported or published and ``QualityGateError`` is
    raised (unless ``raise_on_error`` is false); warnings never block.
    """
    run = Run(spark, root, run_time or runs.utc_now())
    bronze = load_bronze(run, read_raw_tables(spark, raw_dir))
    silver = build_silver(run, bronze)
    gold = build_gold(run, silver, calendar)
    return publish_if_sound(run, bronze, silver, gold, start, end, skip_reports, raise_on_error)


def publish_if_sound(
    run: Run,
    bronze: dict[str, DataFrame],
    silver: dict[str, DataFrame],
    gold: dict[str, DataFrame],
    start: dt.date = report_plan.WINDOW_START,
    end: dt.date = report_plan.WINDOW_END,
    skip_reports: bool = False,
    raise_on_error: bool = True,
) -> BuildResult:
    """Check the layers of a run and save the results; export and publish unless an error check failed."""
    checks = save_check_results(run, run_standard_checks(layer_tables(bronze, silver, gold)))
    decision = gate(checks)
    allowed = bool(decision.first()["publish"])
    if allowed:
        export_gold_tables(run, gold).collect()
        if not skip_reports:
            publish_reports(run, gold, start, end).collect()
        runs.publish(run.spark, run.root, run.run_id, run.run_time)
    elif raise_on_error:
        raise QualityGateError(f"quality gate blocked run {run.run_id}; results in {run.folder}/checks")
    return BuildResult(run, checks, decision, allowed)


def published_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """A table of the currently published run."""
    return spark.read.parquet(f"{root.rstrip('/')}/runs/{_published_run(spark, root)}/{layer}/{name}")


def published_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current export of a gold table."""
    return spark.read.parquet(f"{root.rstrip('/')}/exports/{_published_run(spark, root)}/{name}.parquet")


def published_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a report, as text columns."""
    path = f"{root.rstrip('/')}/reports/{_published_run(spark, root)}/{name}.csv"
    return spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(path)


def current_publication(spark: SparkSession, root: str) -> DataFrame:
    """What BI tools should read now: one row per published export and report.

    ``published_at`` is the time of the run that published it, ``rows`` are
    counted in the files, ``location`` is their path.  Empty before the first
    publication; reports that a run skipped are not listed.
    """
    schema = "kind string, name string, published_at timestamp_ntz, rows bigint, location string"
    record = runs.current_record(spark, root)
    if record is None:
        return spark.createDataFrame([], schema)
    found = []
    for kind, names, read, ending in (
        ("export", gold_plan.GOLD_TABLES, published_export, "parquet"),
        ("report", report_plan.REPORTS, published_report, "csv"),
    ):
        for name in names:
            try:
                rows = read(spark, root, name)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            location = f"{root.rstrip('/')}/{kind}s/{record['run_id']}/{name}.{ending}"
            found.append(
                rows.agg(F.count("*").alias("rows")).select(
                    F.lit(kind).alias("kind"), F.lit(name).alias("name"), utc_time(record["run_time"]).alias("published_at"),
                    "rows", F.lit(location).alias("location"),
                )
            )
    return reduce(DataFrame.unionAll, found)


def _published_run(spark: SparkSession, root: str) -> str:
    run_id = runs.current_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published run under {root}")
    return run_id


# Raw table names, re-exported for callers that iterate over them.
__all__ = [
    "RAW_TABLES",
    "BuildResult",
    "QualityGateError",
    "Run",
    "build_gold",
    "build_silver",
    "build_warehouse",
    "current_publication",
    "export_gold_tables",
    "layer_tables",
    "load_bronze",
    "publish_if_sound",
    "publish_reports",
    "published_export",
    "published_report",
    "published_table",
    "raw_row_counts",
    "save_check_results",
    "with_lineage",
]

"""Ready-to-run jobs: each takes a Spark session and a raw folder.

A raw folder holds the nine marketplace tables as ``<name>.parquet``.  Every
function here reads those tables (or layers Spark derived from them) and
returns a DataFrame; the work grows with the tables.

* Silver and gold tables and their audits are composed straight from the raw
  tables.  Most are lazy; centre points and surrogate keys are sorted and
  checkpointed when the function is called, and only where a result needs them.
* Reports, analyses and checks read the stored layers of one warehouse
  build.  That build runs once per session and raw folder and is written
  under the session's checkpoint directory, so dozens of reports share one
  build instead of each recomputing it.
* Jobs that write layers, exports or report files have one root for each raw
  folder, ``output_root``.  A rerun writes a new run there and then becomes the
  published one, which ``warehouse.published_table``, ``published_export`` and
  ``published_report`` find.  Other outputs (samples, round trips) go into a new
  folder on every call.  All jobs return what they wrote, read back.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from starwright.operators import quarantine as q
from starwright.operators.quality import gate
from starwright.plans import (
    audits,
    buyer_counts,
    buying_patterns,
    change_points,
    delivery,
    demand,
    gold,
    insights,
    order_store,
    places,
    reports,
    sampling,
    silver,
    warehouse,
)
from starwright.plans.checks import run_standard_checks
from starwright.sources import runs
from starwright.sources.raw import raw_version, read_price_list, read_raw_csv_tables, read_raw_table, read_raw_tables
from starwright.sources.schemas import RAW_SCHEMAS
from starwright.sources.text_files import read_csv, read_json, write_csv, write_json
from starwright.streaming import event_sessions as visits
from starwright.streaming.bronze_orders import ingest_available


# ---- shared layers --------------------------------------------------------------------


@dataclass
class StoredLayers:
    run: warehouse.Run
    bronze: dict[str, DataFrame]
    silver: dict[str, DataFrame]
    gold: dict[str, DataFrame]
    checks: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return warehouse.layer_tables(self.bronze, self.silver, self.gold)

    def may_publish(self) -> bool:
        """Whether no error check failed; the checks run once, and their results are kept with the layers."""
        with _LOCK:
            if self.checks is None:
                self.checks = warehouse.save_check_results(self.run, run_standard_checks(self.tables()))
        return bool(gate(self.checks).first()["publish"])


_LAYERS: dict[tuple, StoredLayers] = {}
_LOCK = threading.Lock()


def stored_layers(spark: SparkSession, raw_dir: str) -> StoredLayers:
    """Silver and gold of ``raw_dir``, stored once per session and state of the files; bronze is read from the raw files."""
    key = (spark.sparkContext.applicationId, raw_dir, raw_version(spark, raw_dir))
    with _LOCK:
        if key not in _LAYERS:
            run = warehouse.Run(spark, runs.scratch_root(spark, "layers"))
            # Reports need no copy of the raw tables, which stay as they are for as long as these layers are used.
            bronze = {name: warehouse.with_lineage(df, run.run_time) for name, df in read_raw_tables(spark, raw_dir).items()}
            silver_stored = warehouse.build_silver(run, bronze)
            gold_stored = warehouse.build_gold(run, silver_stored)
            gold_stored["order_measures"] = run.table("work", "order_measures")
            _LAYERS[key] = StoredLayers(run, bronze, silver_stored, gold_stored)
        return _LAYERS[key]


def _gold(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return stored_layers(spark, raw_dir).gold


def _silver_stored(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return stored_layers(spark, raw_dir).silver


def _raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return read_raw_table(spark, raw_dir, name)


def output_root(spark: SparkSession, raw_dir: str, job: str) -> str:
    """Where ``job`` keeps its runs over ``raw_dir``; for the readers of published tables, exports and reports."""
    return runs.job_root(spark, job, raw_dir)


def _new_run(spark: SparkSession, raw_dir: str, job: str) -> warehouse.Run:
    return warehouse.Run(spark, output_root(spark, raw_dir, job))


def _published(run: warehouse.Run, written: DataFrame) -> DataFrame:
    """Make a finished run the current one."""
    runs.publish(run.spark, run.root, run.run_id, run.run_time)
    return written


# ---- bronze and quarantine --------------------------------------------------------------


def load_bronze(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the nine raw tables to bronze, in place of earlier ones; rows per table."""
    run = _new_run(spark, raw_dir, "load_bronze")
    bronze = warehouse.load_bronze(run, read_raw_tables(spark, raw_dir))
    return _published(run, warehouse._count_rows(spark, bronze))


def load_csv_folder(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Write nine tables exported as CSV to bronze, in place of earlier ones; a profile of every column."""
    run = _new_run(spark, csv_dir, "load_csv_folder")
    bronze = warehouse.load_bronze(run, read_raw_csv_tables(spark, csv_dir))
    _published(run, bronze["shop_orders"])
    return audits.column_profile({name: df.drop("_source_file", "_loaded_at") for name, df in bronze.items()})


def raw_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse.raw_row_counts(spark, read_raw_tables(spark, raw_dir))


def quarantine_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.quarantine_orders(_raw(spark, raw_dir, "shop_orders"), runs.utc_now())


def quarantine_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.quarantine_payments(_raw(spark, raw_dir, "order_payments"), runs.utc_now())


def quarantine_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.quarantine_ledger(
        _raw(spark, raw_dir, "shop_orders"), _raw(spark, raw_dir, "order_payments"), runs.utc_now()
    )


def quarantine_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return q.summary(quarantine_ledger(spark, raw_dir))


# ---- silver tables ------------------------------------------------------------------------


def clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.clean_orders(_raw(spark, raw_dir, "shop_orders"))


def clean_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.clean_order_items(_raw(spark, raw_dir, "order_items"), clean_orders(spark, raw_dir))


def clean_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.clean_payments(_raw(spark, raw_dir, "order_payments"), clean_orders(spark, raw_dir))


def latest_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.latest_review(_raw(spark, raw_dir, "order_reviews"), clean_orders(spark, raw_dir))


def clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.clean_products(
        _raw(spark, raw_dir, "products"), _raw(spark, raw_dir, "category_translation")
    )


def zip_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.zip_centroids(_raw(spark, raw_dir, "geolocation"))


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.clean_customers(_raw(spark, raw_dir, "customers"))


def clean_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return silver.clean_sellers(_raw(spark, raw_dir, "sellers"))


def build_silver(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write bronze and silver, in place of earlier ones; rows per written silver table."""
    run = _new_run(spark, raw_dir, "build_silver")
    bronze = warehouse.load_bronze(run, read_raw_tables(spark, raw_dir))
    return _published(run, warehouse._count_rows(spark, warehouse.build_silver(run, bronze)))


# ---- silver audits ------------------------------------------------------------------------


def duplicate_order_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.duplicate_order_keys(clean_orders(spark, raw_dir))


def orders_missing_purchase_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.orders_missing_purchase_time(clean_orders(spark, raw_dir))


def unaccepted_statuses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.unaccepted_statuses(clean_orders(spark, raw_dir))


def out_of_box_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.out_of_box_points(_raw(spark, raw_dir, "geolocation"))


def delivered_before_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.delivered_before_purchase(clean_orders(spark, raw_dir))


def delivered_without_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.delivered_without_date(_raw(spark, raw_dir, "shop_orders"))


def zips_without_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    located = silver.points_in_box(_raw(spark, raw_dir, "geolocation"))
    return audits.zips_without_location(clean_customers(spark, raw_dir), located)


def seller_zips_without_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    located = silver.points_in_box(_raw(spark, raw_dir, "geolocation"))
    return audits.seller_zips_without_location(clean_sellers(spark, raw_dir), located)


def duplicate_review_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.duplicate_review_ids(_raw(spark, raw_dir, "order_reviews"))


def untranslated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.untranslated_categories(
        _raw(spark, raw_dir, "products"), _raw(spark, raw_dir, "category_translation")
    )


def city_spelling_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.city_spelling_variants(_raw(spark, raw_dir, "customers"))


def duplicate_location_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.duplicate_location_points(_raw(spark, raw_dir, "geolocation"))


def multi_review_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.multi_review_orders(_raw(spark, raw_dir, "order_reviews"), latest_review(spark, raw_dir))


def product_catalog_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.product_catalog_gaps(clean_products(spark, raw_dir))


# ---- gold tables --------------------------------------------------------------------------


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.dim_customer(clean_customers(spark, raw_dir), zip_centroids(spark, raw_dir))


def dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.dim_seller(clean_sellers(spark, raw_dir), zip_centroids(spark, raw_dir))


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.dim_product(clean_products(spark, raw_dir))


def payment_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.payment_rollup(clean_payments(spark, raw_dir))


def order_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    customers = clean_customers(spark, raw_dir)
    return gold.order_measures(
        clean_orders(spark, raw_dir),
        customers,
        gold.customer_keys(customers),
        latest_review(spark, raw_dir),
        clean_payments(spark, raw_dir),
    )


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.fact_sales(
        clean_order_items(spark, raw_dir),
        order_measures(spark, raw_dir),
        gold.seller_keys(clean_sellers(spark, raw_dir)),
        dim_product(spark, raw_dir),
    )


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.fact_orders(order_measures(spark, raw_dir), clean_order_items(spark, raw_dir))


def customer_zip_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    customers = clean_customers(spark, raw_dir)
    return audits.customer_zip_changes(customers, gold.people(customers))


def build_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write bronze, silver and gold, in place of earlier ones; rows per published gold table."""
    run = _new_run(spark, raw_dir, "build_gold")
    bronze = warehouse.load_bronze(run, read_raw_tables(spark, raw_dir))
    stored = warehouse.build_gold(run, warehouse.build_silver(run, bronze))
    return _published(run, warehouse._count_rows(spark, {k: stored[k] for k in gold.GOLD_TABLES}))


# ---- reports ------------------------------------------------------------------------------


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return reports.monthly_revenue(g["fact_sales"], g["dim_date"])


def category_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return reports.category_performance(g["fact_sales"], g["dim_product"])


def delivery_vs_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.delivery_vs_review(_gold(spark, raw_dir)["fact_orders"])


def customer_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customer_retention(_gold(spark, raw_dir)["fact_orders"])


def rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.rfm_segments(_gold(spark, raw_dir)["fact_orders"])


def state_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return reports.state_delivery(g["fact_orders"], g["dim_customer"])


def seller_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.seller_concentration(_gold(spark, raw_dir)["fact_sales"])


def payment_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.payment_mix(_gold(spark, raw_dir)["fact_orders"])


def headline_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.headline_kpis(_gold(spark, raw_dir)["fact_orders"])


def repeat_customer_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.repeat_customer_rate(_gold(spark, raw_dir)["fact_orders"])


def state_geo_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return reports.state_geo_summary(g["fact_orders"], g["dim_customer"])


# ---- further analyses ---------------------------------------------------------------------


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.customer_rfm_scores(_gold(spark, raw_dir)["fact_orders"])


def cohort_retention_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.cohort_retention_curve(_gold(spark, raw_dir)["fact_orders"])


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return insights.seller_scorecard(g["fact_sales"], g["dim_seller"])


def category_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return insights.category_monthly_revenue(g["fact_sales"], g["dim_date"], g["dim_product"])


def state_to_state_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return insights.state_to_state_flow(g["fact_sales"], g["dim_seller"], g["dim_customer"])


def seller_customer_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return insights.seller_customer_distance(g["fact_sales"], g["dim_seller"], g["dim_customer"])


def weekday_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return insights.weekday_revenue(g["fact_sales"], g["dim_date"])


def freight_share_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return insights.freight_share_by_category(g["fact_sales"], g["dim_product"])


def seller_retention_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.seller_retention_curve(_gold(spark, raw_dir)["fact_sales"])


def category_review_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return insights.category_review_trend(g["fact_sales"], g["dim_date"], g["dim_product"])


def late_delivery_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return insights.late_delivery_drivers(
        g["fact_orders"], g["fact_sales"], g["dim_seller"], g["dim_customer"]
    )


def basket_size_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.basket_size_mix(_gold(spark, raw_dir)["fact_orders"])


def order_status_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.order_status_funnel(_gold(spark, raw_dir)["fact_orders"])


def monthly_delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.monthly_delivery_performance(_gold(spark, raw_dir)["fact_orders"])


def repeat_purchase_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.repeat_purchase_gaps(_gold(spark, raw_dir)["fact_orders"])


def top_sellers_per_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return insights.top_sellers_per_state(g["fact_sales"], g["dim_seller"])


def review_response_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.review_response_times(_silver_stored(spark, raw_dir)["reviews"])


def installment_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return insights.installment_profile(_silver_stored(spark, raw_dir)["payments"])


# ---- buying patterns ----------------------------------------------------------------------


def customer_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return buying_patterns.customer_address_history(clean_orders(spark, raw_dir), clean_customers(spark, raw_dir))


def sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return buying_patterns.sales_cube(g["fact_sales"], g["dim_customer"], g["dim_product"])


def product_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return buying_patterns.product_affinity(clean_order_items(spark, raw_dir), clean_orders(spark, raw_dir))


def complaint_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    return buying_patterns.complaint_words(latest_review(spark, raw_dir))


def catalogue_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return buying_patterns.catalogue_growth(clean_products(spark, raw_dir), read_price_list(spark, raw_dir))


def price_realisation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return buying_patterns.price_realisation(
        clean_order_items(spark, raw_dir), clean_orders(spark, raw_dir), read_price_list(spark, raw_dir)
    )


def distinct_customer_sketches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store daily summaries of buyers in a new folder; distinct buyers of the last 7, 30 and 90 days on every date."""
    g = _gold(spark, raw_dir)
    summaries = buyer_counts.daily_buyers(g["fact_sales"], g["dim_customer"], g["dim_product"])
    return buyer_counts.distinct_buyers(buyer_counts.add_days(summaries, runs.scratch_root(spark, "daily-buyers")))


def revenue_change_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return change_points.revenue_change_points(g["fact_sales"], g["dim_product"])


# ---- deliveries and places -----------------------------------------------------------------


def late_delivery_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _silver_stored(spark, raw_dir)
    tables = ("orders", "customers", "order_items", "products", "sellers", "geolocation")
    return delivery.late_delivery_risk(delivery.placed_orders(*[s[name] for name in tables]))


def demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return demand.demand_forecast(demand.weekly_demand(g["fact_sales"], g["dim_customer"], g["dim_product"]))


def delivery_time_survival(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return delivery.delivery_time_survival(g["fact_orders"], g["dim_customer"])


def distribution_centres(spark: SparkSession, raw_dir: str) -> DataFrame:
    demand = places.demand_by_zip(clean_orders(spark, raw_dir), clean_customers(spark, raw_dir), zip_centroids(spark, raw_dir))
    return places.distribution_centres(demand)


def nearest_seller_by_zip(spark: SparkSession, raw_dir: str) -> DataFrame:
    return places.nearest_seller_by_zip(
        clean_customers(spark, raw_dir), clean_sellers(spark, raw_dir), zip_centroids(spark, raw_dir)
    )


# ---- checks and reconciliation -----------------------------------------------------------


def run_quality_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return run_standard_checks(stored_layers(spark, raw_dir).tables())


def quality_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Save the check results, then fail if an error check did; else the summary."""
    run = warehouse.Run(spark, runs.scratch_root(spark, "checks"))
    decision = gate(warehouse.save_check_results(run, run_quality_checks(spark, raw_dir)))
    if not decision.first()["publish"]:
        raise warehouse.QualityGateError(f"an error check failed; results in {run.folder}/checks")
    return decision


def orphan_fact_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    g = _gold(spark, raw_dir)
    return audits.orphan_fact_keys(g["fact_sales"], g)


def orders_missing_from_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = stored_layers(spark, raw_dir)
    return audits.orders_missing_from_facts(layers.silver["orders"], layers.gold["fact_orders"])


def price_total_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = stored_layers(spark, raw_dir)
    return audits.price_total_reconciliation(layers.silver["order_items"], layers.gold["fact_sales"])


def order_count_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = stored_layers(spark, raw_dir)
    return audits.order_count_reconciliation(
        layers.bronze["shop_orders"], layers.silver["orders"], layers.silver["quarantine"]
    )


def payment_mismatch_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return audits.payment_mismatch_orders(_gold(spark, raw_dir)["fact_orders"])


def quality_results_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Save the check results as JSON Lines in a new folder and read them back."""
    path = runs.scratch_root(spark, "checks-json")
    write_json(run_quality_checks(spark, raw_dir).coalesce(1), path)
    return read_json(spark, path, warehouse._result_struct())


# ---- the full build and publishing --------------------------------------------------------


def build_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full rebuild in place of the published one; returns the 28 check results.

    Raises ``QualityGateError`` (after saving the results) when an error
    check fails, in which case nothing is exported or published.
    """
    result = warehouse.build_warehouse(spark, raw_dir, output_root(spark, raw_dir, "build_warehouse"))
    return result.checks


def export_gold_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the gold tables of a passing build; nothing when the gate blocks."""
    layers = stored_layers(spark, raw_dir)
    if not layers.may_publish():
        raise warehouse.QualityGateError("quality gate blocked the export")
    run = _new_run(spark, raw_dir, "export_gold_tables")
    return _published(run, warehouse.export_gold_tables(run, layers.gold))


def publish_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the eight report CSV files of a passing build; rows per report."""
    layers = stored_layers(spark, raw_dir)
    if not layers.may_publish():
        raise warehouse.QualityGateError("quality gate blocked the reports")
    run = _new_run(spark, raw_dir, "publish_reports")
    return _published(run, warehouse.publish_reports(run, layers.gold))


def order_aligned_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the order-level tables by order, in place of earlier ones; where each order's rows lie."""
    layers = stored_layers(spark, raw_dir)
    root = output_root(spark, raw_dir, "order_aligned_store")
    return order_store.order_places(order_store.store_orders(spark, root, layers.silver, layers.gold))


def raw_csv_round_trip(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write raw reviews as CSV into a new folder and read them back by header name."""
    path = runs.scratch_root(spark, "reviews-csv")
    write_csv(_raw(spark, raw_dir, "order_reviews"), path)
    return read_csv(spark, path, RAW_SCHEMAS["order_reviews"])


def bronze_orders_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest the raw order files as a stream, file by file, into a new bronze folder."""
    root = runs.scratch_root(spark, "order-stream")
    return ingest_available(
        spark, raw_dir, f"{root}/bronze_orders", f"{root}/_checkpoint", pattern="shop_orders*.parquet", files_per_batch=1
    )


def event_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest the event files as a stream into a new folder; the visits they make up."""
    root = runs.scratch_root(spark, "event-stream")
    # A pattern finds the events whether they are one file or a folder of files.
    source = f"{raw_dir.rstrip('/')}/events.parquet*"
    return visits.sessions(visits.ingest_events(spark, source, f"{root}/events", f"{root}/_checkpoint"))


# ---- sampling -----------------------------------------------------------------------------


def sample_order_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sampling.sample_order_keys(_raw(spark, raw_dir, "shop_orders"))


def problem_order_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, raw_dir)
    return sampling.problem_order_keys(raw["shop_orders"], raw["order_payments"], raw["order_reviews"])


def _problem_subset(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    raw = read_raw_tables(spark, raw_dir)
    keys = sampling.problem_order_keys(raw["shop_orders"], raw["order_payments"], raw["order_reviews"])
    return sampling.related_subset(raw, keys)


def related_subset(spark: SparkSession, raw_dir: str) -> DataFrame:
    return warehouse._count_rows(spark, _problem_subset(spark, raw_dir))


def capped_zip_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    subset = _problem_subset(spark, raw_dir)
    return sampling.capped_zip_points(
        _raw(spark, raw_dir, "geolocation"), subset["customers"], subset["sellers"]
    )


def cut_consistent_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the sample as nine CSV folders and count the rows read back."""
    folder = runs.scratch_root(spark, "sample")

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{name}.csv"
        write_csv(df, path)
        return read_csv(spark, path, RAW_SCHEMAS[name])

    sample = sampling.consistent_sample(read_raw_tables(spark, raw_dir))
    written = runs.run_concurrently({n: (lambda n=n, df=df: write(n, df)) for n, df in sample.items()})
    return warehouse._count_rows(spark, written)


# ---- flagship -----------------------------------------------------------------------------


def flagship(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue, the headline report of the warehouse."""
    return monthly_revenue(spark, raw_dir)


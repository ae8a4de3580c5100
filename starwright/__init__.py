"""starwright: a Spark-native marketplace warehouse.

Raw marketplace exports go in; a checked star schema, a quarantine ledger,
data-quality results and business reports come out.  Every step is a
DataFrame-to-DataFrame function, so Catalyst plans the whole build and the
same code runs on a laptop or a large cluster.

Sub-packages:

* ``functions`` - column expressions (text normalisation, calendar keys,
  exact rounding) shared by the jobs.
* ``sources`` - declared raw schemas, readers and writers for Parquet, CSV
  and JSON, and the run-folder layout used to publish outputs.
* ``operators`` - reusable, table-agnostic operators: distributed ranking,
  n-tiles and medians, rule-based quarantine, data-quality checks and
  referentially consistent subsetting.
* ``plans`` - the marketplace model: silver cleaning, the gold star schema,
  the standard check suite, reports, audits and the warehouse build.
* ``streaming`` - incremental ingestion of raw order files into bronze.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""churnlake: subscription-churn analytics on Spark.

The package turns four raw tables of a music-streaming service (members,
transactions, daily listening logs and churn labels) into clean tables,
per-user features, a training matrix, trained churn models and the
profiling reports an analyst needs along the way.  Every job is a Spark
DataFrame plan; only small, bounded results (scalar thresholds, metric
rows) ever reach the Spark driver.

Layout:
  sources/    declared schemas, raw readers, ingestion with quarantine,
              the store of results, id encoding, extracts and incremental merges
  functions/  column-expression helpers (dates, binning, safe ratios,
              exact quantiles, seeded ranking)
  operators/  DataFrame -> DataFrame building blocks (cleaning, windows,
              features, profiling, sampling, scaling, metrics, models)
  plans/      named jobs: ``job(spark, data_dir) -> DataFrame`` reading the
              raw tables from ``data_dir``
  streaming/  Structured Streaming ingestion and daily totals
"""

__version__ = "0.3.1"

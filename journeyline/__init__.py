"""journeyline: storefront growth analytics on Spark DataFrames.

The library turns raw web-tracking events and outbound-campaign tables into
deduplicated orders, monthly revenue, sessionized pre-purchase journeys,
U-shaped multi-touch revenue attribution with reconciliation, campaign
efficiency metrics and market sizing.

Layout:

- ``functions``: column expressions (store names, traffic sources, month
  labels, money rounding, report formats).
- ``sources``: readers and writers (declared-schema scans, raw CSV exports,
  JSON lines, a versioned named-table store, JDBC).
- ``operators``: lazy ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs of ``(spark, data_dir)`` that read the tables and compose
  operators into the published results.
- ``streaming``: Structured Streaming and batch-merge jobs.
"""

__version__ = "0.1.0"

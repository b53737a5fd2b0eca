"""Incremental jobs: event ingestion, keyed order tables and batch-by-batch merges.

- ``ingest``: land tracker deliveries into the event table, exactly once.
- ``orders``: keep the order list and the monthly report current as events stream.
- ``merge``: merge event deliveries day by day into a table keyed by event id.
- ``attribution``: keep the top-sources attribution report current, late touches included.
- ``visits``: keep all visits current, late events included.
- ``batches``: rows partitioned by micro-batch, which the jobs above write.
"""

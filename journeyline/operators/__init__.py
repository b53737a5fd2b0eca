"""Lazy ``DataFrame -> DataFrame`` building blocks.

- ``orders``: conversion rows, deduplication, monthly revenue.
- ``journeys``: lookback touches, sessions and journey summaries.
- ``attribution``: U-shaped credits, source rankings and reports.
- ``campaigns`` and ``market``: outbound KPIs, chart zones and sizing.
- ``events``: event-log views and audits.
- ``reporting``: display strings for report values.
"""

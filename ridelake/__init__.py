"""ridelake: PySpark jobs for the ride and delivery order exports of an
electric-motorbike service.

The library turns folders of messy CSV exports into typed raw tables, builds an
order fact table for the service region and computes daily operating KPIs and
dashboard reports from it. Every step is a function from DataFrames to
DataFrames built on Spark's built-in operators, so Catalyst plans the work and
it scales with the cluster.

Sub-packages:

* ``functions``  column expressions: text and amount cleaning, time parsing,
  region rules, compact labels.
* ``sources``    CSV folder scans, table writes with atomic replacement,
  JSON Lines hand-off and export table readers.
* ``operators``  deduplication, ranking, merges and data checks.
* ``plans``      the models (staged tables, order fact), KPIs, reports,
  data-quality jobs and analytics.
* ``streaming``  Structured Streaming versions of the loads and KPIs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

"""caskline: wholesale liquor sales analytics on Spark.

The package turns raw invoice lines into a cleaned, standardized sales fact,
monthly marts for categories, vendors and counties, a store mart with churn
stages, dashboard analyses and data-quality checks.  Every step is a function
from DataFrame to DataFrame, so Catalyst plans whole pipelines at once.

Layout:

- ``functions``  Column expressions: Unicode trimming, lenient casts, name keys.
- ``sources``    Reading the raw tables, feed pages, landing and count ledgers.
- ``operators``  Staging, standardization, history, incremental merges,
                 checks, profiling and segmentation.
- ``plans``      The fact, the marts and the dashboard analyses built on them.
- ``streaming``  Structured Streaming versions of landing and daily revenue.
- ``jobs``       One entry point per named job, taking ``(spark, source_dir)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

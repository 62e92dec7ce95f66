"""lendscope: loan application scoring and decisioning on Apache Spark.

The library is a set of lazy DataFrame transformations (cleaning, features,
batch-relative risk scoring, outlier flags, approval decisions), the reports
built on them, readers and writers for the application feeds, incremental and
streaming decisioning, and learned default models.  Query-level jobs that read
a folder of Parquet tables live in :mod:`lendscope.plans.jobs`.
"""

__all__ = ["schema", "policy"]

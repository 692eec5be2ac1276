"""orderflow: data-quality diagnosis and process analytics for order-to-cash tables on Spark.

Every analysis is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scan and fuse the measures of one query into a single aggregate.
Only the writers in :mod:`orderflow.sources` trigger Spark actions.
"""

__version__ = "0.1.0"

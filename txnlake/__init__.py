"""txnlake: a Spark-native payments ingest and dashboard engine.

CSV micro-batches of card payments land in a folder. The loader appends their
rows to an append-only RAW table and logs every file it loads; SILVER keeps the
most recently ingested version of every transaction; GOLD aggregates SILVER for
a live dashboard; health queries watch the loader. Everything is expressed as
DataFrame and Spark SQL operations so Catalyst plans and Spark distributes it.
"""

__version__ = "0.1.0"

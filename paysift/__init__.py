"""paysift: card-payment screening and transaction analytics on Spark.

Payments arrive as JSON messages. They are checked against a country deny-list
and a card registry, each verdict is recorded in a log partitioned by day, and
the log feeds daily reports. Every step is a DataFrame or Structured Streaming
plan, so the same functions run on a laptop and on a cluster.

Layout:

* ``paysift.sources``   - reading and writing the tables: registry, messages,
  transaction log, stored summaries.
* ``paysift.functions`` - column expressions shared by the operators
  (timestamp parsing, verdict flags, JSON encoding, format checks).
* ``paysift.operators`` - ``DataFrame -> DataFrame`` transformations:
  screening, log filters, daily summaries, reports and audits.
* ``paysift.plans``     - runnable jobs of the form ``job(spark, data_dir)`` that
  read the tables from a folder and return one result DataFrame.
* ``paysift.streaming`` - the same logic as checkpointed Structured Streaming
  queries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

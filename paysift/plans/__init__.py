"""Runnable jobs: ``job(spark, data_dir, ...)`` reads the tables of a data folder
(``<data_dir>/<table>.parquet``) and returns one result DataFrame.

Jobs that must leave tables behind (log, summary, snapshots, quarantine) write
them under a fresh folder inside ``spark.checkpoint.dir`` and return what they
read back, so the result is what a later reader would see.
"""

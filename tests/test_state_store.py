"""Keyed streams start in a session that leaves Spark's default state store. All messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from paysift.session import STATE_STORE
from paysift.streaming.changing_registry import CardAtTheTime
from paysift.streaming.deliveries import NewRecords

ONCE = {"availableNow": True}
DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
PAYMENT = {"date": "2025/03/03 10:00:00", "ID": "t", "country": "FRA", "name": "Ann", "number": "1", "CVC": "007", "expire": "01/27"}


@pytest.fixture()
def default_store(spark):
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, DEFAULT_STORE)
    yield
    assert spark.conf.get(STATE_STORE) == DEFAULT_STORE
    spark.conf.set(STATE_STORE, before)


def landed(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
    return spark.readStream.schema(schema).parquet(path)


@pytest.mark.parametrize("processor", [CardAtTheTime, NewRecords])
def test_processors_load_where_the_library_is_missing(scratch, processor):
    load = "import sys; from pyspark import cloudpickle; print(type(cloudpickle.load(sys.stdin.buffer)).__name__, 'paysift' in sys.modules)"
    plain = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", load], input=cloudpickle.dumps(processor()), capture_output=True, cwd=scratch, env=plain)
    assert done.stdout.decode().split() == [processor.__name__, "False"], done.stderr.decode()

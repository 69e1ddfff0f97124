"""Larger tables are shuffled into more tasks, so that no task's memory grows with the table."""

import datetime as dt
import os

import pytest

from tillcast import session
from tillcast.sources.tables import read_table


@pytest.fixture
def conf(spark):
    """The session's settings, put back after the test."""
    names = (session.PARTITIONS_CONF, session.TASK_BYTES_CONF, session.SCAN_BYTES_CONF)
    before = {name: spark.conf.get(name, None) for name in names}
    yield spark.conf
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_shuffle_partitions_grow_with_the_table(spark, conf, tmp_path, monkeypatch):
    spark.range(1000).write.parquet(f"{tmp_path}/numbers.parquet")
    size = sum(f.stat().st_size for f in (tmp_path / "numbers.parquet").glob("*.parquet"))
    conf.set(session.PARTITIONS_CONF, 3)
    assert read_table(spark, str(tmp_path), "numbers").count() == 1000
    assert int(conf.get(session.PARTITIONS_CONF)) == 3  # enough for a small table
    monkeypatch.setattr(session, "TABLE_BYTES", size // 20)
    read_table(spark, str(tmp_path), "numbers")
    assert int(conf.get(session.PARTITIONS_CONF)) >= 20


def test_task_sizes_that_the_session_was_given_stay(spark, conf):
    conf.set(session.TASK_BYTES_CONF, "3m")
    conf.unset(session.SCAN_BYTES_CONF)
    session.size_shuffles(spark, 1)
    assert conf.get(session.TASK_BYTES_CONF) == "3m"
    assert conf.get(session.SCAN_BYTES_CONF) == session.SCAN_BYTES

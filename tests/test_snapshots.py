"""Snapshot tables across failed writes and rival writers, and the sample history kept in one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dustcast.operators.dedup import current_samples
from dustcast.plans.sample_history import HISTORY_SCHEMA, VALUES, as_known_at, update_history
from dustcast.sources.snapshots import SnapshotTable
from dustcast.sources.tables import SCHEMAS

SCHEMA = T.StructType([T.StructField("id", T.LongType())])


def ids(table: SnapshotTable, version: int | None = None) -> list[int]:
    return sorted(r.id for r in table.read(version).collect())


def test_replace_append_and_compact(spark, scratch):
    table = SnapshotTable(spark, str(scratch / "t"), SCHEMA)
    assert table.version() == 0 and ids(table) == []
    table.replace(spark.range(3))
    table.append(spark.range(10, 12))
    assert ids(table) == [0, 1, 2, 10, 11]
    table.compact()
    assert ids(table) == [0, 1, 2, 10, 11] and len(table._folders(table.version())) == 1
    table.replace(table.read().where("id > 5"))
    assert ids(table) == [10, 11] and ids(table, 1) == [0, 1, 2]


def test_failed_writes_leave_the_old_rows(spark, scratch):
    table = SnapshotTable(spark, str(scratch / "t"), SCHEMA)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made to fail")).cast("long")).otherwise(F.col("id")).alias("id")))
    assert ids(table) == [0, 1, 2]
    (scratch / "t" / "versions" / "000000000002.json").write_text('{"fold')  # a manifest cut off by a crash, made up for the test
    assert ids(table) == [0, 1, 2]
    table.append(spark.range(7, 8))
    assert ids(table) == [0, 1, 2, 7] and table.version() == 3


def test_rival_writer_fails(spark, scratch):
    first, second = (SnapshotTable(spark, str(scratch / "t"), SCHEMA) for _ in range(2))
    first.replace(spark.range(1))
    seen = second._numbers()
    second._numbers = lambda: seen  # started before the next write
    first.append(spark.range(1, 2))
    with pytest.raises(Exception, match="exists"):
        second.append(spark.range(2, 3))
    assert ids(first) == [0, 1]


def test_history_follows_loads(spark, scratch):
    day = lambda n: dt.datetime(2023, 1, n)
    nan = float("nan")
    loads = [(1, False, 5.0, None, "A", day(1)), (1, False, 5.0, None, "A", day(2)), (1, False, 6.0, None, "A", day(3)),
             (1, False, 5.0, None, "A", day(4)), (2, None, nan, None, None, day(1)), (2, None, nan, None, None, day(3)),
             (2, None, nan, None, None, day(3))]
    samples = spark.createDataFrame(loads, SCHEMAS["dust_samples"])
    table = SnapshotTable(spark, str(scratch / "history"), HISTORY_SCHEMA)
    assert update_history(table, samples.where(F.col("loaded_at") < F.lit(day(3))))
    assert update_history(table, samples) and not update_history(table, samples)
    got = [(r.sample_id, r.version, r.valid_from, r.valid_to) for r in table.read().orderBy("sample_id", "version").collect()]
    assert got == [(1, 1, day(1), day(3)), (1, 2, day(3), day(4)), (1, 3, day(4), None), (2, 1, day(1), None)]
    for n in range(1, 5):
        known = current_samples(samples.where(F.col("loaded_at") <= F.lit(day(n)))).select("sample_id", *VALUES)
        then = as_known_at(table.read(), day(n)).select("sample_id", *VALUES)
        assert then.count() == known.count() and known.subtract(then).isEmpty()

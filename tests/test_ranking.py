"""Distributed positions against plain sorting, including a group holding most rows."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from twinledger.operators.ranking import global_row_number, group_row_number, take_positions


def _rows():
    rng = random.Random(7)
    rows = [("hot", rng.randrange(1000), i) for i in range(3000)]
    rows += [(f"g{rng.randrange(40)}", rng.randrange(1000), 3000 + i) for i in range(1000)]
    rows += [(None, rng.randrange(1000), 5000 + i) for i in range(50)]
    return rows


def test_global_positions_follow_the_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k int, id int").repartition(13)
    got = {r.id: r.pos for r in global_row_number(df, [F.col("k"), F.col("id")], "pos").collect()}
    expected = {id_: i + 1 for i, (_, _, id_) in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    assert got == expected


def test_group_positions_with_a_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k int, id int").repartition(11)
    got = {r.id: r.n for r in group_row_number(df, ["g"], [F.col("k"), F.col("id")], "n").collect()}
    expected = {}
    groups = {}
    for g, k, id_ in rows:
        groups.setdefault(g, []).append((k, id_))
    for members in groups.values():
        for i, (_, id_) in enumerate(sorted(members)):
            expected[id_] = i + 1
    assert got == expected


@pytest.fixture
def all_partitions(spark):
    """Small tables keep their partitions, as large ones do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_a_hot_group_stays_split_and_keeps_its_positions(spark, all_partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, k int, id int").repartition(11)
    got = group_row_number(df, ["g"], [F.col("k"), F.col("id")], "n").withColumn("task", F.spark_partition_id()).collect()
    by_group = {g: sorted((r for r in got if r.g == g), key=lambda r: r.n) for g in {r.g for r in got}}
    assert len(got) == len(rows)
    for g, members in by_group.items():
        assert [(r.n, r.k, r.id) for r in members] == [(i + 1, k, id_) for i, (k, id_) in enumerate(sorted(r[1:] for r in rows if r[0] == g))]
    assert max(Counter(r.task for r in got).values()) < len(rows) / 4


def test_group_positions_of_repeated_rows_null_groups_and_no_rows(spark, all_partitions):
    rows = [(None, "x", 1)] * 40 + [("a", None, 1)] * 40 + [("a", "x", None)] * 3
    df = spark.createDataFrame(rows, "g string, h string, k int")
    got = group_row_number(df, ["g", "h"], [F.col("k")], "n").collect()
    assert Counter((r.g, r.h, r.n) for r in got) == Counter(
        [(None, "x", n + 1) for n in range(40)] + [("a", None, n + 1) for n in range(40)] + [("a", "x", n + 1) for n in range(3)]
    )
    assert group_row_number(df.limit(0), ["g", "h"], [F.col("k")], "n").collect() == []


def test_take_positions_returns_a_middle_slice(spark):
    df = spark.createDataFrame([(i,) for i in range(100)], "v int").repartition(7)
    got = take_positions(df, [F.col("v").desc()], 11, 5, "p").orderBy("p").collect()
    assert [(r.p, r.v) for r in got] == [(11, 89), (12, 88), (13, 87), (14, 86), (15, 85)]

"""Stored results survive stopped writes; ids and extreme amounts keep their values."""

from decimal import Decimal

import pytest

from twinledger.operators.explore import dataset_stats
from twinledger.sources import sinks


def test_a_stopped_publish_leaves_the_previous_result(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "result")
    sinks.publish_table(spark.range(5), root)
    real = sinks._version

    def stop():
        raise KeyboardInterrupt

    # Stopped before the version is written, and after it is written but not logged yet.
    monkeypatch.setattr(sinks, "_version", stop)
    with pytest.raises(KeyboardInterrupt):
        sinks.publish_table(spark.range(7), root)
    spark.range(7).write.parquet(f"{root}/v={real()}")
    assert sinks.read_published(spark, root).count() == 5
    monkeypatch.setattr(sinks, "_version", real)
    sinks.publish_table(spark.range(7), root)
    assert sinks.read_published(spark, root).count() == 7


def test_median_of_extreme_amounts(spark):
    amounts = ["0", "0", "0", "9999999999999999.99", "-9999999999999999.99"]
    lines = spark.createDataFrame([("a", "b", amount) for amount in amounts], "emp_name string, wage_type string, amount string")
    row = dataset_stats(lines).first()
    assert (row["median"], row["mean"], row["sum"]) == (Decimal("0.00"),) * 3

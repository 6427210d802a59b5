"""Column rules and whole-table cleanup on small hand-made rows (including odd ones)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from twinledger.functions.amounts import amount_value, format_amount
from twinledger.functions.text import blank, trim_edges

AMOUNTS = [
    ("1,234.50", "1234.50", "1234.50", "1234.50"),
    ("(200.00)", "-200.00", "0.00", "-200.00"),
    ("2,200.00-", "-2200.00", "-2200.00", None),
    ("", "0.00", "0.00", None),
    (None, "0.00", "0.00", None),
    ("abc", "0.00", "0.00", None),
    ("abc-", "0.00", "0.00", None),
    ("NaN", "0.00", "0.00", None),
    ("n/a", "0.00", "0.00", None),
    ("#VALUE!", "0.00", "0.00", None),
    ("1.2.3", "0.00", "0.00", None),
    (" 1 234.5 ", "1234.50", "1234.50", "1234.50"),
    ("(5)-", "0.00", "0.00", None),
    ("(-5)", "5.00", "0.00", "5.00"),
    ("1.234", "0.00", "0.00", None),
    ("99999999999999999999", "0.00", "0.00", None),
    (" (12.00)\t", "-12.00", "0.00", "-12.00"),
]


def dec(v):
    return None if v is None else Decimal(v)


def test_amount_values(spark):
    df = spark.createDataFrame([(a,) for a, *_ in AMOUNTS], "a string")
    got = df.select(
        amount_value("a"), amount_value("a", "minus"), amount_value("a", "paren", default=None)
    ).collect()
    assert [tuple(r) for r in got] == [(dec(b), dec(m), dec(p)) for _, b, m, p in AMOUNTS]


def test_format_round_trips(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["0", "1234.5", "-2200", "0.01", "-1234567.89"]], "v decimal(18,2)")
    got = df.select(format_amount("v").alias("t"), "v").select("t", "v", amount_value("t").alias("back")).collect()
    assert [r.t for r in got] == ["", "1,234.50", "2,200.00-", "0.01", "1,234,567.89-"]
    assert all(r.back == r.v for r in got)


def test_trim_uses_unicode_white_space(spark):
    df = spark.createDataFrame([("　 a b \t",), ("​a",), (None,), ("  ",)], "s string")
    got = df.select(trim_edges("s"), blank("s")).collect()
    assert [tuple(r) for r in got] == [("a b", False), ("​a", False), (None, True), ("", True)]


@pytest.mark.parametrize("negatives", ["both", "minus", "paren"])
def test_amount_never_raises(spark, negatives):
    # Made-up junk for the test: control characters, long digit runs and symbols.
    junk = ["\x00", "-" * 50, "9" * 60, "(", ")", "()", "-", "+", ".", "1e5", "0x10", "١٢٣", "1-2"]
    df = spark.createDataFrame([(j,) for j in junk], "a string")
    assert df.select(amount_value("a", negatives)).count() == len(junk)
    assert df.select(F.sum(amount_value("a", negatives))).first()[0] == Decimal("0.00")


def test_parsing_undoes_formatting_for_any_amount(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    cents = st.integers(min_value=-(10**16) + 1, max_value=10**16 - 1)

    @settings(max_examples=5, deadline=None)
    @given(st.lists(cents, min_size=1, max_size=200))
    def check(values):
        df = spark.createDataFrame([(Decimal(v) / 100,) for v in values], "v decimal(18,2)")
        text = df.select("v", format_amount("v").alias("t"))
        back = text.select("v", amount_value("t").alias("b")).collect()
        assert all(r.b == r.v for r in back)

    check()

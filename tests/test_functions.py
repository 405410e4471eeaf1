"""Scalar column functions on hand-built values, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewpulse.functions import epoch_second, parse_instant
from viewpulse.functions.codecs import compact_base64, is_json_object, is_strict_base64


def _one(spark, value, expr, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,want", [
    ("2026-03-02T00:01:06Z", dt.datetime(2026, 3, 2, 0, 1, 6)),
    ("2026-03-02T00:01:06.554Z", dt.datetime(2026, 3, 2, 0, 1, 6, 554000)),
    ("2026-03-02T00:01:06+00:00", dt.datetime(2026, 3, 2, 0, 1, 6)),
    ("2026-03-02T02:01:06+02:00", dt.datetime(2026, 3, 2, 0, 1, 6)),
    ("2026-03-02T00:01:06", None),          # no zone: not an instant
    ("2026-03-02 00:01:06Z", None),         # space instead of T
    ("2026-02-30T00:00:00Z", None),         # no such day
    ("yesterday", None), ("", None), (None, None),
])
def test_parse_instant(spark, text, want):
    assert _one(spark, text, parse_instant) == want


@pytest.mark.parametrize("ts,want", [
    (dt.datetime(1970, 1, 1, 0, 0, 1, 500000), 1),
    (dt.datetime(1969, 12, 31, 23, 59, 59, 500000), -1),   # rounds down, not toward zero
    (dt.datetime(2026, 3, 2, 0, 0, 0, 999999), 1772409600),
])
def test_epoch_second_rounds_down(spark, ts, want):
    assert _one(spark, ts, epoch_second, "v TIMESTAMP") == want


@pytest.mark.parametrize("text,ok", [
    ("QUJD", True), ("QUI=", True), ("QQ==", True), ("", True),
    ("QUJ", False), ("Q===", False), ("QU=D", False), ("QUJD!", False),
    ("QU\nJD", True), (None, False),
])
def test_strict_base64(spark, text, ok):
    got = _one(spark, text, lambda c: F.coalesce(is_strict_base64(compact_base64(c)), F.lit(False)))
    assert got == ok


@pytest.mark.parametrize("text,ok", [
    ('{"a": 1}', True), ('  {"a": 1}\n', True), ("{}", True),
    ('{"a": 1} junk', False), ("[1, 2]", False), ('"x"', False), ('{"a": ', False), ("", False),
])
def test_json_object(spark, text, ok):
    assert bool(_one(spark, text, lambda c: F.coalesce(is_json_object(c), F.lit(False)))) == ok

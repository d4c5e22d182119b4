"""Scalar cleaning rules on hand-built cells, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.functions import cleaning as C


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_amount_accepts_plain_numbers(spark):
    got = one_col(spark, ["$12.30", "-$5.00", "$-5", "5$", "1e3", "$1.005", " $12.30 ", "\t$4.00", "+$3.20", "12", "$ 7.5"], C.clean_amount)
    expected = ["12.30", "-5.00", "-5.00", "5.00", "1000.00", "1.01", "12.30", "4.00", "3.20", "12.00", "7.50"]
    assert got == [Decimal(x) for x in expected]


def test_clean_amount_rejects_non_numbers(spark):
    bad = ["$1,234.50", "R$ 10", "(5.00)", "$", "abc", "1d", "", "NaN", "1_000", "N/A", None, "--"]
    assert one_col(spark, bad, C.clean_amount) == [None] * len(bad)


def test_amount_limits(spark):
    assert one_col(spark, ["9999999999.994"], C.clean_amount) == [Decimal("9999999999.99")]
    assert one_col(spark, ["9999999999.995", "inf", "-Infinity", "1e400"], C.amount_status) == ["overflow"] * 4
    assert one_col(spark, ["NaN", None, "abc", "$12"], C.amount_status) == ["not_number", "not_number", "not_number", "ok"]


def test_normalize_uuid_spellings(spark):
    canon = "0a1b2c3d-4e5f-4a6b-8c7d-9e0f1a2b3c4d"
    spellings = [canon, canon.upper(), "{" + canon + "}", canon.replace("-", ""), "0a1b-2c3d-4e5f-4a6b-8c7d-9e0f-1a2b-3c4d"]
    assert one_col(spark, spellings, C.normalize_uuid) == [canon] * len(spellings)
    bad = ["abc", "", " " + canon, "{" + canon, canon + "}", canon + "-", None, "NULL"]
    assert one_col(spark, bad, C.normalize_uuid) == [None] * len(bad)


def test_parse_timestamp(spark):
    got = one_col(
        spark,
        ["2024-03-05T23:00:00-03:00", "2024-03-05", "2024-03-05 23:00", "2024-03-05T10:00:00Z", "2024-03-05 10:00:00.123456"],
        C.parse_timestamp,
    )
    assert got == [
        dt.datetime(2024, 3, 5, 23, 0),
        dt.datetime(2024, 3, 5, 0, 0),
        dt.datetime(2024, 3, 5, 23, 0),
        dt.datetime(2024, 3, 5, 10, 0),
        dt.datetime(2024, 3, 5, 10, 0, 0, 123456),
    ]
    bad = ["2024-02-30 10:00:00", "31/01/2024 10:00", "2024", "24:00", "", "2024-03-05 24:00:00", None]
    assert one_col(spark, bad, C.parse_timestamp) == [None] * len(bad)


def test_missing_tokens_exact(spark):
    got = one_col(spark, ["NULL", "NA", "Null", " NA", "none", "x"], C.missing_to_null)
    assert got == [None, None, "Null", " NA", "none", "x"]


def test_text_length(spark):
    assert one_col(spark, ["x" * 50, "x" * 51, "x" * 50 + "   ", " " + "x" * 50, None], lambda c: C.text_too_long(c, 50)) == [
        False, True, False, True, False,
    ]


def test_routing_and_batch_date(spark):
    names = [
        "sales_20240131_r00.csv", "sales_20240131_r00_v2.csv", "sales.csv", "daily_sales_20240131.csv",
        "sales_2024-01-31.csv", "sales_20240230.csv", "stores_sales_20240131.csv", "Sales_20240131.csv",
        "other.csv", "sales_20240131.CSV", "notes.txt",
    ]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    as_of = dt.date(2025, 12, 1)
    rows = df.select(C.file_kind("file_name"), C.batch_date_from_name("file_name", as_of)).collect()
    kinds = [r[0] for r in rows]
    assert kinds == ["sales", "sales", "sales", "sales", "sales", "sales", "stores", "ignored", "ignored", None, None]
    dates = [r[1] for r in rows[:6]]
    jan31 = dt.date(2024, 1, 31)
    assert dates == [jan31, jan31, as_of, as_of, as_of, as_of]


def test_normalize_role(spark):
    assert one_col(spark, [" MANAGER ", "cashier", None, "\\tManager"], C.normalize_role)[:3] == ["Manager", "Cashier", None]


def test_timestamp_literals_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.range(1).select(C.ntz_literal(dt.datetime(2025, 12, 1, 0, 0))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2025, 12, 1, 0, 0)


def test_trailing_line_breaks_and_zero_exponents(spark):
    # Made-up cells: each is valid but for the line break at its end.
    for end in ("\n", "\r"):
        row = spark.createDataFrame([("0b5a3c0e-1111-4222-8333-444455556666" + end, "2024-01-30 10:00:00" + end, "12" + end)], "u string, t string, a string")
        got = row.select(C.normalize_uuid("u"), C.parse_timestamp("t"), C.clean_amount("a"), C.amount_status("a")).first()
        assert tuple(got) == (None, None, None, "not_number")
    zero = spark.createDataFrame([("0e50",), ("-0.0E99",), ("10e50",)], "a string").select(C.clean_amount("a").cast("string"), C.amount_status("a")).collect()
    assert [tuple(r) for r in zero] == [("0.00", "ok"), ("0.00", "ok"), (None, "overflow")]


def test_keys_come_back_from_their_bytes_and_uuids_take_sixteen(spark):
    uuid = "00000000-0000-0000-0000-00000000000f"
    texts = [uuid, uuid.replace("f", "0"), uuid.upper(), uuid + "\n", uuid[:-1], "", "a" * 16, "\0" * 17, "ünï", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, key string")
    packed = C.pack_keys(rows, ["key"])
    assert [len(r.key) for r in packed.orderBy("i").take(2)] == [16, 16]
    assert packed.distinct().count() == len(texts)
    assert [r.key for r in C.unpack_keys(packed, ["key"]).orderBy("i").collect()] == texts

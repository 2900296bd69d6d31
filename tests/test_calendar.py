import datetime as dt

from pyspark.sql import functions as F

from salesmart.functions.calendar import (
    iso_weekday,
    month_key,
    parse_calendar_date,
    parse_sale_time,
    utc_date,
    utc_hour,
)


def test_parse_sale_time(spark):
    values = [
        "2025-03-01 10:11:12",
        "2025-03-01T10:11:12",
        " 2025-03-01 10:11:12.5 ",
        "2025-03-01 10:11:12.123456",
        "2025-03-01 10:11:12.1234567",
        "",
        "n/a",
        "NULL",
        "01-03-2025 10:11:12",
        "10:11:12",
        "2025-02-29 12:00:00",
        "2024-06-31 00:00:00",
        "2024-01-01 25:00:00",
        "2024-02-29 23:59:59",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_sale_time("s")).collect()]
    assert got[0] == dt.datetime(2025, 3, 1, 10, 11, 12)
    assert got[1] == dt.datetime(2025, 3, 1, 10, 11, 12)
    assert got[2] == dt.datetime(2025, 3, 1, 10, 11, 12, 500000)
    assert got[3] == dt.datetime(2025, 3, 1, 10, 11, 12, 123456)
    assert got[4:13] == [None] * 9
    assert got[13] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert got[14] is None


def test_calendar_keys_ignore_session_zone(spark):
    df = spark.createDataFrame([("2025-03-01 23:30:00",), ("2024-12-31 00:15:00",)], "s string")
    keyed = df.select(
        utc_date(parse_sale_time("s")).alias("d"),
        month_key(utc_date(parse_sale_time("s"))).alias("m"),
        utc_hour(parse_sale_time("s")).alias("h"),
    )
    before = keyed.collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = keyed.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert [tuple(r) for r in before] == [
        (dt.date(2025, 3, 1), "2025-03", 23),
        (dt.date(2024, 12, 31), "2024-12", 0),
    ]


def test_parse_calendar_date(spark):
    values = ["2024-02-29", " 2023-01-05 ", "", "n/a", "2023/01/05", "05-01-2023", "20230105", "2023-02-30", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_calendar_date("s")).collect()]
    assert got == [dt.date(2024, 2, 29), dt.date(2023, 1, 5)] + [None] * 7


def test_iso_weekday(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 3),), (dt.date(2025, 3, 9),)], "d date")
    assert [r[0] for r in df.select(iso_weekday("d")).collect()] == [1, 7]


def test_last_microsecond_stays_on_its_day(spark):
    rows = [("2300-01-01 23:59:59.999999",), ("9999-12-31 23:59:59.999999",), ("1969-12-31 23:59:59.999999",)]
    days = spark.createDataFrame(rows, "t string").select(utc_date(F.to_timestamp("t")).cast("string"))
    assert [r[0] for r in days.collect()] == ["2300-01-01", "9999-12-31", "1969-12-31"]

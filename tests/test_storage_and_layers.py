"""Table storage, CSV reading and the layer jobs end to end."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart import queries
from salesmart.sources.raw import RawTables, lost_fields, read_csv
from salesmart.sources.schemas import TRANSACTIONS
from salesmart.sources.tables import read_table, stamp_load, write_table


def test_overwrite_replaces_rows_and_schema(spark, scratch):
    uri = os.path.join(scratch, "t")
    write_table(spark.createDataFrame([(1, "a", 2.0)], "id int, s string, x double"), uri)
    write_table(spark.createDataFrame([(5, 9.5)], "id int, x double"), uri)
    got = read_table(spark, uri)
    assert got.columns == ["id", "x"]
    assert [tuple(r) for r in got.collect()] == [(5, 9.5)]


def test_append_keeps_existing_rows(spark, scratch):
    uri = os.path.join(scratch, "t")
    rows = [("S1", None), ("S1", None), (None, "x")]
    df = spark.createDataFrame(rows, "a string, b string")
    write_table(df, uri)
    write_table(df, uri, mode="append")
    assert sorted(map(tuple, read_table(spark, uri).collect()), key=str) == sorted(rows * 2, key=str)


def test_load_stamp_is_one_value_per_write(spark, small_dir):
    raw = RawTables.load(spark, small_dir).transactions
    fixed = stamp_load(raw, dt.datetime(2026, 1, 1))
    assert fixed.select("ingestion_timestamp").distinct().collect()[0][0] == dt.datetime(2026, 1, 1)
    assert stamp_load(raw).select("ingestion_timestamp").distinct().count() == 1


def test_csv_read_binds_by_position_and_keeps_bad_rows(spark, scratch):
    # Made-up export lines: a bad int, a short line, a long line and a quoted comma.
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w") as f:
        f.write("whatever,header\n")
        f.write('T1,2025-01-01 10:00:00,C1,S1,P1,oops,2.5,0.1,NaN,"cash, card",online\n')
        f.write("T2,2025-01-01 10:00:00,C1\n")
        f.write("T3,x,C1,S1,P1,2.0,1,0,1,card,app,extra\n")
        f.write('T4, spaced ,C1,S1,P1,3,1e-5,,"",  card  ,\n')
    rows = {r.transaction_id: r for r in read_csv(spark, path, TRANSACTIONS).collect()}
    assert set(rows) == {"T1", "T2", "T3", "T4"}
    assert rows["T1"].quantity is None and rows["T1"].payment_method == "cash, card"
    assert rows["T1"].total_amount != rows["T1"].total_amount
    assert rows["T2"].store_id is None and rows["T2"].sales_channel is None
    assert rows["T3"].quantity is None and rows["T3"].sales_channel == "app"
    assert rows["T4"].transaction_ts == " spaced " and rows["T4"].unit_price == 1e-5
    assert rows["T4"].discount_pct is None and rows["T4"].total_amount is None
    assert rows["T4"].payment_method == "  card  " and rows["T4"].sales_channel is None


def test_csv_round_trip_of_the_feed(spark, small_dir, scratch):
    raw = RawTables.load(spark, small_dir).transactions
    uri = os.path.join(scratch, "csv")
    (
        raw.write.option("header", "true")
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(uri)
    )
    back = read_csv(spark, uri, TRANSACTIONS)
    blank_to_null = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in raw.dtypes]
    expected = raw.select(*blank_to_null)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_only_files_with_broken_records_are_read_whole(spark, scratch):
    # Made-up export files: three plain ones and one with a line break inside quotes.
    folder = os.path.join(scratch, "feed with space")
    os.makedirs(folder)
    schema = "id string, n int, note string"
    for i in range(3):
        with open(os.path.join(folder, f"{i}.csv"), "w") as f:
            f.write("id,n,note\n" + "".join(f'"{i}-{n}",{n},"says ""{n}"""\n' for n in range(2000)))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        plain = read_csv(spark, folder, StructType.fromDDL(schema))
        assert plain.select(F.spark_partition_id()).distinct().count() > 3
        assert plain.count() == 6000 and plain.where('note = concat(\'says "\', n, \'"\')').count() == 6000
        with open(os.path.join(folder, "broken.csv"), "w") as f:
            f.write('id,n,note\nx,1,"first line\nsecond, line"\ny,2,\n')
        mixed = read_csv(spark, folder, StructType.fromDDL(schema))
        assert mixed.count() == 6002 and mixed.where("id = 'x'").first().note == "first line\nsecond, line"
        assert read_csv(spark, os.path.join(folder, "broken.csv"), StructType.fromDDL(schema)).count() == 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_lost_fields_are_listed_with_their_text(spark, scratch):
    # Made-up export lines with unreadable numbers, a short line, special numbers and a line break.
    path = os.path.join(scratch, "feed.csv")
    lines = ["T1,3-,\"1,234.50\",card", "T2,1,NaN,", "T2,1,Infinity,", ",x,,cash", ",x,,cash", "T3,2", '"T4",1.5,7,"a\nb"']
    with open(path, "w") as f:
        f.write("id,quantity,total,tender\n" + "\n".join(lines) + "\n")
    found = lost_fields(spark, path, StructType.fromDDL("id string, quantity int, total double, tender string"))
    assert found.columns == ["id", "column_name", "field_text", "line_text"]
    wanted = [("T1", "quantity", "3-", lines[0]), ("T1", "total", "1,234.50", lines[0]), (None, "quantity", "x", lines[3]), (None, "quantity", "x", lines[3]), ("T4", "quantity", "1.5", lines[6])]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_rejected_plus_clean_equals_raw(spark, small_dir, scratch):
    rejected = queries.rejected_transactions(spark, small_dir, root=scratch)
    clean = queries.silver_transactions(spark, small_dir)
    raw = RawTables.load(spark, small_dir).transactions
    assert rejected.count() + clean.count() == raw.count()

"""Column expressions on hand-written values, NULLs and edge cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollbook import functions as fx
from rollbook.operators.snapshots import stamp_extract_date
from rollbook.sources.store import write_snapshot


def one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_squeeze_spaces(spark):
    got = one(spark, fx.squeeze_spaces("a"), "a string", [("  100  MAIN   ST ",), ("0\t0  0",), (None,), ("",)])
    assert got == ["100 MAIN ST", "0\t0 0", None, ""]


def test_zip5(spark):
    rows = [("321001234", "USA"), ("321001234", "UNITED STATES"), ("321001234", "U.S.A."), ("321001234", ""),
            ("321001234", None), ("123", "USA")]
    assert one(spark, fx.zip5("z", "c"), "z string, c string", rows) == [
        "32100", "32100", "321001234", "321001234", "321001234", "123"
    ]


def test_strip_zero_number(spark):
    long_tail = "0 " + "X" * 100
    rows = [("0 ELM ST",), ("00 ELM",), ("10 ELM",), (long_tail,), (None,)]
    assert one(spark, fx.strip_zero_number("a"), "a string", rows) == ["ELM ST", "00 ELM", "10 ELM", "X" * 80, None]


def test_full_address_and_default_state(spark):
    rows = [("1 A", "APT 2"), ("1 A", " "), ("1 A", "  "), ("1 A", None), ("1 A", "")]
    assert one(spark, fx.full_address("a", "b"), "a string, b string", rows) == [
        "1 A, APT 2", "1 A", "1 A,   ", "1 A", "1 A"
    ]
    assert one(spark, fx.default_state("s"), "s string", [("FL",), ("",), (" ",), (None,), ("GA",)]) == [
        "FL", "FL", "FL", "FL", "GA"
    ]


def test_delivery_labels(spark):
    rows = [("Nov_13_2018",), ("Jan_4_2025",), ("Feb_30_2025",), ("13_11_2018",), (None,)]
    dates = one(spark, fx.label_date("l"), "l string", rows)
    assert dates == [dt.date(2018, 11, 13), dt.date(2025, 1, 4), None, None, None]
    back = one(spark, fx.date_label(F.lit(dt.date(2018, 11, 13))), "l string", [("x",)])
    assert back == ["Nov_13_2018"]
    assert one(spark, fx.compact_date(F.lit(dt.date(2018, 11, 13))), "l string", [("x",)]) == ["20181113"]
    assert one(spark, fx.iso_date(F.lit(dt.date(2018, 11, 13))), "l string", [("x",)]) == ["2018-11-13"]


def test_filename_date(spark):
    rows = [("roll_20250610.db",), ("AEW_H_20250708.txt",), ("roll_20251340.db",), ("readme.TXT",), (None,)]
    assert one(spark, fx.filename_date("f"), "f string", rows) == [
        dt.date(2025, 6, 10), dt.date(2025, 7, 8), None, None, None
    ]


def test_elapsed_minutes_and_widen_span(spark):
    start, end = dt.datetime(2025, 1, 1, 10, 0), dt.datetime(2025, 1, 1, 11, 30)
    assert one(spark, fx.elapsed_minutes("s", "e"), "s timestamp, e timestamp", [(start, end)]) == [90.0]
    first, last = fx.widen_span("f", "l", "d")
    df = spark.createDataFrame(
        [(dt.date(2025, 2, 1), dt.date(2025, 3, 1), dt.date(2025, 1, 1))], "f date, l date, d date"
    )
    assert tuple(df.select(first, last).first()) == (dt.date(2025, 1, 1), dt.date(2025, 3, 1))


def test_stamp_and_write_snapshot_replace_one_date(spark, tmp_path):
    root = str(tmp_path / "snap")
    a = spark.createDataFrame([("1",), ("2",)], "voter_id string")
    write_snapshot(stamp_extract_date(a, dt.date(2025, 1, 14)), root)
    write_snapshot(stamp_extract_date(a.limit(1), dt.date(2025, 2, 11)), root)
    write_snapshot(stamp_extract_date(a.filter("voter_id = '2'"), dt.date(2025, 2, 11)), root)
    stored = sorted((r["voter_id"], r["extract_date"]) for r in spark.read.parquet(root).collect())
    assert stored == [("1", dt.date(2025, 1, 14)), ("2", dt.date(2025, 1, 14)), ("2", dt.date(2025, 2, 11))]


def test_cli_lists_every_job():
    from rollbook.cli import jobs

    names = set(jobs())
    for expected in ("address_report", "build_span_master", "import_pending_deliveries", "household_groups"):
        assert expected in names
    assert len(names) >= 75

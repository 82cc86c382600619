"""Delivery listing, parsers, archive choice, imports and listing links."""

from __future__ import annotations

import pytest

from rollbook.plans import deliveries as plans
from rollbook.sources import parse as parse_sql
from tests.conftest import rows_of, sort_rows


def test_import_pending_is_restartable(spark, odd, out_dir):
    first = sort_rows(rows_of(plans.import_pending_deliveries(spark, odd, out_dir=out_dir)))
    stored = spark.read.parquet(f"{out_dir}/voter_snapshot").count()
    second = sort_rows(rows_of(plans.import_pending_deliveries(spark, odd, out_dir=out_dir)))
    assert first == second
    assert spark.read.parquet(f"{out_dir}/voter_snapshot").count() == stored


def test_rejects_and_accepts_cover_every_line(spark, odd, out_dir):
    accepted = plans.import_registration_delivery(spark, odd, out_dir=out_dir).count()
    rejected = spark.read.parquet(f"{out_dir}/rejects_registration").count()
    lines = spark.read.parquet(f"{odd}/delivery_lines.parquet")
    archive = plans.select_archives(spark, odd).filter("delivery = 'Jul_08_2025'").first()["registration_archive"]
    from pyspark.sql import functions as F

    non_empty = (
        lines.filter((F.col("archive") == archive) & F.col("member").endswith(".txt"))
        .filter(F.replace(F.col("line").cast("string"), F.lit("\r"), F.lit("")) != "")
        .count()
    )
    assert accepted + rejected == non_empty


def test_hand_written_lines(spark):
    # Made-up delivery lines covering the parser edge cases.
    rows = [
        (1, "ABC_H_20250101.txt", b"ABC\t1\t11/06/2018\tGEN\tY\r"),
        (2, "ABC_H_20250101.txt", b"\t1\t11/06/2018\tGEN\tY"),
        (3, "ABC_H_20250101.txt", b"ABC\t1\t11/06/2018"),
        (4, "ABC_H_20250101.txt", b"ABC\t1\t11/06/2018\tGEN\tY\textra"),
        (5, "ABC_H_20250101.txt", b"ABC\t1\tO\"NEIL\tGEN\t\xff"),
        (6, "ABC_H_20250101.txt", b"\r"),
        (7, "ABC_H_20250101.txt", b"  ABC\t1\t11/06/2018\tGEN\tY  "),
    ]
    lines = spark.createDataFrame(rows, "line_id long, member string, line binary")
    strict = {r["line_id"]: r for r in parse_sql.parse_strict(lines, "history").collect()}
    assert set(strict) == {1, 2, 7}
    assert strict[1]["history_code"] == "Y"
    assert strict[2]["county_code"] == ""
    assert strict[7]["county_code"] == "  ABC"
    rejects = {r["line_id"]: (r["reason"], r["fields"]) for r in parse_sql.strict_rejects(lines, "history").collect()}
    assert rejects == {3: ("field_count", 3), 4: ("field_count", 6), 5: ("invalid_utf8", 5)}
    lenient = {r["line_id"]: r for r in parse_sql.parse_lenient(lines, "history").collect()}
    assert set(lenient) == {1, 2, 3, 7}
    assert lenient[3]["election_type"] == "" and lenient[3]["history_code"] == ""
    assert lenient[7]["county_code"] == "ABC" and lenient[7]["history_code"] == "Y"
    assert lenient[2]["county_code"] == "" and lenient[2]["voter_id"] == "1"


def test_fixed_width_round_trip(spark):
    df = spark.createDataFrame(
        [("MAN", "1000000001", "11/06/2018", "GEN", "Y"), (None, "1", "x", "GEN ", None)],
        "county_code string, voter_id string, election_date string, election_type string, history_code string",
    )
    rendered = df.select(parse_sql.render_fixed_width(df).alias("line"))
    assert [len(r[0]) for r in rendered.collect()] == [34, 34]
    back = [tuple(r) for r in parse_sql.parse_fixed_width(rendered).collect()]
    assert back == [("MAN", "1000000001", "11/06/2018", "GEN", "Y"), ("", "1", "x", "GEN", "")]


def test_forced_reimport_replaces_only_its_partition(spark, odd, out_dir):
    from pyspark.sql import functions as F

    from rollbook.plans.deliveries import DeliveryImport
    from rollbook.sources.store import TableStore

    lines = spark.read.parquet(f"{odd}/delivery_lines.parquet")
    files = spark.read.parquet(f"{odd}/delivery_files.parquet")
    store = TableStore(spark, out_dir)
    importer = DeliveryImport(store, lines, files)
    assert importer.run(["Jul_08_2025"]) == ["Jul_08_2025"]
    first = spark.read.parquet(f"{out_dir}/voter_snapshot").count()
    # A made-up older partition that a re-import of July must leave alone.
    other = spark.read.parquet(f"{out_dir}/voter_snapshot").limit(3).withColumn("extract_date", F.lit("2020-01-01").cast("date"))
    store.write_partitions("voter_snapshot", other, ["extract_date"])
    assert importer.run(["Jul_08_2025"]) == []
    assert importer.run(["Jul_08_2025"], force=True) == ["Jul_08_2025"]
    after = spark.read.parquet(f"{out_dir}/voter_snapshot")
    assert after.count() == first + 3
    assert after.filter("extract_date = date'2020-01-01'").count() == 3


def test_both_roles_import_into_one_store(spark, sf0001, out_dir):
    from rollbook.plans.deliveries import import_history_delivery, import_registration_delivery

    voters = import_registration_delivery(spark, sf0001, out_dir=out_dir).count()
    history = import_history_delivery(spark, sf0001, out_dir=out_dir).count()
    assert voters > 0 and history > 0
    assert import_registration_delivery(spark, sf0001, out_dir=out_dir).count() == voters

"""Streaming jobs: equal to the batch result, tolerant of late files, replays and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rollbook.layouts import REGISTRATION_FIELDS
from rollbook.operators import spans as span_sql
from rollbook.sources import parse as parse_sql
from rollbook.sources.store import TableStore
from rollbook.streaming import counts, deliveries, spans
from tests.conftest import assert_same_rows, rows_of, sort_rows

COUNTS_SQL = """SELECT snapshot_file, county_code, count(*) AS rows, count(DISTINCT voter_id) AS voters
FROM roll_snapshots GROUP BY ALL"""


def _land_by_file(spark, tables_dir, landing, files, start=0):
    roll = spark.read.parquet(f"{tables_dir}/roll_snapshots.parquet")
    for i, f in enumerate(files, start=start):
        roll.filter(F.col("snapshot_file") == f).write.parquet(f"{landing}/arrival={i:05d}")


def _files(spark, tables_dir):
    roll = spark.read.parquet(f"{tables_dir}/roll_snapshots.parquet")
    return sorted(r[0] for r in roll.select("snapshot_file").distinct().collect())


def _forget_last_commit(checkpoint):
    commits = f"{checkpoint}/commits"
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


def test_incremental_spans_late_files_and_replays(spark, odd, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "spans")
    files = _files(spark, odd)
    # Newest snapshots arrive first; the older ones arrive late.
    _land_by_file(spark, odd, landing, list(reversed(files[3:])))
    spans.incremental_spans(spark, landing, out, files_per_trigger=1)
    _land_by_file(spark, odd, landing, list(reversed(files[:3])), start=10)
    schema = spark.read.parquet(f"{landing}/arrival=00000").schema
    person = spans.incremental_spans(spark, landing, out, schema=schema)
    assert_same_rows(person, odd, span_sql.PERSON_SPANS_SQL)
    store = TableStore(spark, out)
    before = {k: sort_rows(rows_of(store.current(k))) for k in ("person_spans", "address_spans", "district_spans")}
    assert_same_rows(store.current("address_spans"), odd, span_sql.ADDRESS_SPANS_SQL)
    assert_same_rows(store.current("district_spans"), odd, span_sql.DISTRICT_SPANS_SQL)
    # A replayed batch and a re-delivered file leave every span table unchanged.
    _forget_last_commit(f"{out}/_checkpoint")
    _land_by_file(spark, odd, landing, [files[2]], start=20)
    spans.incremental_spans(spark, landing, out, schema=schema)
    after = {k: sort_rows(rows_of(store.current(k))) for k in before}
    assert after == before


def test_snapshot_counts_survive_restart_and_replay(spark, odd, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "counts")
    files = _files(spark, odd)
    _land_by_file(spark, odd, landing, files[4:])
    counts.streaming_snapshot_counts(spark, landing, out, files_per_trigger=1)
    _land_by_file(spark, odd, landing, files[:4], start=10)
    schema = spark.read.parquet(f"{landing}/arrival=00000").schema
    counts.streaming_snapshot_counts(spark, landing, out, schema=schema)
    _forget_last_commit(f"{out}/_checkpoint")
    result = counts.streaming_snapshot_counts(spark, landing, out, schema=schema)
    assert_same_rows(result, odd, COUNTS_SQL)


def test_delivery_import_counts_each_line_once(spark, odd, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "import")
    lines = spark.read.parquet(f"{odd}/delivery_lines.parquet")
    archives = sorted(r[0] for r in lines.select("archive").distinct().collect())
    for i, a in enumerate(archives):
        lines.filter(F.col("archive") == a).write.parquet(f"{landing}/arrival={i:05d}")
    files = spark.read.parquet(f"{odd}/delivery_files.parquet")
    deliveries.streaming_delivery_import(spark, landing, files, out)
    _forget_last_commit(f"{out}/_checkpoint")
    result = deliveries.streaming_delivery_import(spark, landing, files, out)
    stamped = parse_sql.STAMP_EXTRACT_DATE_SQL
    got = result.select("county_code", "voter_id", "extract_date")
    want_sql = f"SELECT county_code, voter_id, extract_date FROM ({stamped})"
    assert_same_rows(got, odd, want_sql)
    full = parse_sql.PARSE_STRICT_REGISTRATION_SQL
    assert_same_rows(result.select(*REGISTRATION_FIELDS), odd, f"SELECT * EXCLUDE (line_id) FROM ({full})")
    history = spark.read.parquet(f"{out}/history_snapshot").drop("batch_id", "extract_date")
    assert_same_rows(history, odd, parse_sql.PARSE_STRICT_HISTORY_SQL)
    rejects = spark.read.parquet(f"{out}/rejects").select("line_id", "member", "reason", "fields")
    assert_same_rows(rejects, odd, parse_sql.DELIVERY_REJECTS_SQL)

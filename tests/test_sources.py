"""Round trips for the archive and loose-file readers."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from rollbook.sources import parse
from rollbook.sources.files import describe_member_files, scan_member_files
from rollbook.sources.zipfiles import scan_zip
from tests.conftest import sort_rows


def _member_lines(spark, tables_dir):
    lines = spark.read.parquet(f"{tables_dir}/delivery_lines.parquet")
    return lines.select("archive", "member", "line_no", "line").orderBy("archive", "member", "line_no").collect()


def _write_zips(rows, folder):
    by_archive: dict = {}
    for r in rows:
        by_archive.setdefault(r["archive"], {}).setdefault(r["member"], []).append(bytes(r["line"]))
    paths = {}
    for i, (archive, members) in enumerate(sorted(by_archive.items())):
        path = folder / f"archive_{i}.zip"
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
            for member, lines in members.items():
                z.writestr(member, b"".join(line + b"\n" for line in lines))
        paths[archive] = str(path)
    return paths


def test_zip_round_trip(spark, odd, tmp_path):
    # Binary members hold LF bytes inside their stored lines, so only text
    # members round-trip line for line.
    rows = [r for r in _member_lines(spark, odd) if r["member"].endswith(".txt")]
    paths = _write_zips(rows, tmp_path)
    read = scan_zip(spark, str(tmp_path), member_glob="*")
    back = {(r["archive"], r["member"], r["line_no"]): bytes(r["line"]) for r in read.collect()}
    by_member: dict = {}
    for r in rows:
        by_member.setdefault((paths[r["archive"]], r["member"]), []).append(bytes(r["line"]))
    expected = {(a, m, i + 1): line for (a, m), lines in by_member.items() for i, line in enumerate(lines)}
    assert back == expected


def test_zip_member_glob_and_parse(spark, odd, tmp_path):
    rows = _member_lines(spark, odd)
    _write_zips(rows, tmp_path)
    txt = scan_zip(spark, str(tmp_path))
    assert {r[0] for r in txt.select("member").distinct().collect()} == {
        r["member"] for r in rows if r["member"].endswith(".txt")
    }
    typed = txt.filter(parse.member_kind(F.col("member")) == "history").withColumn("line_id", F.monotonically_increasing_id())
    parsed = parse.parse_strict(typed, "history", keep=())
    lines = spark.read.parquet(f"{odd}/delivery_lines.parquet")
    direct = parse.parse_strict(lines.filter(parse.member_kind(F.col("member")) == "history"), "history", keep=())
    assert sort_rows([tuple(r) for r in parsed.collect()]) == sort_rows([tuple(r) for r in direct.collect()])


def test_loose_member_files(spark, odd, tmp_path):
    rows = _member_lines(spark, odd)
    by_member: dict = {}
    for r in rows:
        by_member.setdefault(r["member"], []).append(bytes(r["line"]))
    for member, lines in by_member.items():
        (tmp_path / member).write_bytes(b"".join(line + b"\n" for line in lines))
    read = scan_member_files(spark, str(tmp_path))
    got: dict = {}
    for r in read.orderBy("member", "line_no").collect():
        got.setdefault(r["member"], []).append(bytes(r["line"]))
    assert got == {m: v for m, v in by_member.items() if m.endswith(".txt")}
    described = {r["member"]: (r["county_code"], r["kind"]) for r in describe_member_files(read).collect()}
    assert all(m in got for m in described)
    assert all(kind == ("history" if "_H_" in m else "registration") for m, (_, kind) in described.items())


def test_import_archives_from_folders(spark, odd, tmp_path):
    from rollbook.plans.deliveries import import_archives

    # Lay the newest delivery out as a folder of archives, plus an empty
    # registration archive that the archive choice must skip.
    lines = spark.read.parquet(f"{odd}/delivery_lines.parquet")
    rows = lines.select("archive", "member", "line_no", "line").orderBy("archive", "member", "line_no").collect()
    folder = tmp_path / "Jul_08_2025"
    folder.mkdir()
    by_archive: dict = {}
    for r in rows:
        by_archive.setdefault(r["archive"].rsplit("/", 1)[-1], {}).setdefault(r["member"], []).append(bytes(r["line"]))
    for name, members in by_archive.items():
        with zipfile.ZipFile(folder / name, "w") as z:
            for member, ls in members.items():
                z.writestr(member, b"".join(x + b"\n" for x in ls))
    (folder / "Voter_Registration_20250708.zip").write_bytes(b"")
    out = str(tmp_path / "store")
    report = import_archives(spark, str(tmp_path), out).collect()
    assert len(report) == 1 and report[0]["delivery"] == "Jul_08_2025"
    reg = lines.filter(parse.member_kind(F.col("member")) == "registration")
    expected_voters = parse.parse_strict(reg, "registration").count()
    hist = lines.filter(parse.member_kind(F.col("member")) == "history")
    expected_history = parse.parse_strict(hist, "history").count()
    assert report[0]["voters"] == expected_voters
    assert report[0]["history_rows"] == expected_history
    again = import_archives(spark, str(tmp_path), out).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in report]

"""Importing whole zip archives from a table and from a folder."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from rollbook.layouts import HISTORY_FIELDS, REGISTRATION_FIELDS
from rollbook.plans import deliveries
from rollbook.sources.store import TableStore
from tests.conftest import rows_of, sort_rows


def zipped(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, content in members.items():
            z.writestr(name, content)
    return out.getvalue()


def line(kind: str, voter: str) -> bytes:
    fields = REGISTRATION_FIELDS if kind == "r" else HISTORY_FIELDS
    return "\t".join(voter if f == "voter_id" else "" for f in fields).encode()


# Made-up deliveries: a damaged archive, an empty one beside a full one, bad lines, a label without a date.
GOOD = zipped({"ORA_1.txt": b"\r\n".join([line("r", "1"), line("r", "1"), b"", b"too\tfew"]), "readme.TXT": b"x", "b.txt": line("r", "2") + b"\n\xff\n"})
HISTORY = zipped({"ORA_H_1.txt": line("h", "1") + b"\n"})
ARCHIVES = {
    "Jan_09_2024/Registration_a.zip": b"",
    "Jan_09_2024/Registration_b.zip": GOOD,
    "Jan_09_2024/Registration_c.zip": zipped({"c.txt": line("r", "9")}),
    "Jan_09_2024/History.zip": HISTORY,
    "Feb_13_2024/Registration.zip": GOOD[:-30],
    "Feb_13_2024/History.zip": HISTORY,
    "Mar_12_2024/Detail.zip": zipped({"d.txt": line("r", "3")}),
    "Mar_12_2024/History.zip": GOOD.replace(b"PK\x03\x04", b"PK\x03\x05", 1),
    "misc/Registration.zip": GOOD,
}


def expected_rows():
    return [("1", "2024-01-09"), ("1", "2024-01-09"), ("2", "2024-01-09"), ("3", "2024-03-12")]


def imported(found):
    return sort_rows((r.voter_id, str(r.extract_date)) for r in found.select("voter_id", "extract_date").collect())


def write_folder(path) -> str:
    for name, content in ARCHIVES.items():
        target = path / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return str(path)


def write_table(spark, path) -> str:
    rows = [(i, name.split("/")[0], name, bytearray(content)) for i, (name, content) in enumerate(ARCHIVES.items())]
    spark.createDataFrame(rows, "archive_id long, delivery string, archive string, content binary").write.parquet(f"{path}/delivery_archives.parquet")
    return str(path)


@pytest.mark.parametrize("source", ["table", "folder"])
def test_whole_deliveries(spark, tmp_path, out_dir, source):
    tables_dir = write_table(spark, tmp_path / "tables")
    folder = write_folder(tmp_path / "folder") if source == "folder" else None
    found = deliveries.import_delivery_archives(spark, tables_dir, out_dir, folder)
    assert found.columns == [*REGISTRATION_FIELDS, "extract_date"]
    assert imported(found) == expected_rows()
    store = TableStore(spark, out_dir)
    rejects = store.read_partitioned("rejects_registration").unionByName(store.read_partitioned("rejects_history"))
    reasons = sorted((str(r.delivery), r.role, r.member or "", r.reason) for r in rejects.collect())
    assert reasons == [
        ("Feb_13_2024", "registration", "", "damaged_archive"),
        ("Jan_09_2024", "registration", "ORA_1.txt", "field_count"),
        ("Jan_09_2024", "registration", "b.txt", "invalid_utf8"),
        ("Mar_12_2024", "history", "", "damaged_archive"),
    ]
    assert store.read_partitioned("history_snapshot").count() == 2
    for force in (False, True):
        assert imported(deliveries.import_delivery_archives(spark, tables_dir, out_dir, folder, force)) == expected_rows()


def test_stopped_import_goes_on_where_it_stopped(spark, tmp_path, out_dir, monkeypatch):
    tables_dir = write_table(spark, tmp_path)
    whole, calls = deliveries.ArchiveImport._import, []

    def stop_at_second(self, archives, roles):
        calls.append(sorted({r.delivery for r in archives.collect()}))
        if len(calls) == 2:
            raise KeyboardInterrupt
        whole(self, archives, roles)

    monkeypatch.setattr(deliveries.ArchiveImport, "_import", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        deliveries.import_delivery_archives(spark, tables_dir, out_dir)
    first = set(os.listdir(f"{out_dir}/voter_snapshot/extract_date=2024-01-09"))
    assert imported(deliveries.import_delivery_archives(spark, tables_dir, out_dir)) == expected_rows()
    assert calls == [["Jan_09_2024"], ["Feb_13_2024"], ["Feb_13_2024"], ["Mar_12_2024"]]
    assert set(os.listdir(f"{out_dir}/voter_snapshot/extract_date=2024-01-09")) == first


def plain_rows(tables_dir):
    """Accepted registration lines of every delivery, read with plain Python."""
    import pyarrow.parquet as pq

    archives = pq.read_table(f"{tables_dir}/delivery_archives.parquet").to_pylist()
    for label in {a["delivery"] for a in archives}:
        own = sorted((a["archive"], a["archive_id"], a["content"]) for a in archives if a["delivery"] == label and a["content"])
        chosen = [a for a in own if "Registration" in a[0]] or [a for a in own if "Detail" in a[0]]
        try:
            z = zipfile.ZipFile(io.BytesIO(chosen[0][2]))
        except (IndexError, zipfile.BadZipFile):
            continue
        for name in z.namelist():
            for raw in z.read(name).split(b"\n") if name.endswith(".txt") else []:
                try:
                    fields = raw.replace(b"\r", b"").decode().split("\t")
                except UnicodeDecodeError:
                    continue
                if len(fields) == len(REGISTRATION_FIELDS):
                    yield (label, *fields)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_archives_equal_a_plain_reading(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = deliveries.import_delivery_archives(spark, tables_dir)
    labelled = found.select(F.date_format("extract_date", "MMM_dd_yyyy"), *REGISTRATION_FIELDS)
    assert sort_rows(rows_of(labelled)) == sort_rows(plain_rows(tables_dir))

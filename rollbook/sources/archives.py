"""Delivered zip archives: listing them and reading their lines on the executors.

Delivery folders are named by their label (``Mon_DD_YYYY``) and hold zip
archives. The ``binaryFile`` source gives them the shape of a stored table of
archives (``delivery``, ``archive``, ``content``), through any file system that
Spark reads. A listing never selects ``content``, so it reads no archive.

An archive is one cell of at most 2 GB and is read by one task, member by member.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


DAMAGED = "damaged_archive"
LINES = "archive string, member string, line_no long, line binary, damage string"
BATCH_LINES = 8192


def archives_in(spark: SparkSession, root: str) -> DataFrame:
    """``(archive_id, delivery, archive, content)`` for every ``.zip`` under ``root``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", True).load(root)
    return found.select(
        F.lit(0).cast("long").alias("archive_id"),
        F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("delivery"),
        F.regexp_replace("path", r"^file:", "").alias("archive"),
        "content",
    )


def _read_archive(archive: str, content: bytes):
    """Batches of the lines of all ``.txt`` members; one row with the damage when the archive is not intact."""

    def batch(member, first, lines, damage=None):
        count = len(lines)
        columns = [[archive] * count, [member] * count, range(first, first + count), lines, [damage] * count]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["archive", "member", "line_no", "line", "damage"])

    try:
        unzipped = zipfile.ZipFile(io.BytesIO(content))
        # Every member is checked before the first line leaves, so a damaged archive gives none.
        intact = unzipped.testzip() is None
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, NotImplementedError, ValueError):
        intact = False
    if not intact:
        yield batch(None, 1, [b""], DAMAGED)
        return
    for info in unzipped.infolist():
        if not info.filename.endswith(".txt"):
            continue
        first, lines = 1, []
        with unzipped.open(info) as member:
            for line in member:
                lines.append(line.removesuffix(b"\n"))
                if len(lines) == BATCH_LINES:
                    yield batch(info.filename, first, lines)
                    first, lines = first + len(lines), []
        if lines:
            yield batch(info.filename, first, lines)


def archive_lines(archives: DataFrame, count: int) -> DataFrame:
    """Lines of the ``.txt`` members of ``archives`` (``archive``, ``content``), as :data:`LINES`.

    ``damage`` is NULL but for damaged archives, which give one row without a member.
    ``count`` is the number of archives: each gets a task of its own.
    """

    def read(batches):
        for rows in batches:
            for archive, content in zip(rows.column("archive"), rows.column("content")):
                yield from _read_archive(archive.as_py(), content.as_py())

    return archives.select("archive", "content").repartitionByRange(max(count, 1), "archive").mapInArrow(read, LINES)

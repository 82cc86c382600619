"""Reading the lines of members of zip archives, without unpacking to disk.

A Python Data Source: the driver lists each archive's members (only the
zip's central directory is read) and plans one input partition per member;
executors stream the member, split it on LF and yield Arrow batches of
``(archive, member, line_no, line)``. Line bytes are kept exactly (a CR
before the LF stays), so the strict and lenient parsers apply unchanged.

A member cannot be split, so the largest member bounds one task; deliveries
hold one member per county, which keeps tasks small. Archives are opened
through ``pyarrow.fs``, so local, HDFS and object-store paths all work.
"""

from __future__ import annotations

import fnmatch
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SOURCE_NAME = "rollbook_zip_lines"
SCHEMA = "archive string, member string, line_no long, line binary"
BATCH_ROWS = 8192


def _filesystem(path: str):
    from pyarrow import fs

    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _archives(path: str) -> list[str]:
    """The ``.zip`` files named by ``path``: one archive, or every zip in a folder."""
    from pyarrow import fs

    filesystem, inner = _filesystem(path)
    info = filesystem.get_file_info(inner)
    if info.type == fs.FileType.Directory:
        found = filesystem.get_file_info(fs.FileSelector(inner, recursive=True))
        names = sorted(f.path for f in found if f.type == fs.FileType.File and f.path.endswith(".zip"))
    else:
        names = [inner]
    prefix = path[: len(path) - len(inner)] if "://" in path and path.endswith(inner) else ""
    return [prefix + n for n in names]


class MemberPartition(InputPartition):
    def __init__(self, archive: str, member: str):
        super().__init__((archive, member))
        self.archive = archive
        self.member = member


class ZipLinesReader(DataSourceReader):
    def __init__(self, options):
        self.paths = [p for p in options["path"].split(",") if p]
        self.member_glob = options.get("memberGlob", "*.txt")

    def partitions(self):
        parts = []
        for archive in [a for p in self.paths for a in _archives(p)]:
            filesystem, inner = _filesystem(archive)
            with filesystem.open_input_file(inner) as raw, zipfile.ZipFile(raw) as z:
                for info in z.infolist():
                    if not info.is_dir() and fnmatch.fnmatchcase(info.filename, self.member_glob):
                        parts.append(MemberPartition(archive, info.filename))
        return parts

    def read(self, partition: MemberPartition):
        import pyarrow as pa

        schema = pa.schema(
            [("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("line", pa.binary())]
        )
        filesystem, inner = _filesystem(partition.archive)
        lines: list[bytes] = []
        first = 1

        def batch(rows, start):
            n = len(rows)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([partition.archive] * n, pa.string()),
                    pa.array([partition.member] * n, pa.string()),
                    pa.array(range(start, start + n), pa.int64()),
                    pa.array(rows, pa.binary()),
                ],
                schema=schema,
            )

        with filesystem.open_input_file(inner) as raw, zipfile.ZipFile(raw) as z, z.open(partition.member) as f:
            for raw_line in f:
                lines.append(raw_line[:-1] if raw_line.endswith(b"\n") else raw_line)
                if len(lines) >= BATCH_ROWS:
                    yield batch(lines, first)
                    first += len(lines)
                    lines = []
        if lines:
            yield batch(lines, first)


class ZipLinesDataSource(DataSource):
    """``spark.read.format("rollbook_zip_lines").option("path", ...)``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> ZipLinesReader:
        return ZipLinesReader(self.options)


def scan_zip(spark: SparkSession, path, member_glob: str = "*.txt") -> DataFrame:
    """Lines of members matching ``member_glob`` of the zip archive(s) at ``path``.

    ``path`` is an archive, a folder of archives, or a list of either.
    """
    paths = [path] if isinstance(path, str) else list(path)
    spark.dataSource.register(ZipLinesDataSource)
    return spark.read.format(SOURCE_NAME).option("path", ",".join(paths)).option("memberGlob", member_glob).load()

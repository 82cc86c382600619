"""Reading loose per-county member files (not zipped).

Files are read as text split on LF only (a lone CR never ends a line) and
kept as bytes, so invalid UTF-8 reaches the parsers untouched. A line number
that grows with the position in the file is derived from Spark's
monotonically increasing id: partitions of one file are numbered in file
order, so numbers grow within a member, with gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.delivery import COUNTY_FILE


def scan_member_files(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """Lines of loose member files under ``path``: member, line_no, line (bytes)."""
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).option("recursiveFileLookup", True).text(path)
    return text.select(
        F.col("_metadata.file_name").alias("member"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").cast("binary").alias("line"),
    )


def describe_member_files(lines: DataFrame) -> DataFrame:
    """County, kind and date of each distinct member named ``CCC_YYYYMMDD.txt`` or ``CCC_H_YYYYMMDD.txt``."""
    m = F.col("member")
    return (
        lines.select("member")
        .distinct()
        .filter(m.rlike(COUNTY_FILE))
        .select(
            "member",
            F.regexp_extract(m, COUNTY_FILE, 1).alias("county_code"),
            F.when(F.regexp_extract(m, COUNTY_FILE, 2) == "H_", F.lit("history")).otherwise(F.lit("registration")).alias("kind"),
            F.try_to_date(F.regexp_extract(m, COUNTY_FILE, 3), "yyyyMMdd").alias("file_date"),
        )
        .filter(F.col("file_date").isNotNull())
    )

"""Links of fetched download listing pages.

Each page is split into lines; a listing line holds ``<li><a href="...">``
and its first link is taken. Targets ending in ``/`` are folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINK_MARK = '<li><a href="'
DOWNLOAD_ROOT = "/download/"


def listing_lines(pages: DataFrame) -> DataFrame:
    """One row per LF-separated line of each page, numbered from 1; CRs stay in the line."""
    return pages.select("page_id", "url", F.posexplode(F.split(F.col("html"), "\n", -1)).alias("pos", "text")).select(
        "page_id", "url", (F.col("pos") + 1).cast("int").alias("line_no"), "text"
    )


def link_target(text: Column) -> Column:
    """The target of the first link on a line: after the mark, up to the next quote or line end.

    CRs never enter a target.
    """
    start = F.instr(text, LINK_MARK) + F.lit(len(LINK_MARK))
    rest = F.substring(text, start, 1 << 30)
    return F.replace(F.substring_index(rest, '"', 1), F.lit("\r"), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Every listing line's first link: page, line number and raw target."""
    return (
        listing_lines(pages)
        .filter(F.col("text").contains(LINK_MARK))
        .withColumn("target", link_target(F.col("text")))
        .select("page_id", "url", "line_no", "target")
    )


def listing_links(pages: DataFrame) -> DataFrame:
    """File and folder links: folders named without slashes (parents under /download/ dropped)."""
    t = F.col("target")
    is_dir = t.endswith("/")
    return (
        page_links(pages)
        .filter(~(is_dir & t.startswith(DOWNLOAD_ROOT)))
        .select(
            "page_id",
            "line_no",
            F.when(is_dir, F.lit("dir")).otherwise(F.lit("file")).alias("kind"),
            F.when(is_dir, F.replace(t, F.lit("/"), F.lit(""))).otherwise(t).alias("name"),
            F.when(is_dir, F.lit(None).cast("string")).otherwise(F.concat(F.col("url"), t)).alias("url"),
        )
    )


def page_folder(url: Column) -> Column:
    """The path segment after ``/download/`` ('' for the root listing)."""
    after = F.substring_index(url, DOWNLOAD_ROOT, -1)
    return F.when(url.contains(DOWNLOAD_ROOT), F.substring_index(after, "/", 1)).otherwise(F.lit(""))


def plan_downloads(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct URLs of linked files that are not yet among the delivered members."""
    links = page_links(pages).filter(~F.col("target").endswith("/"))
    links = links.select(
        page_folder(F.col("url")).alias("delivery"),
        F.col("target").alias("member"),
        F.concat(F.col("url"), F.col("target")).alias("file_url"),
    )
    held = files.filter(F.col("member").isNotNull()).select("delivery", "member").distinct()
    return links.join(held, ["delivery", "member"], "left_anti").select(F.col("file_url").alias("url")).distinct()


# --- Expected results as SQL (DuckDB) -------------------------------------

_LINKS_SQL = """WITH lines AS (
  SELECT page_id, url, generate_subscripts(string_split(html, chr(10)), 1) AS line_no,
    unnest(string_split(html, chr(10))) AS text
  FROM listing_pages),
links AS (
  SELECT page_id, url, line_no,
    replace(split_part(substr(text, strpos(text, '<li><a href="') + 13), '"', 1), chr(13), '') AS target
  FROM lines WHERE contains(text, '<li><a href="'))"""

LISTING_LINKS_SQL = f"""{_LINKS_SQL}
SELECT page_id, CAST(line_no AS INTEGER) AS line_no,
  CASE WHEN ends_with(target, '/') THEN 'dir' ELSE 'file' END AS kind,
  CASE WHEN ends_with(target, '/') THEN replace(target, '/', '') ELSE target END AS name,
  CASE WHEN ends_with(target, '/') THEN NULL ELSE url || target END AS url
FROM links WHERE NOT (ends_with(target, '/') AND starts_with(target, '/download/'))"""

PLAN_LISTING_DOWNLOADS_SQL = f"""{_LINKS_SQL}
SELECT DISTINCT url || target AS url FROM links l
WHERE NOT ends_with(target, '/')
  AND NOT EXISTS (SELECT 1 FROM delivery_files f WHERE f.member = l.target
    AND f.delivery = CASE WHEN contains(l.url, '/download/')
      THEN split_part(split_part(l.url, '/download/', 2), '/', 1) ELSE '' END)"""

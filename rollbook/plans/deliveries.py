"""Deliveries: listing, parsing and importing raw member lines into dated snapshots.

Imports write into a store with three partitioned tables:

* ``voter_snapshot`` and ``history_snapshot``, partitioned by
  ``extract_date`` and written with dynamic partition overwrite, so an
  import replaces its own delivery's partition and nothing else;
* ``rejects_registration`` and ``rejects_history``, partitioned by
  ``delivery``: refused lines with their reason and field count;

and a versioned ledger ``imported_deliveries``. Deliveries are imported one after
the other, and each is recorded as soon as its partitions are complete: a
restarted run skips exactly those that were finished and redoes the rest
without duplicates.

Raw lines come from a table of lines, or from whole zip archives in a table or a
folder. A damaged archive is quarantined with its name, and the rest goes on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import label_date
from rollbook.layouts import HISTORY_FIELDS, REGISTRATION_FIELDS
from rollbook.sources import delivery as src
from rollbook.sources import listing
from rollbook.sources import parse
from rollbook.plans.context import Job
from rollbook.sources.archives import DAMAGED, archive_lines, archives_in
from rollbook.sources.store import TableStore

ROLE_FIELDS = {"registration": REGISTRATION_FIELDS, "history": HISTORY_FIELDS}
SNAPSHOT_TABLES = {"registration": "voter_snapshot", "history": "history_snapshot"}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# --- Read-only views ---------------------------------------------------------


def scan_delivery_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of text members with provenance; other members are skipped."""
    return src.text_members(Job(spark, tables_dir, "scan_delivery_members").table("delivery_lines"))


def scan_county_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-county member files by county, kind and date."""
    return src.scan_county_files(Job(spark, tables_dir, "scan_county_files").table("delivery_files"))


def select_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history and registration archive chosen for each delivery."""
    return src.select_archives(Job(spark, tables_dir, "select_archives").table("delivery_files"))


def delivery_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery labels as dates, compact and ISO strings."""
    return src.delivery_dates(Job(spark, tables_dir, "delivery_dates").table("delivery_files"))


def pending_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery folders not yet held as stored snapshots."""
    job = Job(spark, tables_dir, "pending_deliveries")
    return src.pending_deliveries(job.table("delivery_files"), src.held_dates(job.roll))


def _typed_lines(job: Job, kind: str) -> DataFrame:
    lines = job.table("delivery_lines")
    return lines.filter(parse.member_kind(F.col("member")) == kind)


def _parse_strict(job: Job, kind: str) -> DataFrame:
    lines = _typed_lines(job, kind)
    job.store.write(f"refused_{kind}_lines", parse.strict_rejects(lines, kind))
    return parse.parse_strict(lines, kind)


def parse_strict_registration(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registration lines accepted by the strict parser (38 fields, valid UTF-8); refused ones are written with a reason."""
    return _parse_strict(Job(spark, tables_dir, "parse_strict_registration", out_dir), "registration")


def parse_strict_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """History lines accepted by the strict parser (5 fields, valid UTF-8); refused ones are written with a reason."""
    return _parse_strict(Job(spark, tables_dir, "parse_strict_history", out_dir), "history")


def parse_lenient_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration lines parsed leniently: ends trimmed, short rows padded."""
    return parse.parse_lenient(_typed_lines(Job(spark, tables_dir, "parse_lenient"), "registration"), "registration")


def parse_lenient_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lines parsed leniently: ends trimmed, short rows padded."""
    return parse.parse_lenient(_typed_lines(Job(spark, tables_dir, "parse_lenient"), "history"), "history")


def delivery_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registration or history line the strict parser refuses, with the reason."""
    job = Job(spark, tables_dir, "delivery_rejects")
    lines = job.table("delivery_lines").withColumn("_kind", parse.member_kind(F.col("member")))
    lines = lines.filter(F.col("_kind").isNotNull())
    expected = F.when(F.col("_kind") == "registration", F.lit(len(REGISTRATION_FIELDS))).otherwise(
        F.lit(len(HISTORY_FIELDS))
    )
    return (
        parse.strict_checks(lines, expected)
        .filter(~F.col("accepted"))
        .select("line_id", "member", "reason", "fields")
    )


def parse_fixed_width_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width lines rendered from the newest history snapshot, parsed back by width."""
    job = Job(spark, tables_dir, "parse_fixed_width_history")
    rendered = job.newest_history_own.select(parse.render_fixed_width(job.newest_history_own).alias("line"))
    return parse.parse_fixed_width(rendered)


def stamp_extract_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted registration lines stamped with their delivery's date."""
    job = Job(spark, tables_dir, "stamp_extract_date")
    rows = parse.parse_strict(_typed_lines(job, "registration"), "registration", keep=("line_id", "file_id"))
    labels = job.table("delivery_files").select("file_id", label_date(F.col("delivery")).alias("extract_date"))
    return rows.join(labels, "file_id", "left").select("line_id", "county_code", "voter_id", "extract_date")


def listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File and folder links of the fetched listing pages."""
    return listing.listing_links(Job(spark, tables_dir, "listing_links").table("listing_pages"))


def plan_listing_downloads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linked files not yet delivered, as full URLs; written as the download list."""
    job = Job(spark, tables_dir, "plan_listing_downloads", out_dir)
    job.store.write("download_list", listing.plan_downloads(job.table("listing_pages"), job.table("delivery_files")))
    return job.store.read("download_list")


# --- Imports -----------------------------------------------------------------


class DeliveryImport:
    """Imports deliveries from raw lines into a store of dated snapshots."""

    def __init__(self, store: TableStore, lines: DataFrame, files: DataFrame):
        self.store = store
        self.spark = store.spark
        self.lines = lines
        self.files = files

    def imported(self, roles) -> set[str]:
        """Deliveries that earlier runs have imported for every one of ``roles``."""
        done = self.store.current("imported_deliveries")
        held = set() if done is None else {(r.delivery, r.role) for r in done.select("delivery", "role").distinct().collect()}
        return {delivery for delivery, _ in held if all((delivery, role) in held for role in roles)}

    def chosen_archives(self, deliveries: list[str]) -> DataFrame:
        """``(delivery, delivery_date, role, archive)`` for the given labels."""
        arch = src.select_archives(self.files.filter(F.col("delivery").isin(deliveries)))
        return arch.select(
            "delivery",
            label_date(F.col("delivery")).alias("delivery_date"),
            F.inline(
                F.array(
                    F.struct(F.lit("registration").alias("role"), F.col("registration_archive").alias("archive")),
                    F.struct(F.lit("history").alias("role"), F.col("history_archive").alias("archive")),
                )
            ),
        ).filter(F.col("archive").isNotNull())

    def with_lines(self, archives: DataFrame) -> DataFrame:
        """``archives`` without those that have no lines to import."""
        return archives.join(self.lines.select("archive").distinct(), "archive", "left_semi")

    def raw_lines(self, deliveries: list[str], archives: list[str]) -> DataFrame:
        """Lines of the named archives. The names reach the scan, which then skips other deliveries' lines."""
        return self.lines.filter(F.col("archive").isin(archives) & F.col("member").endswith(".txt"))

    def _checked_lines(self, archives: DataFrame) -> DataFrame:
        """Text-member lines of the chosen archives, strictly checked against their role's layout.

        One scan of the raw lines serves every role: each line is tagged with
        the role of its archive and checked against that role's field count.
        """
        names = archives.select("delivery", "archive").distinct().collect()
        text = self.raw_lines(sorted({r.delivery for r in names}), sorted({r.archive for r in names}))
        chosen = archives.select(F.col("archive").alias("_archive"), "role", "delivery", "delivery_date")
        tagged = text.join(chosen, text["archive"] == chosen["_archive"]).drop("_archive")
        expected = F.when(F.col("role") == "registration", F.lit(len(REGISTRATION_FIELDS))).otherwise(
            F.lit(len(HISTORY_FIELDS))
        )
        if "damage" not in tagged.columns:
            return parse.strict_checks(tagged, expected).drop("line")
        # An archive's damage passes the checks as a refused line and keeps its own reason.
        line = F.when(F.col("damage").isNull(), F.col("line")).otherwise(F.lit(b"?"))
        checked = parse.strict_checks(tagged.withColumn("line", line), expected)
        return checked.withColumns(
            {
                "reason": F.coalesce("damage", "reason"),
                "fields": F.when(F.col("damage").isNull(), F.col("fields")),
                "accepted": F.col("accepted") & F.col("damage").isNull(),
            }
        ).drop("line", "damage")

    def run(self, deliveries: list[str], roles=("registration", "history"), force: bool = False) -> list[str]:
        """Import the given labels and return the labels imported now.

        Labels recorded by an earlier run for all of ``roles`` are skipped unless ``force`` is set;
        a forced re-import still replaces only the labels' own partitions. Labels of
        one date share its partitions and are imported together.
        """
        todo = sorted(set(deliveries) if force else set(deliveries) - self.imported(roles))
        if not todo:
            return []
        self.store.write("_archives", self.with_lines(self.chosen_archives(todo).filter(F.col("role").isin(list(roles)))))
        archives = self.store.read("_archives")
        by_date: dict[dt.date | None, list[str]] = {}
        for r in archives.select("delivery", "delivery_date").distinct().collect():
            by_date.setdefault(r.delivery_date, []).append(r.delivery)
        self._record([label for label in todo if not any(label in labels for labels in by_date.values())], roles)
        for _, labels in sorted(by_date.items(), key=lambda item: (item[0] is not None, item[0])):
            self._import(archives.filter(F.col("delivery").isin(labels)), roles)
            self._record(labels, roles)
        return todo

    def _import(self, archives: DataFrame, roles) -> None:
        """Replace the partitions of the deliveries in ``archives``, refused lines first."""
        # Every output comes from one parse.
        self.store.write("_checked_lines", self._checked_lines(archives))
        checked = self.store.read("_checked_lines")
        found = checked.groupBy("role", "delivery", "delivery_date").agg(
            F.bool_or("accepted").alias("any_accepted"),
            F.bool_and("accepted").alias("all_accepted"),
            F.bool_and(F.col("reason").eqNullSafe(DAMAGED)).alias("damaged"),
        )
        found = found.collect()
        parts = F.split(F.col("_text"), "\t", -1)
        for role in roles:
            accepted = checked.filter(F.col("accepted") & (F.col("role") == role)).select(
                *[F.get(parts, i).alias(name) for i, name in enumerate(ROLE_FIELDS[role])],
                F.col("delivery_date").alias("extract_date"),
            )
            ids = [c for c in ("line_id", "file_id", "archive", "member", "line_no") if c in checked.columns]
            rejected = checked.filter(~F.col("accepted") & (F.col("role") == role)).select(
                *ids, "reason", "fields", "role", "delivery"
            )
            # A partition that gets no rows is not overwritten: empty what an earlier delivery left there.
            own = [r for r in found if r.role == role]
            self.store.write_partitions(f"rejects_{role}", rejected, ["delivery"])
            clean = [r.delivery for r in own if r.all_accepted]
            self.store.empty_partitions(f"rejects_{role}", "delivery", clean, rejected)
            self.store.write_partitions(SNAPSHOT_TABLES[role], accepted, ["extract_date"])
            # A damaged archive says nothing about its lines, so what is stored stays.
            refused = {r.delivery_date for r in own} - {r.delivery_date for r in own if r.any_accepted or r.damaged}
            self.store.empty_partitions(SNAPSHOT_TABLES[role], "extract_date", refused, accepted)

    def _record(self, deliveries: list[str], roles) -> None:
        if not deliveries:
            return
        done = self.store.current("imported_deliveries")
        rows = self.spark.createDataFrame(
            [(d, role, _now()) for d in deliveries for role in roles], "delivery string, role string, imported_at timestamp"
        )
        self.store.write_version("imported_deliveries", rows if done is None else done.unionByName(rows))

    def snapshot(self, role: str, day) -> DataFrame:
        table = self.store.read_partitioned(SNAPSHOT_TABLES[role])
        cols = ROLE_FIELDS[role] + ["extract_date"]
        if table is None:
            schema = ", ".join(f"{c} string" for c in ROLE_FIELDS[role]) + ", extract_date date"
            return self.spark.createDataFrame([], schema)
        return table.filter(F.col("extract_date") == F.lit(day)).select(*cols)

    def _counts(self, name: str, key: str, alias: str, values: list) -> DataFrame | None:
        """Rows per partition ``key`` of table ``name``, reading only the partitions in ``values``."""
        table = self.store.read_partitioned(name)
        if table is None:
            return None
        return table.filter(F.col(key).isin(values)).groupBy(key).agg(F.count(F.lit(1)).alias(alias))

    def report(self, deliveries: DataFrame) -> DataFrame:
        """Per delivery: accepted registration rows, history rows and rejected lines.

        Only the partitions of the reported deliveries are read, so the
        report does not grow with everything the store holds.
        """
        out = deliveries.select("delivery", "delivery_date")
        listed = out.collect()
        labels = [r["delivery"] for r in listed if r["delivery"] is not None]
        days = [r["delivery_date"] for r in listed if r["delivery_date"] is not None]
        for role, alias in (("registration", "voters"), ("history", "history_rows")):
            counts = self._counts(SNAPSHOT_TABLES[role], "extract_date", alias, days)
            if counts is None:
                out = out.withColumn(alias, F.lit(0).cast("long"))
            else:
                out = out.join(counts.withColumnRenamed("extract_date", "delivery_date"), "delivery_date", "left")
        rejected = None
        for role in ("registration", "history"):
            counts = self._counts(f"rejects_{role}", "delivery", f"_rej_{role}", labels)
            if counts is not None:
                out = out.join(counts, "delivery", "left")
                part = F.coalesce(F.col(f"_rej_{role}"), F.lit(0))
                rejected = part if rejected is None else rejected + part
        out = out.withColumn("rejected", (rejected if rejected is not None else F.lit(0)).cast("long"))
        return out.select(
            "delivery",
            "delivery_date",
            F.coalesce(F.col("voters"), F.lit(0)).cast("long").alias("voters"),
            F.coalesce(F.col("history_rows"), F.lit(0)).cast("long").alias("history_rows"),
            "rejected",
        )


class ArchiveImport(DeliveryImport):
    """Imports deliveries from whole zip archives: ``archive_id``, ``delivery``, ``archive`` and ``content``."""

    def __init__(self, store: TableStore, archives: DataFrame):
        full = archives.filter(F.octet_length("content") > 0)
        # Of archives with one path, the first by id is read.
        first = full.groupBy("delivery", "archive").agg(F.min("archive_id").alias("archive_id"))
        store.write("_listing", first.withColumn("archive_bytes", F.lit(1)))
        super().__init__(store, archives, store.read("_listing"))

    def labels(self) -> list[str]:
        """The delivery labels that can be read as dates."""
        return sorted(r[0] for r in self.files.filter(label_date(F.col("delivery")).isNotNull()).select("delivery").distinct().collect())

    def with_lines(self, archives: DataFrame) -> DataFrame:
        return archives

    def raw_lines(self, deliveries: list[str], archives: list[str]) -> DataFrame:
        chosen = self.files.filter(F.col("delivery").isin(deliveries) & F.col("archive").isin(archives))
        content = self.lines.filter(F.col("delivery").isin(deliveries) & F.col("archive").isin(archives))
        return archive_lines(content.join(chosen, ["delivery", "archive", "archive_id"], "left_semi"), len(archives))


def _default_delivery(job: Job) -> str | None:
    """The newest label that has lines."""
    with_lines = job.table("delivery_lines").select("file_id").distinct()
    files = job.table("delivery_files").select("file_id", "delivery")
    row = (
        files.join(with_lines, "file_id", "left_semi")
        .select("delivery", label_date(F.col("delivery")).alias("d"))
        .distinct()
        .orderBy(F.col("d").desc_nulls_last(), F.col("delivery").desc())
        .first()
    )
    return row["delivery"] if row else None


def _import_one(spark, tables_dir, role, delivery, out_dir, name) -> DataFrame:
    job = Job(spark, tables_dir, name, out_dir)
    label = delivery or _default_delivery(job)
    importer = DeliveryImport(job.store, job.table("delivery_lines"), job.table("delivery_files"))
    # A delivery that is named is imported again and replaces what was held of it.
    importer.run([label], roles=(role,), force=True)
    day = job.spark.range(1).select(label_date(F.lit(label)).alias("d")).first()["d"]
    return importer.snapshot(role, day)


def import_registration_delivery(
    spark: SparkSession, tables_dir: str, delivery: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Import one delivery's registration archive into its dated voter snapshot.

    Default delivery: the newest label with lines. Rejected lines are
    quarantined with line id and reason.
    """
    return _import_one(spark, tables_dir, "registration", delivery, out_dir, "import_registration_delivery")


def import_history_delivery(
    spark: SparkSession, tables_dir: str, delivery: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Import one delivery's history archive into its dated history snapshot."""
    return _import_one(spark, tables_dir, "history", delivery, out_dir, "import_history_delivery")


def import_pending_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import every delivery not yet held as a stored snapshot; report per delivery.

    Restartable: deliveries already recorded by an earlier run are skipped,
    and the report is computed from the store, so a rerun gives the same rows.
    """
    job = Job(spark, tables_dir, "import_pending_deliveries", out_dir)
    files = job.table("delivery_files")
    pending = src.pending_deliveries(files, src.held_dates(job.roll))
    job.store.write("_pending", pending)
    pending = job.store.read("_pending")
    labels = [r["delivery"] for r in pending.select("delivery").collect()]
    importer = DeliveryImport(job.store, job.table("delivery_lines"), files)
    importer.run(labels)
    return importer.report(pending)


def held_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries already held as stored snapshots, re-imported from their archives into the job's store.

    A re-import replaces only each held delivery's own partitions; a
    held delivery without archives leaves its partitions untouched.
    """
    job = Job(spark, tables_dir, "held_deliveries", out_dir)
    held = src.held_deliveries(job.table("delivery_files"), src.held_dates(job.roll))
    job.store.write("_held", held)
    held = job.store.read("_held")
    importer = ArchiveImport(job.store, job.table("delivery_archives"))
    labels = {r["delivery"] for r in held.select("delivery").collect()}
    importer.run([label for label in importer.labels() if label in labels], force=True)
    return held


def import_delivery_archives(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, folder: str | None = None, force: bool = False
) -> DataFrame:
    """Import whole deliveries of zip archives; returns the accepted registration lines of all of them.

    Archives come from the table ``delivery_archives``, or from ``folder``
    (``<folder>/<Mon_DD_YYYY>/*.zip``). Each delivery gets one registration and one
    history partition. Refused lines are quarantined with archive, member and
    reason; a damaged archive is quarantined as one row with the reason
    ``damaged_archive``. Deliveries that an earlier run finished are skipped unless ``force`` is set.
    """
    job = Job(spark, tables_dir, "import_delivery_archives", out_dir)
    importer = ArchiveImport(job.store, archives_in(spark, folder) if folder else job.table("delivery_archives"))
    labels = importer.labels()
    importer.run(labels, force=force)
    days = [r[0] for r in importer.files.filter(F.col("delivery").isin(labels)).select(label_date(F.col("delivery"))).distinct().collect()]
    table = importer.store.read_partitioned(SNAPSHOT_TABLES["registration"])
    if table is None:
        return importer.snapshot("registration", None)
    return table.filter(F.col("extract_date").isin(days)).select(*REGISTRATION_FIELDS, "extract_date")


def import_archives(spark: SparkSession, deliveries_root: str, out_dir: str, deliveries=None) -> DataFrame:
    """Import delivery folders of zip archives and report rows and refused lines of each.

    ``deliveries`` are the labels to import, by default all.
    """
    importer = ArchiveImport(TableStore(spark, out_dir), archives_in(spark, deliveries_root))
    labels = deliveries or importer.labels()
    importer.run(labels)
    report = importer.files.select("delivery", label_date(F.col("delivery")).alias("delivery_date")).distinct()
    return importer.report(report.filter(F.col("delivery").isin(labels)))


# --- Expected results as SQL (DuckDB) -------------------------------------

_ARCHIVE_LINES_SQL = f"""labelled AS (
  SELECT DISTINCT delivery, {src.LABEL_DATE_SQL} AS delivery_date FROM delivery_files),
archives AS ({src.SELECT_ARCHIVES_SQL}),
chosen AS (
  SELECT a.delivery, l.delivery_date, 'registration' AS role, registration_archive AS archive
  FROM archives a JOIN labelled l USING (delivery) WHERE registration_archive IS NOT NULL
  UNION ALL
  SELECT a.delivery, l.delivery_date, 'history', history_archive
  FROM archives a JOIN labelled l USING (delivery) WHERE history_archive IS NOT NULL),
raw AS (
  SELECT c.delivery, c.delivery_date, c.role, x.line_id,
    regexp_extract_all(hex(x.line), '..') AS b, TRY(decode(x.line)) AS t
  FROM delivery_lines x JOIN chosen c USING (archive) WHERE ends_with(x.member, '.txt')),
checked AS (
  SELECT *, len(list_filter(b, lambda v: v <> '0D')) AS kept_bytes, len(list_filter(b, lambda v: v = '09')) + 1 AS fields,
    replace(t, chr(13), '') AS s, CASE role WHEN 'registration' THEN 38 ELSE 5 END AS expected
  FROM raw)"""

_NEWEST_WITH_LINES_SQL = f"""newest_label AS (
  SELECT delivery FROM delivery_files WHERE file_id IN (SELECT file_id FROM delivery_lines)
  GROUP BY delivery ORDER BY max({src.LABEL_DATE_SQL}) DESC NULLS LAST, delivery DESC LIMIT 1)"""


def _import_one_sql(role: str) -> str:
    fields = ROLE_FIELDS[role]
    cols = ", ".join(f"string_split(s, chr(9))[{i}] AS {name}" for i, name in enumerate(fields, start=1))
    return f"""WITH {_ARCHIVE_LINES_SQL}, {_NEWEST_WITH_LINES_SQL}
SELECT {cols}, delivery_date AS extract_date FROM checked
WHERE role = '{role}' AND delivery = (SELECT delivery FROM newest_label)
  AND kept_bytes > 0 AND t IS NOT NULL AND fields = expected"""


IMPORT_REGISTRATION_DELIVERY_SQL = _import_one_sql("registration")
IMPORT_HISTORY_DELIVERY_SQL = _import_one_sql("history")

IMPORT_PENDING_DELIVERIES_SQL = f"""WITH {_ARCHIVE_LINES_SQL},
pending AS ({src.PENDING_DELIVERIES_SQL}),
counts AS (
  SELECT delivery,
    count(*) FILTER (WHERE role = 'registration' AND t IS NOT NULL AND fields = expected) AS voters,
    count(*) FILTER (WHERE role = 'history' AND t IS NOT NULL AND fields = expected) AS history_rows,
    count(*) FILTER (WHERE t IS NULL OR fields <> expected) AS rejected
  FROM checked WHERE kept_bytes > 0 GROUP BY delivery)
SELECT p.delivery, p.delivery_date, coalesce(c.voters, 0) AS voters,
  coalesce(c.history_rows, 0) AS history_rows, coalesce(c.rejected, 0) AS rejected
FROM pending p LEFT JOIN counts c USING (delivery)"""

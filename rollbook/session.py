"""Session helpers: a tuned builder and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: bytewise text, UTC timestamps, adaptive
# execution with skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
}

STORE_CONF_KEY = "rollbook.store.dir"


def builder(master: str | None = None, app_name: str = "rollbook", **conf: str):
    """Return a ``SparkSession.Builder`` carrying the package defaults."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        b = b.config(key, value)
    return b


def apply_defaults(spark: SparkSession) -> None:
    """Set runtime SQL defaults that the caller has not set already."""
    for key, value in DEFAULT_CONF.items():
        if key == "spark.ui.enabled":
            continue
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Jobs that overwrite a snapshot must replace only the partitions they write.
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and lineage cuts.

    Order of preference: ``rollbook.store.dir``, the cluster's
    ``spark.checkpoint.dir``, then, on one machine only, the SQL warehouse folder.
    """
    for key in (STORE_CONF_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"Set spark.checkpoint.dir or {STORE_CONF_KEY} to a folder that all machines of the cluster share.")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rollbook"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/rollbook-runs/{job}/{uuid.uuid4().hex}"

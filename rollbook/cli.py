"""Command line: run one job over a folder of tables.

    python -m rollbook address_report --tables /data/rolls --out /shared/reports/2025-06
    python -m rollbook county_extract --tables /data/rolls --county ORA --result /shared/ora.parquet
    python -m rollbook import_delivery_archives --tables /data/rolls --folder /data/deliveries --out /shared/snapshots

``--out`` is where a job writes its tables (default: a fresh folder under the
shared folder); ``--result`` stores the returned rows as Parquet, otherwise a
few rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from rollbook.plans import addresses, analytics, deliveries, lookups, masters, quality, snapshots, spans, subsets, votes

MODULES = [addresses, analytics, deliveries, lookups, masters, quality, snapshots, spans, subsets, votes]


def jobs() -> dict:
    """Every job: public functions of the plan modules whose first two parameters are spark, tables_dir."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder for the tables the job writes")
    parser.add_argument("--county", help="county code for county jobs")
    parser.add_argument("--delivery", help="delivery label for single-delivery imports")
    parser.add_argument("--folder", help="folder of delivery folders with zip archives, for archive imports")
    parser.add_argument("--result", help="write the returned rows here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --result is not given")
    args = parser.parse_args(argv)

    from rollbook.session import builder

    spark = builder().getOrCreate()
    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    for option in ("out", "county", "delivery", "folder"):
        name = "out_dir" if option == "out" else option
        value = getattr(args, option)
        if value is not None and name in params:
            kwargs[name] = value
    df = fn(spark, args.tables, **kwargs)
    if args.result:
        df.write.mode("overwrite").parquet(args.result)
    else:
        df.show(args.show, truncate=False)

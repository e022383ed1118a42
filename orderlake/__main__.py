"""Command line: run one job over a folder of tables and write or show its result.

    python -m orderlake list
    python -m orderlake run reports.most_sold_products --tables s3a://bucket/retail \\
        --out s3a://bucket/out/most_sold --format parquet
    python -m orderlake run sales.cohort_retention --tables /data/retail --show 20
    python -m orderlake publish most-sold-products --tables /data/retail --to /data/warehouse
    python -m orderlake publish order-summary --delivered /data/delivered --to /data/warehouse
    python -m orderlake load /data/delivered --file cleaned_products.csv=PRODUCTS --to /data/warehouse
    python -m orderlake refresh /data/delivered --to jdbc:postgresql://host/shop --schema SALES --login login.json

A job is ``<module>.<name>`` for a function ``<name>_at(spark, tables)`` in
``orderlake.plans``; its result is written with Spark's writer (replacing the output
folder) or shown.

``publish``, ``load`` and ``refresh`` replace tables in a target: a folder, or a database
given by its JDBC URL with a JSON file of connection properties (user, password, driver).
A table whose input file is missing is skipped and keeps its rows. Every command adds the
status of its tables to the table LOAD_STATUS of the target, and ends with exit code 1 if one
was not published.
"""

from __future__ import annotations

import argparse
import importlib
import json
import pkgutil
import sys
from pathlib import Path

import orderlake.plans as plans
from orderlake.plans import loads, reports
from orderlake.session import build_session
from orderlake.sinks.targets import FolderTarget, JdbcTarget, Target
from orderlake.sources.files import list_files

SUFFIX = "_at"
REPORTS = {"most-sold-products": (reports.MOST_SOLD_TABLE, reports.publish_most_sold_products),
           "order-summary": (reports.ORDER_SUMMARY_TABLE, reports.publish_order_summary)}


def available_jobs() -> list[str]:
    names = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"orderlake.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith(SUFFIX) and callable(getattr(module, attr)):
                names.append(f"{info.name}.{attr[:-len(SUFFIX)]}")
    return sorted(names)


def resolve(job: str):
    module_name, _, name = job.partition(".")
    module = importlib.import_module(f"orderlake.plans.{module_name}")
    return getattr(module, f"{name}{SUFFIX}")


def target_of(args: argparse.Namespace) -> Target:
    if not args.to.startswith("jdbc:"):
        return FolderTarget(args.to)
    login = json.loads(Path(args.login).read_text()) if args.login else {}
    return JdbcTarget(args.to, args.schema, login)


def fill_target(args: argparse.Namespace) -> int:
    """Run ``publish``, ``load`` or ``refresh``; 1 if a table was not published."""
    spark, target = build_session(f"orderlake {args.command}", master=args.master), target_of(args)
    if args.command == "publish":
        table, publish = REPORTS[args.report]
        if args.tables:
            publish(spark, args.tables, target)
            result = loads.LoadResult(table, "loaded", target.read(spark, table).count())
        else:
            delivered = {f.name: f.path for f in list_files(spark, args.delivered)}
            result = loads.publish_report_from_files(spark, delivered, target, table, show=True)
        status = loads.status_frame(spark, [result])
    elif args.command == "load":
        named = [entry.partition("=") for entry in args.file]
        status = loads.load_manifest(spark, args.folder, [loads.ManifestEntry(f, t, args.limit) for f, _, t in named], target)
    else:
        status = loads.refresh_warehouse(spark, args.folder, target, args.prefix)
    status.show(truncate=False)
    loads.record_status(spark, target, status)
    return int(not status.where("status in ('failed', 'skipped')").isEmpty())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="<module>.<job>, see 'list'")
    run.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    run.add_argument("--out", help="output folder (replaced)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    publish = sub.add_parser("publish", help="build a report and replace its table")
    publish.add_argument("report", choices=sorted(REPORTS))
    source = publish.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <name>.parquet tables")
    source.add_argument("--delivered", help="folder of the delivered cleaned_*.csv files")
    load = sub.add_parser("load", help="load CSV files into tables of their own")
    load.add_argument("folder", help="folder of the delivered files")
    load.add_argument("--file", action="append", required=True, metavar="NAME=TABLE", help="may be repeated")
    load.add_argument("--limit", type=int, help="load only the first rows of each file")
    refresh = sub.add_parser("refresh", help="load all delivered files and rebuild the reports")
    refresh.add_argument("folder", help="folder of the delivered files")
    refresh.add_argument("--prefix", default="cleaned_", help="names of the files to take start with this")
    for command in (publish, load, refresh):
        command.add_argument("--to", required=True, help="target folder or JDBC URL")
        command.add_argument("--schema", help="database schema")
        command.add_argument("--login", help="JSON file of JDBC connection properties")
    for command in (run, publish, load, refresh):
        command.add_argument("--master", help="Spark master, for local runs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(available_jobs()))
        return 0
    if args.command != "run":
        return fill_target(args)
    spark = build_session(f"orderlake {args.job}", master=args.master)
    result = resolve(args.job)(spark, args.tables)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())

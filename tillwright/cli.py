"""Command line for the jobs, for ``spark-submit`` or ``python -m tillwright``.

Spark settings (master, ``spark.checkpoint.dir``, memory) come from the submitting
environment; every path is an argument.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwright.plans import jobs
from tillwright.schemas import SALE_MESSAGE_SCHEMA
from tillwright.sources.database import snapshot_jdbc_table
from tillwright.sources.files import compact_files, land_csv, read_csv
from tillwright.streaming.ingest import ingest_sales_stream, run_checkpointed


def _props(pairs: Sequence[str]) -> dict[str, str]:
    return dict(p.split("=", 1) for p in pairs)


def _target(path: str | None, url: str | None, table: str | None, props: Sequence[str]):
    if url:
        return jobs.JdbcTarget(url, table, _props(props))
    return path


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwright", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("land-csv", help="land a CSV drop in the raw zone, trimmed")
    p.add_argument("src")
    p.add_argument("dst")
    p.add_argument("--sep", default=",")
    p.add_argument("--mode", default="errorifexists")

    p = sub.add_parser("snapshot-stores", help="copy the store table to the raw zone as CSV")
    p.add_argument("--url", required=True)
    p.add_argument("--table", default="stores")
    p.add_argument("--prop", action="append", default=[], help="JDBC property key=value")
    p.add_argument("--split-column", default="store_id")
    p.add_argument("--lower", type=int, help="default: the least key in the table")
    p.add_argument("--upper", type=int, help="default: the greatest key in the table")
    p.add_argument("--splits", type=int, default=8)
    p.add_argument("--mode", default="errorifexists")
    p.add_argument("dst")

    p = sub.add_parser("ingest-stream", help="land the sales topic as JSON lines, one folder per batch")
    p.add_argument("out")
    p.add_argument("checkpoint")
    p.add_argument("--source", default="kafka", help="kafka, or a file format for dumped records")
    p.add_argument("--source-path")
    p.add_argument("--option", action="append", default=[], help="source option key=value")
    p.add_argument("--trigger", default="5 seconds")
    p.add_argument("--available-now", action="store_true", help="stop once caught up")

    p = sub.add_parser("compact", help="rewrite landed JSON as a chosen number of files")
    p.add_argument("src")
    p.add_argument("dst")
    p.add_argument("--files", type=int, default=None, help="default: as many as the data needs")
    p.add_argument("--mode", default="errorifexists")

    for name, help_text in (("clean-batch", "clean the landed CSV drop"),
                            ("clean-stream", "clean the landed or compacted stream"),
                            ("clean-stores", "clean the store snapshot")):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("src")
        p.add_argument("target", nargs="?", help="curated Parquet folder")
        p.add_argument("--url", help="write to this JDBC database instead")
        p.add_argument("--table")
        p.add_argument("--prop", action="append", default=[])
        p.add_argument("--mode", default="errorifexists")
        if name != "clean-stores":
            p.add_argument("--exact", action="store_true", help="exact instead of approximate quartiles")

    p = sub.add_parser("report", help="print the sales, time or geography reports")
    p.add_argument("analysis", choices=("sales", "time", "geo"))
    p.add_argument("batch")
    p.add_argument("stream")
    p.add_argument("stores")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tillwright-{args.command}").getOrCreate()
    cmd = args.command
    if cmd == "land-csv":
        land_csv(read_csv(spark, args.src, sep=args.sep), args.dst, args.mode)
    elif cmd == "snapshot-stores":
        snapshot_jdbc_table(spark, args.url, args.table, args.dst, _props(args.prop), args.split_column,
                            args.lower, args.upper, args.splits, args.mode)
    elif cmd == "ingest-stream":
        q = ingest_sales_stream(spark, args.out, args.checkpoint, source=args.source,
                                source_path=args.source_path, options=_props(args.option),
                                available_now=args.available_now, trigger=args.trigger)
        run_checkpointed(q)
    elif cmd == "compact":
        compact_files(spark, args.src, args.dst, args.files, SALE_MESSAGE_SCHEMA, mode=args.mode)
    elif cmd in ("clean-batch", "clean-stream", "clean-stores"):
        target = _target(args.target, args.url, args.table, args.prop)
        if target is None:
            raise SystemExit("give a target folder or --url and --table")
        if cmd == "clean-batch":
            jobs.clean_batch_sales_job(spark, args.src, target, args.mode, exact=args.exact)
        elif cmd == "clean-stream":
            jobs.clean_stream_sales_job(spark, args.src, target, args.mode, exact=args.exact)
        else:
            jobs.clean_stores_job(spark, args.src, target, args.mode)
    elif cmd == "report":
        analysis = {"sales": jobs.sales_analysis, "time": jobs.time_analysis, "geo": jobs.geo_analysis}
        jobs.run_analysis(spark, analysis[args.analysis], args.batch, args.stream, args.stores).show()


if __name__ == "__main__":
    main()

"""Command line: run a catalog query or a job.

    spark-submit --py-files tradegrid.zip tradegrid/__main__.py query product_totals /data/tables /data/out/pt
    python -m tradegrid energy-job /landing/energy /data/out/totalConsumptionAndProduction
    python -m tradegrid trade-job /landing/trade /data/kv/current /data/out /data/kv
    python -m tradegrid migration-job /data/kv /data/documents --run-id 2024-04
    python -m tradegrid trade-documents-job /landing/trade /data/kv/current /data/live --run-id 2024
    python -m tradegrid chart-data-job /landing/energy /landing/trade /data/charts
    python -m tradegrid meter-series-job /landing/energy /data/meters
    python -m tradegrid documents-sync-job /data/kv /data/documents.json /data/synced --run-id 2024-05

``query`` writes the named result as Parquet. The energy and trade jobs read
delivered text files (every file under the input folder) and write their text
result folders; ``trade-job`` also publishes into the key-value store, which
starts from a Parquet table. ``--run-id`` with ``--resume`` restarts a stopped
run of the same id.

``migration-job`` appends documents made from a store to collections, and
``trade-documents-job`` does both for each delivery folder of its input. Started
again with the same ``--run-id``, they go on where they stopped.
``chart-data-job`` writes result folders and, in ``points``, the data of all
charts made from them.

``meter-series-job`` and ``documents-sync-job`` write versioned tables, with what
they replaced or couldn't read beside them. Documents are read as JSON Lines if
their path ends in ``.json``, else as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tradegrid.plans import jobs, queries
from tradegrid.plans.document_sync import documents_sync_job
from tradegrid.plans.meter_series import meter_series_job
from tradegrid.plans.store import read_store
from tradegrid.sources.kv import DOC_SCHEMA, read_documents, read_kv
from tradegrid.sources.lines import read_text_lines


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradegrid")
    sub = parser.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a catalog query and write it as Parquet")
    q.add_argument("name")
    q.add_argument("tables_dir")
    q.add_argument("out")

    e = sub.add_parser("energy-job", help="energy totals per timestamp from delivered meter files")
    e.add_argument("input")
    e.add_argument("out")
    e.add_argument("--quarantine")
    e.add_argument("--run-id")
    e.add_argument("--resume", action="store_true")

    t = sub.add_parser("trade-job", help="trade results from delivered customs files")
    t.add_argument("input")
    t.add_argument("previous_kv")
    t.add_argument("out_root")
    t.add_argument("kv_root")
    t.add_argument("--quarantine")
    t.add_argument("--run-id")
    t.add_argument("--resume", action="store_true")

    m = sub.add_parser("migration-job", help="documents from the entries of a key-value store")
    m.add_argument("kv_root")
    m.add_argument("documents")
    m.add_argument("--run-id", required=True)

    d = sub.add_parser("trade-documents-job", help="one trade run per delivery folder into a live store, then its migration")
    d.add_argument("input")
    d.add_argument("previous_kv")
    d.add_argument("work_root")
    d.add_argument("--run-id", required=True)

    c = sub.add_parser("chart-data-job", help="the points of all charts from delivered meter and customs files")
    c.add_argument("energy_input")
    c.add_argument("trade_input")
    c.add_argument("out_root")

    h = sub.add_parser("meter-series-job", help="one hourly series per meter from delivered meter files")
    h.add_argument("input")
    h.add_argument("out_root")

    y = sub.add_parser("documents-sync-job", help="document collections corrected from a key-value store")
    y.add_argument("kv_root")
    y.add_argument("documents")
    y.add_argument("out_root")
    y.add_argument("--run-id", required=True)

    args = parser.parse_args(argv)
    fn = None
    if getattr(args, "resume", False) and not args.run_id:
        parser.error("--resume needs the --run-id of the stopped run")
    if args.command == "query":
        aliases = {"trade_records": "trade_record_rows", "energy_readings": "energy_reading_rows"}
        fn = getattr(queries, aliases.get(args.name, args.name), None)
        if fn is None or args.name.startswith("_") or not callable(fn):
            parser.error(f"unknown query: {args.name}")
    spark = SparkSession.builder.appName(f"tradegrid {args.command}").getOrCreate()
    if fn is not None:
        fn(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out)
    elif args.command == "energy-job":
        jobs.energy_job(spark, read_text_lines(spark, args.input), args.out, args.quarantine, args.run_id, args.resume)
    elif args.command == "trade-job":
        jobs.trade_job(
            spark,
            read_text_lines(spark, args.input),
            read_kv(spark, args.previous_kv),
            args.out_root,
            args.kv_root,
            args.quarantine,
            args.run_id,
            args.resume,
        )
    elif args.command == "chart-data-job":
        lines = (read_text_lines(spark, x) for x in (args.energy_input, args.trade_input))
        points = jobs.chart_data_job(spark, *lines, f"{args.out_root}/results", f"{args.out_root}/quarantine")
        points.write.mode("errorifexists").parquet(f"{args.out_root}/points")
    elif args.command == "meter-series-job":
        meter_series_job(spark, read_text_lines(spark, args.input), args.out_root)
    elif args.command == "documents-sync-job":
        documents_sync_job(spark, read_store(spark, args.kv_root), read_documents(spark, args.documents), args.out_root, args.run_id)
    else:
        none = spark.createDataFrame([], DOC_SCHEMA)
        if args.command == "migration-job":
            jobs.migration_job(spark, read_store(spark, args.kv_root), none, args.documents, args.run_id)
        else:
            jobs.trade_documents_job(spark, read_text_lines(spark, args.input), read_kv(spark, args.previous_kv), none, args.work_root, args.run_id)
    return 0


if __name__ == "__main__":
    sys.exit(main())

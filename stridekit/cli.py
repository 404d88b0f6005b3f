"""Command line: run a report over a data folder, or a load job into a table store.

    python -m stridekit list
    python -m stridekit report weekly_distance_trend /data/fitness --out /reports/trend
    python -m stridekit load /landing/batch /warehouse/fitness --run-time "2026-12-31 23:59:59"
    python -m stridekit backfill /landing/batch /warehouse/fitness
    python -m stridekit refresh /landing/batch /warehouse/fitness /warehouse/reports
    python -m stridekit stream /landing/activities /landing/batch /warehouse/fitness \\
        /warehouse/stream /checkpoints/stream [--once]
    python -m stridekit erase /warehouse/fitness /warehouse/fitness-erased 1000000007

Under spark-submit the master and resources come from the submit command.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import MapType

from stridekit.plans import (erase, fitness, ingest, load, races, refresh, run_mix, sessions, towns, training,
                             trends, zones)
from stridekit.session import build_session, remove_scratch

SUFFIX = "_from_tables"


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report runnable over a data folder, by name."""
    found = {}
    for module in (trends, run_mix, zones, races, training, fitness, sessions, ingest, towns):
        for attr in dir(module):
            if attr.endswith(SUFFIX):
                found[attr[: -len(SUFFIX)]] = getattr(module, attr)
    return dict(sorted(found.items()))


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="stridekit", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    r = sub.add_parser("report", help="run one report over a data folder")
    r.add_argument("name")
    r.add_argument("tables")
    r.add_argument("--where", help="SQL condition on the report's columns, for example \"location = 'Bath'\"")
    r.add_argument("--out", help="write the result as Parquet here (replacing it)")
    r.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    for name in ("load", "backfill"):
        c = sub.add_parser(name, help=f"{name} a landed batch into a table store")
        c.add_argument("batch")
        c.add_argument("store")
        if name == "load":
            c.add_argument("--run-time", help="time to log the load at (default: now)")
    f = sub.add_parser("refresh", help="load the batch, then rebuild every report table")
    f.add_argument("batch")
    f.add_argument("store")
    f.add_argument("reports")
    f.add_argument("--run-time", help="time to log the load at (default: now)")
    s = sub.add_parser("stream", help="run the streaming load over landed JSON-lines files")
    for arg in ("landing", "batch", "store", "out", "checkpoint"):
        s.add_argument(arg)
    s.add_argument("--once", action="store_true", help="read what has landed, then stop")
    e = sub.add_parser("erase", help="write the tables of a data folder without some athletes' data")
    e.add_argument("tables")
    e.add_argument("out", help="a new folder")
    e.add_argument("athletes", type=int, nargs="+")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(reports()))
        return 0
    spark = build_session(f"stridekit-{args.command}")
    if args.command == "report":
        df = reports()[args.name](spark, args.tables)
        df = df.where(args.where) if args.where else df
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.orderBy(*[c for c in df.columns if not isinstance(df.schema[c].dataType, MapType)]) \
                .show(args.show, truncate=False)
    elif args.command == "load":
        n = load.incremental_load(spark, load.Batch.from_folder(spark, args.batch),
                                  load.TableStore(args.store), args.run_time).count()
        print(f"loaded {n} runs")
    elif args.command == "backfill":
        n = load.backfill_late_uploads(spark, load.Batch.from_folder(spark, args.batch),
                                       load.TableStore(args.store)).count()
        print(f"backfilled {n} runs")
    elif args.command == "refresh":
        refresh.dashboard_refresh(spark, load.Batch.from_folder(spark, args.batch),
                                  load.TableStore(args.store), args.reports,
                                  args.run_time).show(50, False)
    elif args.command == "stream":
        from stridekit.streaming import load_stream
        q = load_stream.start_streaming_load(
            spark, args.landing, args.batch, load.TableStore(args.store), args.out, args.checkpoint,
            available_now=args.once)
        q.awaitTermination()
    elif args.command == "erase":
        erase.erase_athletes(spark, args.tables, args.out, args.athletes).show(truncate=False)
    remove_scratch(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m usagelens usage_metrics /data/warehouse --out /data/reports/usage_metrics
    python -m usagelens build /data/warehouse --out /data/usage

Without ``--out`` the first rows are printed. ``build`` runs the full daily build and
writes every layer below ``--out``. ``incremental`` appends new visits to the log staged there
and rebuilds the rest; with ``--refresh TENANT`` it loads that tenant's whole history anew.
"""

from __future__ import annotations

import argparse
import inspect

from usagelens import jobs
from usagelens.plans.build import build_marts, check_sources, daily_incremental_build
from usagelens.session import build_session
from usagelens.sources.tables import read_sources


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "models"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="usagelens", description="Run a usage analytics job.")
    parser.add_argument("job", help="a job name, or 'build' for the full layered build", choices=_job_names() + ["build", "incremental"])
    parser.add_argument("root", help="folder holding the warehouse tables")
    parser.add_argument("--out", help="output folder (Parquet, partitioned by tenant)")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--allow-shared-sources", action="store_true", help="report tenants that share a source location instead of failing")
    parser.add_argument("--refresh", help="tenant whose whole history 'incremental' loads anew")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.job in ("build", "incremental"):
        if not args.out:
            parser.error(f"{args.job} needs --out")
        policy = "report" if args.allow_shared_sources else "fail"
        if args.job == "build":
            build_marts(spark, args.root, args.out, shared_sources=policy)
            return
        sources = read_sources(spark, args.root)
        check_sources(sources["tenants"], policy)
        daily_incremental_build(spark, sources, f"{args.out}/staged_logs", args.out, refresh=args.refresh)
        return
    df = getattr(jobs, args.job)(spark, args.root)
    if args.out:
        writer = df.write.mode("overwrite")
        if "org" in df.columns and len(df.columns) > 1:
            writer = writer.partitionBy("org")
        writer.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

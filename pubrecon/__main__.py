"""Command line.

``python -m pubrecon list``                      the jobs and what they return
``python -m pubrecon run JOB TABLES OUT``        one job's result, written to OUT as Parquet
``python -m pubrecon publish TABLES OUT``        the matched, unmatched and combined CSV files
``python -m pubrecon stage TABLES OUT``          the staged and quarantined export tables

``TABLES`` is the folder holding the export tables as Parquet; ``OUT`` must not
exist yet. ``--master`` and ``--shuffle-partitions`` size the session.
"""

from __future__ import annotations

import argparse

from pubrecon.plans.jobs import JOBS
from pubrecon.plans.publications import stage_exports, write_published_files
from pubrecon.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="pubrecon")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    publish = sub.add_parser("publish", help="write the matched, unmatched and combined CSV files")
    stage = sub.add_parser("stage", help="write the staged and quarantined export tables")
    for cmd in (run, publish, stage):
        cmd.add_argument("tables")
        cmd.add_argument("out")
        cmd.add_argument("--master", default=None)
        cmd.add_argument("--shuffle-partitions", type=int, default=None)
    args = p.parse_args(argv)
    if args.cmd == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master, args.shuffle_partitions)
    if args.cmd == "publish":
        write_published_files(spark, args.tables, args.out).show(truncate=False)
    elif args.cmd == "stage":
        stage_exports(spark, args.tables, args.out).show(truncate=False)
    else:
        JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()

"""Command line: run one job over an extract folder, or start the continuous refresh.

    python -m switchboard job status_board --extract s3://extracts/today --out s3://reports/board
    python -m switchboard refresh --extract s3://extracts/live --work hdfs:///shared/refresh

On a cluster, ship the package with ``spark-submit --py-files switchboard.zip`` and
run this file with the same arguments.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from switchboard.plans import calls, io, live, quality, streams, views, workforce
from switchboard.session import apply_job_settings
from switchboard.streaming.refresh import refresh_to_end, start_refresh

MODULES = (live, calls, workforce, quality, views, io, streams)


def jobs() -> dict:
    """Every job of ``switchboard.plans`` that needs only a session and an extract folder, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            extra = list(inspect.signature(fn).parameters.values())[2:]
            if all(p.default is not inspect.Parameter.empty for p in extra):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="switchboard")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("job", help="run one job and write its result as Parquet")
    run.add_argument("name", choices=sorted(jobs()))
    run.add_argument("--extract", required=True, help="folder with one Parquet file per source table")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--as-of", help="refresh instant, yyyy-MM-dd HH:mm:ss (jobs that take one)")
    refresh = sub.add_parser("refresh", help="start the continuous refresh of cards and board")
    refresh.add_argument("--extract", required=True, help="folder the source files arrive in")
    refresh.add_argument("--work", required=True, help="shared folder for progress, landed rows and versions")
    refresh.add_argument("--every", default="30 seconds", help="trigger interval")
    refresh.add_argument("--once", action="store_true",
                         help="process what has arrived, publish, and stop (for a scheduler)")
    refresh.add_argument("--as-of", help="fixed refresh instant (default: the clock at each tick)")
    refresh.add_argument("--exclude", nargs="*", default=[], help="documents whose pauses are not shown")
    refresh.add_argument("--jdbc-url", help="publish to existing database tables at this JDBC URL")
    refresh.add_argument("--jdbc-property", nargs="*", default=[], metavar="KEY=VALUE",
                         help="JDBC connection properties (user, password, driver, ...)")
    args = parser.parse_args(argv)

    spark = apply_job_settings(SparkSession.builder.appName(f"switchboard-{args.command}").getOrCreate())
    if args.command == "job":
        fn = jobs()[args.name]
        kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
        fn(spark, args.extract, **kwargs).write.mode("errorifexists").parquet(args.out)
    else:
        jdbc = None
        if args.jdbc_url:
            jdbc = {"url": args.jdbc_url, "properties": dict(p.split("=", 1) for p in args.jdbc_property)}
        options = {"as_of": args.as_of, "excluded_documents": args.exclude, "jdbc": jdbc}
        if args.once:
            refresh_to_end(spark, args.extract, args.work, **options)
            return
        query = start_refresh(spark, args.extract, args.work, trigger={"processingTime": args.every}, **options)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


if __name__ == "__main__":
    main()

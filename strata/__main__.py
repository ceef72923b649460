"""Command line: run the daily refresh, or any table job, as a Spark application.

    python -m strata refresh --root /envs/prod --landing /landing/prod [--full-refresh]
    python -m strata run monitoring job_run_history --tables /data/logs --out /reports/job_runs --as-of now

Under ``spark-submit`` the session comes from the submit options; the checkpoint folder must be
set with ``--conf spark.checkpoint.dir=<shared folder>``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

JOB_MODULES = ("analytics", "checks", "deliveries", "monitoring", "quality", "reports", "sales")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="take new landed files, rebuild refined and summary tables, run the checks")
    refresh.add_argument("--root", required=True, help="environment root folder")
    refresh.add_argument("--landing", required=True, help="landing folder with <entity>_<yyyyMMdd>*.csv files")
    refresh.add_argument("--corrections", action="store_true", help="read taken files again that were overwritten since")
    refresh.add_argument("--changed-columns", action="store_true", help="take files with reordered or further columns too")
    refresh.add_argument("--full-refresh", action="store_true", help="forget taken files and rebuild from all files")
    back = commands.add_parser("roll-back", help="put readers back on the tables of an earlier refresh run")
    back.add_argument("--root", required=True, help="environment root folder")
    back.add_argument("--run", required=True, type=int, help="number of the run in the run log")
    board = commands.add_parser("dashboard", help="store the four monitoring reports as one table")
    board.add_argument("--tables", required=True, help="folder of the log tables")
    board.add_argument("--root", required=True, help="folder of the stored table; its rows are replaced")
    board.add_argument("--name", help="part of the names of jobs and pipelines, in their case")
    board.add_argument("--job-id", dest="job_ids", action="append", help="job whose usage is reported; may be repeated")
    board.add_argument("--pipeline-id", dest="pipeline_ids", action="append", help="pipeline whose usage is reported; may be repeated")
    board.add_argument("--as-of", help="end of the period as an ISO time, by default now")
    board.add_argument("--days", type=int, help="length of the period")
    run = commands.add_parser("run", help="run one table job and write its result as Parquet")
    run.add_argument("module", choices=JOB_MODULES)
    run.add_argument("job", help="job name, e.g. customer_sales_summary")
    run.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output folder (must not exist)")
    run.add_argument("--as-of", help="for jobs over a trailing period: its end as an ISO time or date, or 'now'")
    run.add_argument("--days", type=int, help="for the same jobs: length of the period")
    run.add_argument("--pattern", help="for histories by name: LIKE pattern of the names")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    if args.command == "refresh":
        from strata.plans.refresh import refresh as run_refresh

        options = {"corrections": args.corrections, "changed_columns": args.changed_columns}
        report = run_refresh(spark, args.root, args.landing, full_refresh=args.full_refresh, fail_on_check=False, **options)
        rows = report.collect()
        for r in rows:
            print(f"{'PASS' if r.passed else 'FAIL'} {r.name}: {r.detail}")
        return 0 if all(r.passed for r in rows) else 1
    if args.command == "roll-back":
        from strata.plans.refresh import roll_back

        roll_back(spark, args.root, args.run)
        return 0
    if args.command == "dashboard":
        from strata.plans.monitoring import publish_monitoring_reports

        names = ("name", "job_ids", "pipeline_ids", "as_of", "days")
        publish_monitoring_reports(spark, args.tables, args.root, **{k: v for k in names if (v := getattr(args, k)) is not None})
        return 0
    module = importlib.import_module(f"strata.plans.{args.module}")
    job = getattr(module, f"run_{args.job}", None)
    if job is None:
        parser.error(f"no job {args.job} in strata.plans.{args.module}")
    options = {k: v for k in ("as_of", "days", "pattern") if (v := getattr(args, k)) is not None}
    if options.get("as_of") == "now":
        options["as_of"] = None
    job(spark, args.tables, **options).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

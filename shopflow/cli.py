"""Command-line runner for the batch reports and the live jobs.

    python -m shopflow.cli report daily_unique_visitors --tables /data/landed --out /data/reports/duv
    python -m shopflow.cli live log_split --topic /topics/ods_log --job /jobs/log_split
    python -m shopflow.cli live routing --topic /topics/ods_db --job /jobs/routing --tables /data/landed

Reports are written as Parquet; live jobs process what their topic holds and stop
(``--finish`` also declares the input ended).
"""

from __future__ import annotations

import argparse
import os

from shopflow import session
from shopflow.plans import change_reports, log_reports


def _report(name: str):
    for mod in (log_reports, change_reports):
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="shopflow")
    sub = p.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("report", help="run a batch report or backfill")
    r.add_argument("name")
    r.add_argument("--tables", required=True, help="folder of landed tables")
    r.add_argument("--out", required=True, help="output folder (Parquet)")
    lv = sub.add_parser("live", help="run a live job over what its topic holds")
    lv.add_argument("job", choices=["log_split", "unique_visitors", "daily_visitors", "bounces", "page_views",
                                    "visitor_counts", "device_windows", "late_rows", "routing"])
    lv.add_argument("--topic", required=True, help="raw topic folder")
    lv.add_argument("--job-dir", "--job", dest="job_dir", required=True, help="job folder (outputs, checkpoints)")
    lv.add_argument("--tables", help="folder with route_rules and rule_changes (routing)")
    lv.add_argument("--finish", action="store_true", help="declare the input ended after this run")
    a = p.parse_args(argv)

    spark = session.builder().getOrCreate()
    if a.cmd == "report":
        _report(a.name)(spark, a.tables).write.mode("errorifexists").parquet(a.out)
        return
    if a.job == "routing":
        from shopflow.sources import tables
        from shopflow.streaming import routing

        rules = routing.RuleSource(tables.table_path(a.tables, tables.ROUTE_RULES),
                                   tables.table_path(a.tables, tables.RULE_CHANGES))
        routing.run_available(spark, a.topic, os.path.join(a.job_dir, "job"), os.path.join(a.job_dir, "checkpoint"), rules)
        return
    from shopflow.streaming import log_jobs, page_topic

    job = {
        "log_split": page_topic.LOG_SPLIT, "unique_visitors": log_jobs.UNIQUE_VISITORS,
        "daily_visitors": log_jobs.DAILY_VISITORS, "bounces": log_jobs.BOUNCES,
        "page_views": log_jobs.PAGE_VIEWS_PER_MINUTE, "visitor_counts": log_jobs.VISITOR_COUNTS,
        "device_windows": log_jobs.DEVICE_WINDOWS, "late_rows": log_jobs.LATE_ROWS,
    }[a.job]
    job.run_available(spark, a.topic, a.job_dir)
    if a.finish:
        job.finish(spark, a.job_dir)


if __name__ == "__main__":
    main()

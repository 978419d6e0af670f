"""Command line: run a report to Parquet, the offline JDBC report, or the
streaming ad job.

    python -m shoplens report category_top10 --data /data/clickstream --out /reports/top10
    python -m shoplens offline-report --data /data/clickstream --task-id t-20260402-0001 \\
        --jdbc-url jdbc:postgresql://db/reports --jdbc-user reports --jdbc-password-env REPORTS_PW
    python -m shoplens ads-stream --folder /incoming/ads --work-dir /shared/ads-job
"""

from __future__ import annotations

import argparse
import os
import sys

from shoplens.plans import ad_reports, area_reports, category_reports, jobs

REPORTS = {
    "action_classify": category_reports.action_classify,
    "category_events": category_reports.category_events,
    "category_counts": category_reports.category_counts,
    "daily_category_counts": category_reports.daily_category_counts,
    "category_session_clicks": category_reports.category_session_clicks,
    "category_top10": category_reports.category_top10,
    "category_top10_sessions": category_reports.category_top10_sessions,
    "category_top10_all_tasks": category_reports.category_top10_all_tasks,
    "category_top10_sessions_all_tasks": category_reports.category_top10_sessions_all_tasks,
    "task_conditions_parse": category_reports.task_conditions_parse,
    "dimension_orphans": category_reports.dimension_orphans,
    "area_category_counts": category_reports.area_category_counts,
    "approx_area_daily_users": category_reports.approx_area_daily_users,
    "city_remark": area_reports.city_remark,
    "area_top3_products": area_reports.area_top3_products,
    "area_top3_products_daily": area_reports.area_top3_products_daily,
    "area_top3_products_cohort": area_reports.area_top3_products_cohort,
    "user_ad_daily_clicks": ad_reports.user_ad_daily_clicks,
    "blacklist_users": ad_reports.blacklist_users,
    "area_city_ad_clicks": ad_reports.area_city_ad_clicks,
    "area_top3_ads_json": ad_reports.area_top3_ads_json,
    "approx_ad_reach": ad_reports.approx_ad_reach,
    "ad_log_redelivery": ad_reports.ad_log_redelivery,
    "late_clicks": ad_reports.late_clicks,
    "blacklist_replay": ad_reports.blacklist_replay,
    "ads_log_rejects": ad_reports.ads_log_rejects,
}


def _target(args):
    from shoplens.sinks.jdbc import JdbcTarget

    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    return JdbcTarget(args.jdbc_url, props)


def _add_jdbc(p: argparse.ArgumentParser) -> None:
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
    p.add_argument("--jdbc-driver")


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="python -m shoplens")
    ap.add_argument("--master", help="Spark master; omit under spark-submit")
    sub = ap.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="run a report and write it as Parquet")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    r.add_argument("--out", required=True)

    o = sub.add_parser("offline-report", help="top-10 categories and sessions of one task, to JDBC")
    o.add_argument("--data", required=True)
    o.add_argument("--task-id", required=True)
    _add_jdbc(o)

    a = sub.add_parser("area-report", help="append each area's top products to JDBC")
    a.add_argument("--data", required=True)
    _add_jdbc(a)

    s = sub.add_parser("ads-stream", help="run the streaming ad job until stopped")
    src = s.add_mutually_exclusive_group(required=True)
    src.add_argument("--folder", help="folder of Parquet record files")
    src.add_argument("--kafka-servers")
    s.add_argument("--topic")
    s.add_argument("--work-dir", required=True)
    s.add_argument("--threshold", type=int, default=100)
    s.add_argument("--batch-mode", choices=["epoch", "ingest"], default="epoch")
    s.add_argument("--trigger-seconds", type=int, default=5)
    return ap


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    from shoplens.session import build_session

    spark = build_session(args.master)
    if args.command == "report":
        REPORTS[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
    elif args.command == "offline-report":
        jobs.offline_category_report(spark, args.data, args.task_id, target=_target(args)).show()
    elif args.command == "area-report":
        jobs.area_top3_products_report(spark, args.data, target=_target(args)).show(truncate=False)
    elif args.command == "ads-stream":
        from shoplens.sources import streams
        from shoplens.streaming import ads_stream

        if args.folder:
            source = streams.record_folder_stream(spark, args.folder)
        else:
            source = streams.kafka_record_stream(spark, args.kafka_servers, args.topic)
        config = ads_stream.AdsJobConfig(args.work_dir, args.threshold, args.batch_mode)
        query, _ = ads_stream.start(
            spark, source, config, trigger={"processingTime": f"{args.trigger_seconds} seconds"})
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

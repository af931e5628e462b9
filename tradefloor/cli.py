"""Command-line runner for the jobs that write tables or reports.

    python -m tradefloor.cli ingest --tables DIR --out DIR
    python -m tradefloor.cli recommendation --tables DIR --out DIR
    python -m tradefloor.cli risk-report --tables DIR --out DIR --run ID
    python -m tradefloor.cli clean-products --tables DIR --out DIR
    python -m tradefloor.cli backup --tables DIR --out DIR
    python -m tradefloor.cli restore --backup DIR --tables DIR --out DIR
    python -m tradefloor.cli sync-snapshots --source DIR --out DIR
    python -m tradefloor.cli sync-profile --source DIR --out DIR
    python -m tradefloor.cli checkout --source DIR --tables DIR --out DIR

``--out`` is a folder the job owns; streaming jobs keep their checkpoint
inside it, so rerunning the same command resumes where the last run stopped.
"""

from __future__ import annotations

import argparse
import os

from tradefloor.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradefloor")
    parser.add_argument("job")
    parser.add_argument("--tables")
    parser.add_argument("--out", required=True)
    parser.add_argument("--source")
    parser.add_argument("--backup")
    parser.add_argument("--master")
    parser.add_argument("--run")
    args = parser.parse_args(argv)
    spark = get_session(args.master)
    out = args.out

    if args.job == "ingest":
        from tradefloor.sources.bars import run_ingest

        print(run_ingest(spark, args.tables, os.path.join(out, "bars"), os.path.join(out, "bars_quarantine")))
    elif args.job == "recommendation":
        from tradefloor.plans.market import recommendation_report

        recommendation_report(spark, args.tables, os.path.join(out, "recommendation_csv"))
    elif args.job == "risk-report":
        from tradefloor.plans.models import append_run, risk_report

        if not args.run:
            parser.error("risk-report needs --run, the name of this run in the log")
        append_run(risk_report(spark, args.tables, args.run), os.path.join(out, "risk_log"))
    elif args.job == "clean-products":
        from tradefloor.plans.store import clean_products_job

        clean_products_job(spark, args.tables, os.path.join(out, "products_quarantine"))
    elif args.job == "backup":
        from tradefloor.plans.backup import export_masked
        from tradefloor.sources.tables import read_table
        from tradefloor.streaming.profile import profile_of, pushed_fields

        tables = {t: read_table(spark, args.tables, t) for t in ("products", "customers", "shop_orders", "staff")}
        tables["profile"] = profile_of(pushed_fields(read_table(spark, args.tables, "snapshots")))
        print(export_masked(spark, tables, out))
    elif args.job == "restore":
        from tradefloor.plans.backup import restore_backup
        from tradefloor.sources.tables import SCHEMAS, read_table
        from tradefloor.streaming.profile import PROFILE_SCHEMA

        schemas = {"products": SCHEMAS["products"], "customers": SCHEMAS["customers"], "orders": SCHEMAS["shop_orders"], "profile": PROFILE_SCHEMA}
        stored = {"customers": read_table(spark, args.tables, "customers")}
        restore_backup(spark, args.backup, out, schemas, stored).show()
    elif args.job == "sync-snapshots":
        from tradefloor.streaming.snapshots import run_snapshot_sync

        run_snapshot_sync(spark, args.source, os.path.join(out, "state"), os.path.join(out, "checkpoint"))
    elif args.job == "sync-profile":
        from tradefloor.streaming.profile import run_profile_sync

        run_profile_sync(spark, args.source, os.path.join(out, "state"), os.path.join(out, "checkpoint"))
    elif args.job == "checkout":
        from tradefloor.sources.tables import read_table
        from tradefloor.streaming.checkout import run_checkout_stream

        products = read_table(spark, args.tables, "products")
        run_checkout_stream(spark, args.source, products, os.path.join(out, "state"), os.path.join(out, "checkpoint"))
    else:
        parser.error(f"unknown job {args.job}")


if __name__ == "__main__":
    main()

"""Command line: ``python -m cartlens build`` runs the gated batch build; ``report NAME`` prints
one report.

    spark-submit -m cartlens build --data-dir s3://bucket/grocery/2026-06 --out s3://bucket/out
"""

from __future__ import annotations

import argparse
import sys

from cartlens.plans import jobs, sinks
from cartlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartlens")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="stage, model, check, and export when every check passes")
    build.add_argument("--data-dir", required=True, help="folder holding the delivered tables")
    build.add_argument("--out", required=True, help="folder for the model tables and exports")
    build.add_argument("--no-export", action="store_true", help="stop after the check report")
    report = sub.add_parser("report", help="print one report")
    report.add_argument("name")
    report.add_argument("--data-dir", required=True)
    report.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "report":
        getattr(jobs, args.name)(spark, args.data_dir).show(args.rows, truncate=False)
        return 0
    model = jobs.load_model(spark, args.data_dir)
    out = args.out.rstrip("/")
    result = sinks.gated_build(model, f"{out}/model", None if args.no_export else f"{out}/exports")
    result.report.show(truncate=False)
    if not result.passed:
        print("quality checks failed: nothing exported", file=sys.stderr)
        return 1
    if result.exports is not None:
        result.exports.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

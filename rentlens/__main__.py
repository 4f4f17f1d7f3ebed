"""Command line.

``python -m rentlens <job> <tables_dir> [--out DIR] [--show N]`` runs one named
job over a folder of tables (one ``<table>.parquet`` each) and either shows its
first rows or writes the result as Parquet. ``list`` prints the job names.

``python -m rentlens housing <students> <rooms> --out DIR [--format json|xml]``
loads JSON files of students and rooms, and writes the room reports.

``python -m rentlens sql <tables_dir> <sql_dir> --out DIR [--format json|xml]``
runs each SQL file of a folder over the tables and writes its result.

``python -m rentlens script <tables_dir> <file.sql> --out DIR [--format json|xml]``
runs the queries of one file over the linked tables and writes each result.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from rentlens.plans.jobs import JOBS
from rentlens.plans.loads import REPORT_FORMATS, run_housing_pipeline
from rentlens.plans.sql_reports import run_sql_files, run_sql_script
from rentlens.session import build_session


def _housing(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="rentlens housing")
    parser.add_argument("students", help="JSON file or folder of student records")
    parser.add_argument("rooms", help="JSON file or folder of room records")
    parser.add_argument("--out", required=True, help="folder for the tables and reports")
    parser.add_argument("--format", choices=sorted(REPORT_FORMATS), default="json", help="format of the reports")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="date for ages; today by default")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master or "local[*]")
    run_housing_pipeline(spark, args.students, args.rooms, args.out, args.as_of, fmt=args.format).show(truncate=False)
    return 0


def _sql(command: str, argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog=f"rentlens {command}")
    parser.add_argument("tables_dir")
    parser.add_argument("sql", help="folder of .sql files with one query each" if command == "sql" else
                        "file of queries that ';' separates")
    parser.add_argument("--out", required=True, help="folder for the reports")
    parser.add_argument("--format", choices=sorted(REPORT_FORMATS), default="json", help="format of the reports")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master or "local[*]")
    if command == "sql":
        print("\n".join(run_sql_files(spark, args.tables_dir, args.sql, args.out, args.format)))
    else:
        for number, rows in enumerate(run_sql_script(spark, args.tables_dir, args.sql, args.out, args.format), 1):
            print(f"{args.out}/{number}: {', '.join(rows.columns)}")
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["housing"]:
        return _housing(argv[1:])
    if argv[:1] in (["sql"], ["script"]):
        return _sql(argv[0], argv[1:])
    parser = argparse.ArgumentParser(prog="rentlens")
    parser.add_argument("job", help="job name, 'list', 'housing', 'sql' or 'script'")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    spark = build_session(args.master or "local[*]")
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

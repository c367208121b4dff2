"""Run one ledger job from the command line and write its result as Parquet.

    python -m tillbook spending_by_category --data s3a://bucket/ledger \\
        --out s3a://bucket/reports/spending_by_category --param start_date=2024-01-01

Jobs are the functions of ``tillbook.plans`` taking ``(spark, data_dir)``;
``--param name=value`` passes keyword parameters (dates as yyyy-MM-dd,
numbers as numbers).  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillbook.plans import analytics, maintenance, report, statements

MODULES = (analytics, statements, maintenance, report)


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillbook", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding the ledger tables")
    parser.add_argument("--out", help="folder to write the result to (Parquet)")
    parser.add_argument("--param", action="append", default=[], help="name=value keyword parameter")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data:
        parser.error("give a known job name and --data")
    params = dict(p.split("=", 1) for p in args.param)
    from tillbook.session import build_session
    spark = build_session(app_name=f"tillbook-{args.job}")
    result = available[args.job](spark, args.data, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

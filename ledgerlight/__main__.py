"""Run one job from the command line.

    python -m ledgerlight <job> <data_dir> [--output PATH] [--show N]

``<job>`` is any job of ``ledgerlight.plans`` or ``ledgerlight.streaming`` taking
``(spark, data_dir)``; ``python -m ledgerlight --list`` prints them.  The result
is written as Parquet to ``--output`` or, without it, its first rows are shown.
The session is taken from ``spark-submit`` (or built locally) and must name a
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlight.plans import anomaly, batches, churn, customers, headline, profile, revenue, segment, uploads
from ledgerlight.streaming import anomaly as anomaly_stream
from ledgerlight.streaming import churn as churn_stream
from ledgerlight.streaming import revenue as revenue_stream

MODULES = [revenue, profile, churn, segment, anomaly, customers, uploads, batches, headline, churn_stream, anomaly_stream, revenue_stream]


def jobs() -> dict:
    """Public functions taking ``(spark, data_dir, ...)`` and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and getattr(returns, "__name__", returns) == "DataFrame":
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlight", description="Run one ledgerlight job over a data folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    from ledgerlight.session import build_session

    spark = build_session()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

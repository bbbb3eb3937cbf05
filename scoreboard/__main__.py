"""Run one job from the command line.

    python -m scoreboard JOB ROOT [--out DIR] [--show N] [--master URL]

JOB is the name of a job in ``scoreboard.plans`` (for example ``daily_top``
or ``run_daily_attempts``), ROOT the folder holding ``<table>.parquet``.
With ``--out`` the result is written there as Parquet; otherwise the first
``--show`` rows are printed.  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["boards", "engagement", "reports", "lookups", "gameplay", "players", "maintenance", "live"]


def available_jobs() -> dict:
    """Every public function of the plan modules whose first two parameters are (spark, root)."""
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"scoreboard.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[attr] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m scoreboard", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master URL (default: the session's)")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(name)
        return
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; use --list")
    from scoreboard.session import build_session

    spark = build_session(master=args.master) if args.master else build_session()
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

"""Command-line entry points: ``python -m kestrel <command> ...``.

``bulk``  turn install-status rows into device cells and load them, key-sorted, into a cell store.
``run``   run any named job over a data folder and write its result as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from kestrel.session import build_session


def _jobs() -> dict:
    from kestrel.plans import (app_jobs, audience_jobs, cell_jobs, custom_jobs, install_jobs, site_jobs, stream_jobs,
                               text_jobs, topic_jobs, usage_jobs)
    jobs = {}
    for module in (app_jobs, audience_jobs, cell_jobs, custom_jobs, install_jobs, site_jobs, stream_jobs, text_jobs, topic_jobs,
                   usage_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_") \
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir"):
                jobs[name] = fn
    return jobs


def bulk(argv: list[str] | None = None) -> int:
    """The packaged command ``bulk``."""
    return main(["bulk", *(sys.argv[1:] if argv is None else argv)])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kestrel")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("bulk", help="export install rows as key-sorted device cells into a store")
    load.add_argument("data_dir")
    load.add_argument("store")
    load.add_argument("--load-id", default="bulk")
    run = sub.add_parser("run", help="run a named job and save its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "bulk":
        from kestrel.plans.cell_jobs import install_bulk_export
        cells = install_bulk_export(spark, args.data_dir, store=args.store, load_id=args.load_id)
        print(f"loaded {cells.count()} cells into {args.store}/load={args.load_id}")
    else:
        jobs = _jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job}; known: {', '.join(sorted(jobs))}")
        jobs[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run one job over a data folder.

    python -m paysift list
    python -m paysift run daily_summary /data/payments --show 20
    python -m paysift run screen_payments /data/payments --out /data/verdicts

``--out`` writes the result as Parquet (replacing the folder); otherwise the
first rows are shown. ``--master`` sets the Spark master for a local run; on a
cluster, submit with spark-submit and leave it unset.
"""

from __future__ import annotations

import argparse
import inspect

from paysift.plans.catalog import jobs
from paysift.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paysift")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    run.add_argument("--param", action="append", default=[], help="name=value job parameter")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    fn = registry[args.job]
    params = dict(p.split("=", 1) for p in args.param)
    if "k" in params:
        params["k"] = int(params["k"])
    if "legit" in params:
        params["legit"] = params["legit"].lower() == "true"
    spark = build_session(args.master)
    result = fn(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

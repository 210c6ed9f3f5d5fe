"""Command line: run one job over a data folder (or live topics) and show or save its result.

    python -m changeflow current_orders /data/capture --out /data/out/current_orders
    python -m changeflow order_enrichment_stream kafka://broker:9092 --processing-time "1 second"
"""

from __future__ import annotations

import argparse
import inspect

from changeflow.plans import (
    audit, capture, decoding, enrichment, fulfilment, history, incremental, loading, monitoring,
    order_monitor, order_view, state, streams, submissions,
)
from changeflow.session import build_session

MODULES = (decoding, state, enrichment, streams, capture, loading, audit, monitoring,
           fulfilment, history, incremental, order_monitor, order_view, submissions)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="changeflow", description=__doc__.splitlines()[0])
    ap.add_argument("job")
    ap.add_argument("base_dir")
    ap.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    ap.add_argument("--out", help="write the result as Parquet to this new folder")
    ap.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    ap.add_argument("--processing-time", help="keep a stream job running on this trigger")
    args = ap.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    job = find_job(args.job)
    kwargs = {}
    if args.processing_time:
        kwargs["processing_time"] = args.processing_time
    result = job(spark, args.base_dir, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

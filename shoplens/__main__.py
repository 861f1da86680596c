"""Run one job from the command line (or ``spark-submit``):

    python -m shoplens plans.ratings:clean_ratings_job /data/shop --out /data/out/ratings
    python -m shoplens plans.browsing:top_client_ips_job /data/shop --param k=20 --show 20

The job is named as ``<module under shoplens>:<function>``; it receives the session, the folder
holding the tables and any ``--param name=value`` (values are read as Python literals when they
parse as one, else kept as text). The result is written as Parquet to ``--out`` or printed;
``--explain`` prints its formatted physical plan instead.
"""

from __future__ import annotations

import argparse
import ast
import importlib

from shoplens.session import build_session


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description="Run one shoplens job.")
    parser.add_argument("job", help="module:function under shoplens, e.g. plans.ratings:clean_ratings_job")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here (fails if it exists)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--param", action="append", default=[], help="job parameter name=value")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"shoplens.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = job(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

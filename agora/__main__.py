"""Run one forum job from the command line.

    python -m agora JOB FORUM_DIR [--out DIR] [--show N] [--param key=value ...]

JOB is the name of a job in ``agora.plans.queries``, ``agora.plans.refresh``
or ``agora.streaming.jobs`` (for example ``most_liked_questions``). The result
is written as Parquet to ``--out`` when given, else its first ``--show`` rows
are printed. Under ``spark-submit``, the submitted configuration (master,
``spark.checkpoint.dir``, memory) is used as is.
"""

from __future__ import annotations

import argparse
import ast
import sys

from agora.plans import queries, refresh
from agora.streaming import jobs as streams

MODULES = (queries, refresh, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="agora", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("forum_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from agora.session import DEFAULT_CONF

    builder = SparkSession.builder.appName(f"agora-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    df = find_job(args.job)(spark, args.forum_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])

"""Run one named job from the command line.

    python -m wordloom topics.late_messages /data/landed --out /data/reports/late
    spark-submit --py-files wordloom.zip wordloom/__main__.py corpus.corpus_top_words /data/landed

The job is ``<plan module>.<function>`` from ``wordloom.plans``; it reads the
landed tables in the given folder. Without ``--out`` the first rows are
shown; with it the result is written there as Parquet.

``python -m wordloom live <job>`` starts a job on a live source instead; see
``wordloom.streaming.live``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from wordloom.streaming import live

PLANS = ("approx", "corpus", "records", "sockets", "store", "streams", "topics", "vocabulary")


def resolve(job: str):
    module_name, _, function_name = job.partition(".")
    if module_name not in PLANS or not function_name:
        raise SystemExit(f"job must be one of {', '.join(PLANS)} followed by .<function>: {job!r}")
    module = importlib.import_module(f"wordloom.plans.{module_name}")
    fn = getattr(module, function_name, None)
    if fn is None or function_name.startswith("_"):
        raise SystemExit(f"no job {function_name!r} in wordloom.plans.{module_name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        live.main(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="wordloom", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="plan module and function, e.g. corpus.corpus_top_words")
    parser.add_argument("tables_dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"wordloom {args.job}").getOrCreate()
    result = fn(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

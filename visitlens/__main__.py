"""Command line: ``python -m visitlens train|score ...``.

train:  python -m visitlens train SESSIONS HITS BUNDLE
score:  python -m visitlens score SESSIONS HITS BUNDLE OUTPUT_CSV

Paths may be CSV files (with a header) or parquet; they are read with the
declared schemas. The Spark session comes from the environment
(``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="visitlens")
    sub = parser.add_subparsers(dest="command", required=True)
    train = sub.add_parser("train", help="cross-validate, select, refit and save a model bundle")
    train.add_argument("sessions")
    train.add_argument("hits")
    train.add_argument("bundle")
    score = sub.add_parser("score", help="score visits with a saved bundle into a CSV")
    score.add_argument("sessions")
    score.add_argument("hits")
    score.add_argument("bundle")
    score.add_argument("output")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)

    from visitlens.plans import model_jobs

    spark = SparkSession.builder.appName(f"visitlens-{args.command}").getOrCreate()
    if args.command == "train":
        model_jobs.train_from_files(spark, args.sessions, args.hits, args.bundle).show(truncate=False)
    else:
        scores = model_jobs.score_files(spark, args.sessions, args.hits, args.bundle, args.output)
        print(f"scored {scores.count()} visits into {args.output}")


if __name__ == "__main__":
    main()

"""Command-line entry: run one named job over files and write its result as Parquet.

    python -m emberline.jobs hourly_visits --lines logs/ --output out/hourly
    python -m emberline.jobs top_404_urls --lines logs/ --output out/top404
    python -m emberline.jobs count_lines_containing --lines logs/ --output out/counts
    python -m emberline.jobs adult_people --people people.jsonl --output out/adults
    python -m emberline.jobs concept_report_frequent --posts posts.csv --stopwords stop.txt --output out/lsa
    python -m emberline.jobs pagerank --tables warehouse/ --output out/pagerank
    python -m emberline.jobs plateaus --tables warehouse/ --output out/plateaus
    python -m emberline.jobs slopes --tables warehouse/ --output out/slopes

``--tables`` is a folder of Parquet tables (``links.parquet``, ``readings.parquet``).
Iterative jobs need ``spark.checkpoint.dir`` set to shared storage, for example
through ``spark-submit --conf spark.checkpoint.dir=...``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import logs, relational
from emberline.plans import graph, series
from emberline.plans.text import concept_report_frequent_from
from emberline.sources.people import read_person_lines
from emberline.sources.posts import read_posts
from emberline.sources.text import read_lines, read_stopwords


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = args.job
    if job == "hourly_visits":
        return logs.visits_per_hour(read_lines(spark, args.lines))
    if job == "top_404_urls":
        return logs.top_urls_by_status(read_lines(spark, args.lines), 404, 20)
    if job == "count_lines_containing":
        return relational.count_lines_containing(read_lines(spark, args.lines))
    if job == "adult_people":
        return relational.filter_adults(relational.conform_people(read_person_lines(spark, args.people)))
    if job == "concept_report_frequent":
        return concept_report_frequent_from(spark, read_posts(spark, args.posts), read_stopwords(spark, args.stopwords))
    if job == "pagerank":
        return graph.pagerank_uniform(spark, args.tables)
    if job == "plateaus":
        return series.plateaus(spark, args.tables)
    if job == "slopes":
        return series.slopes(spark, args.tables)
    raise SystemExit(f"unknown job {job}")


JOBS = [
    "hourly_visits",
    "top_404_urls",
    "count_lines_containing",
    "adult_people",
    "concept_report_frequent",
    "pagerank",
    "plateaus",
    "slopes",
]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="emberline.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--lines", help="text files of raw log lines")
    parser.add_argument("--people", help="JSON Lines person records")
    parser.add_argument("--posts", help="headerless posts CSV")
    parser.add_argument("--stopwords", help="stop-word text file")
    parser.add_argument("--tables", help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="Parquet output folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"emberline-{args.job}").getOrCreate()
    _run(spark, args).write.parquet(args.output)


if __name__ == "__main__":
    main()

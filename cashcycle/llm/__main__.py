"""Run a corpus job: ``python -m cashcycle.llm JOB --input DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cashcycle.llm.exact_dedup import exact_duplicate_groups
from cashcycle.llm.html_text import page_texts
from cashcycle.llm.language import document_languages
from cashcycle.llm.licenses import file_licenses
from cashcycle.llm.mixing import source_mix
from cashcycle.llm.near_dedup import near_duplicate_groups
from cashcycle.llm.packing import packed_pieces
from cashcycle.llm.passage_dedup import documents_without_repeats, repeated_passages
from cashcycle.llm.periodic_runs import documents_without_loops
from cashcycle.llm.pii import pseudonymised_documents
from cashcycle.llm.quality import document_quality
from cashcycle.llm.resampling import importance_sample
from cashcycle.llm.search import nearest_embeddings
from cashcycle.session import build_session

JOBS = {
    "extract-pages": page_texts,
    "identify-languages": document_languages,
    "score-quality": document_quality,
    "scan-licenses": file_licenses,
    "pseudonymise": pseudonymised_documents,
    "find-copies": exact_duplicate_groups,
    "find-near-copies": near_duplicate_groups,
    "find-repeated-passages": repeated_passages,
    "drop-repeated-passages": documents_without_repeats,
    "collapse-loops": documents_without_loops,
    "resample": importance_sample,
    "mix-sources": source_mix,
    "pack": packed_pieces,
    "search": nearest_embeddings,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cashcycle.llm", description="Corpus jobs on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.replace("%", "%%"), description=docstring
        )
        command.add_argument(
            "--input", required=True, help="folder of the Parquet tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the Parquet result"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    JOBS[args.job](spark, args.input).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    with build_session(args.master, spark_conf) as spark:
        run_command(spark, args)


if __name__ == "__main__":
    main()

"""Tests for the corpus job CLI."""

from cashcycle.llm.__main__ import JOBS, build_parser, run_command
from cashcycle.llm.corpus import SCHEMAS
from tests.support import make_df


def test_help_lists_all_jobs():
    assert all(name in build_parser().format_help() for name in JOBS)


def test_job_writes_output(spark, tmp_path, output_dir):
    make_df(spark, SCHEMAS["pages"], [(1, "u", "<p>Hi")]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    argv = ["extract-pages", "--input", str(tmp_path), "--output", output_dir]
    run_command(spark, build_parser().parse_args(argv))
    assert spark.read.parquet(output_dir).collect() == [(1, "u", "Hi", 2)]

"""Test the command-line interface."""

import inspect

import pytest

from cashcycle.cli import JOBS, build_parser, run_command
from cashcycle.models.learners import FULL
from cashcycle.sources.tables import read_table
from cashcycle.streaming.tables import TriggerConfig


def run(spark, *argv):
    return run_command(spark, build_parser().parse_args(argv))


def test_job_publishes_snapshot_and_prints_its_path(
    spark, small_dir, output_dir, capsys
):
    assert run(spark, "merge-lines", "--input", small_dir, "--output", output_dir) == 0
    assert capsys.readouterr().out.startswith(f"{output_dir}/snapshot-")
    assert not read_table(spark, output_dir, "invoices").isEmpty()


def test_missing_input_table_exits_with_error_message(
    spark, tmp_path, output_dir, capsys
):
    assert (
        run(
            spark, "forecast-schedule", "--input", str(tmp_path), "--output", output_dir
        )
        == 1
    )
    assert f"no table sales_orders in {tmp_path}" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "options"),
    [
        ("clean", {}),
        ("forecast-clearing --size full --strict", {"size": FULL, "strict": True}),
        ("forecast-stacked --no-refit-counts", {"refit_counts": False}),
        ("try-date-regimes --feature-sets crm_only", {"feature_sets": ["crm_only"]}),
        (
            "stream-scores --model-dir m --files-per-batch 5",
            {"model_dir": "m", "pace": TriggerConfig(5)},
        ),
    ],
)
def test_cli_options_are_passed_to_job(spark, monkeypatch, command, options):
    argv, calls = command.split(), []

    def fake_job(*args, **kwargs):
        """Validate the call against the job's signature and record its keyword arguments."""
        fake_job.__signature__.bind(*args, **kwargs)
        calls.append(kwargs)

    fake_job.__signature__ = inspect.signature(JOBS[argv[0]])
    monkeypatch.setitem(JOBS, argv[0], fake_job)
    run(spark, *argv, "--input", "in", "--output", "out")
    assert calls == [options]

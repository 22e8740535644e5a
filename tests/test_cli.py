"""Tests for the command-line interface."""

import re

import pytest

from clickledger import cli
from clickledger.jobs import discover_jobs
from clickledger.sources.store import Store
from tests.comparing import assert_matches_definition


@pytest.fixture
def main(spark, monkeypatch):
    """Return the CLI entry point, patched to use the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return cli.main


def test_help_lists_all_jobs(main, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_result_is_written_and_printed(main, spark, messy, tmp_path, capsys):
    main(
        [
            "source_freshness_check",
            f"--inputs={messy}",
            f"--output={tmp_path}",
            "--run-at=2025-06-01T08:00+02:00",
        ]
    )
    assert_matches_definition(
        Store(spark, tmp_path).read("source_freshness_check"),
        "source_freshness_check",
        messy,
    )
    assert "web_sessions" in capsys.readouterr().out


def test_streaming_job_accepts_batch_size_and_per_source_paths(
    main, spark, messy, tmp_path
):
    inputs = f'{{"touches": "{messy}/touches.parquet"}}'
    main(
        [
            "stream_identity_bridge",
            "--inputs",
            inputs,
            f"--output={tmp_path}",
            "--files-per-batch=1",
        ]
    )
    assert_matches_definition(
        Store(spark, tmp_path).read("identity_bridge"), "identity_bridge", messy
    )


@pytest.mark.parametrize("job", ["stream_reconciliation", "merge_invoice_updates"])
def test_resumable_job_requires_output(main, messy, capsys, job):
    with pytest.raises(SystemExit):
        main([job, f"--inputs={messy}"])
    assert "required: --output" in capsys.readouterr().err


def test_missing_source_exits_with_error_message(main, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["gap_summary", f"--inputs={tmp_path}"])
    assert (
        exc_info.value.code == 1
        and "Source checkouts cannot be read" in capsys.readouterr().err
    )

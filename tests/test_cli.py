"""Tests for CLI job dispatch and error reporting on invalid input."""

import pytest

from driftgauge import cli
from driftgauge.plans import quality_sql
from tests.compare import assert_matches_sql

TABLES = {
    "payments": "card_txns",
    "baseline": "baseline_rows",
    "batches": "batch_rows",
    "production": "batch_rows",
    "verdicts": "label_events",
    "seasons": "seasons",
    "deliveries": "batch_files",
    "runs": "run_history",
    "model": "model_trees",
}


@pytest.mark.parametrize(
    ("command", "inputs", "shown"),
    [
        ("monitor", "baseline batches model", "alert_status"),
        ("backfill", "baseline batches", "backfilled"),
        ("stream", "baseline production model", "alert_status"),
        ("drift", "baseline batches", "drift_score"),
        ("publish", "payments", "count"),
        ("ingest", "deliveries", "n_rejected"),
        ("label", "production verdicts", "corrected"),
        ("accumulate", "runs", "finished_at"),
        ("refresh --as-of 2024-02-11", "baseline production", "2024-02-11"),
        ("train --n-estimators 1", "payments", "baseline_f1"),
        ("retrain --n-estimators 1", "production model", "promote"),
        ("review --n-estimators 1", "baseline production model", "improved"),
        (
            "closed-loop --n-estimators 1",
            "baseline production verdicts seasons model",
            "decision",
        ),
    ],
)
def test_command_runs_its_job(spark, awkward, tmp_path, capsys, command, inputs, shown):
    input_args = [
        f"--{option}={awkward.path(TABLES[option])}" for option in inputs.split()
    ]
    cli.main([*command.split(), *input_args, "--output", str(tmp_path)])
    assert shown in capsys.readouterr().out and any(tmp_path.iterdir())


def test_query_writes_full_result(spark, awkward, tmp_path):
    output = str(tmp_path / "f1")
    cli.main(
        ["query", "--name", "macro_f1", "--data", awkward.data_dir, "--output", output]
    )
    assert_matches_sql(
        spark.read.parquet(output), awkward.data_dir, quality_sql.MACRO_F1
    )


def test_threshold_options_are_passed_to_job(spark, awkward, tmp_path):
    flags = ["--psi-warning", "5", "--psi-critical", "6", "--f1-floor", "0.85"]
    cli.main(
        [
            "alert",
            "--runs",
            awkward.path("run_history"),
            "--output",
            str(tmp_path),
            *flags,
        ]
    )
    messages = [
        row.message for row in spark.read.json(f"{tmp_path}/alert_log").collect()
    ]
    assert messages and all(message.endswith("floor of 0.85.") for message in messages)


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            ["publish", "--payments", f"{tmp_path}/none.csv", "--output", str(tmp_path)]
        )
    assert exc_info.value.code == 1
    assert f"There is no data at {tmp_path}/none.csv" in capsys.readouterr().err

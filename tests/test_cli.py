"""Test the command-line interface."""

import json

import pytest

from slipgauge.cli import main
from slipgauge.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_options_are_passed_to_job(spark, messy_dir, tmp_path):
    output_path = str(tmp_path / "history")
    period_args = ["--since", "2024-01-15", "--as-of", "2024-03-01"]
    assert (
        main(
            [
                "monthly_risk_history",
                "--data-dir",
                messy_dir,
                *period_args,
                "--parquet",
                output_path,
            ]
        )
        == 0
    )
    months = {str(row.month_end) for row in spark.read.parquet(output_path).collect()}
    assert months == {"2024-01-31", "2024-02-29"}


def test_rescore_uses_model_file(spark, messy_dir, warehouse, tmp_path, capsys):
    score_bands = {"comparison": ">", "cuts": [0], "outcomes": [100], "otherwise": 0}
    category_bands = {
        "comparison": ">=",
        "cuts": [50],
        "outcomes": ["Visit"],
        "otherwise": "Skip",
    }
    model = {
        "name": "safety_first",
        "components": [{"metric": "safety_count", "weight": 0.5, "bands": score_bands}],
        "categories": category_bands,
    }
    model_path = tmp_path / "model.json"
    model_path.write_text(json.dumps(model))
    main(
        [
            "fact_project_metrics",
            "--data-dir",
            messy_dir,
            "--output-dir",
            warehouse.root,
        ]
    )
    assert (
        main(
            ["rescore", "--output-dir", warehouse.root, "--model-file", str(model_path)]
        )
        == 0
    )
    assert "Visit" in capsys.readouterr().out
    for row in warehouse.read("FactProjectMetrics").collect():
        assert row.risk_score == (50 if row.safety_count else 0)


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["run_from_csv", "--input-dir", str(tmp_path)]) == 1
    assert "The input projects is missing" in capsys.readouterr().err


def test_query_succeeds_only_after_warehouse_is_built(
    spark, messy_dir, warehouse, capsys
):
    args = ["query", "--warehouse-dir", warehouse.root, "--sql", "FROM vw_LocationRisk"]
    assert (
        main(args) == 1
        and "DimProjects has not been published" in capsys.readouterr().err
    )
    main(["build_star_schema", "--data-dir", messy_dir, "--output-dir", warehouse.root])
    assert main(args) == 0 and "high_risk_projects" in capsys.readouterr().out

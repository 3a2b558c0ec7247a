"""Test the command-line interface and settings file loading."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendscope.cli import get_all_jobs, main
from lendscope.settings import DEFAULTS, load_settings
from lendscope.sources.workspace import Workspace
from tests.support import (
    DEFAULT_LOAN,
    add_file,
    add_rows,
    get_dataset_dir,
    make_model_score,
    collect_sorted_rows,
    version,
)


def test_example_settings_match_defaults():
    assert (
        load_settings(Path(__file__).parents[1] / "configs" / "settings.toml")
        == DEFAULTS
    )


def test_load_settings_parses_json_and_rejects_unknown_keys(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text('{"production_start": "2024-07-01", "psi_threshold": 0.1}')
    settings = load_settings(path)
    assert (settings.production_start, settings.psi_threshold, settings.seed) == (
        date(2024, 7, 1),
        0.1,
        42,
    )
    path.write_text('{"psi_treshold": 0.1}')
    with pytest.raises(ValueError, match="psi_treshold"):
        load_settings(path)


def test_unknown_backend_or_option_raises_descriptive_error(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text('{"backends": {"deep": {"kind": "boosted_trees", "levels": 9}}}')
    with pytest.raises(ValueError, match="levels"):
        load_settings(path)
    with pytest.raises(LookupError, match="'deep'.*logistic"):
        DEFAULTS.backend("deep")


def test_every_job_has_help_and_is_listed_in_readme(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for command in ([], *([name] for name in get_all_jobs())):
        with pytest.raises(SystemExit, match="0"):
            main([*command, "--help"])
        assert "usage: lendscope" in capsys.readouterr().out
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


def test_train_reads_config_file_and_registers_new_versions(spark, tmp_path):
    config_path = tmp_path / "training.toml"
    backend_config = (
        '[backends.stumps]\nkind = "boosted_trees"\ntrees = 2\nmax_depth = 1'
    )
    config_path.write_text(f'training_backend = "stumps"\n{backend_config}')
    for _ in range(2):
        assert (
            main(
                [
                    "train",
                    "--data",
                    get_dataset_dir("sf0.001"),
                    "--config",
                    str(config_path),
                    "--output",
                    str(tmp_path),
                ]
            )
            == 0
        )
    registry = Workspace(spark, str(tmp_path)).registry()
    assert collect_sorted_rows(registry.versions(), "model_id", "backend") == [
        (1, "boosted_trees"),
        (2, "boosted_trees"),
    ]
    assert registry.training_record(2)["parameters"]["trees"] == 2


def test_challenge_promotes_better_model_and_retains_champion_on_tie(spark, tmp_path):
    for name in ("loan_applications", "loan_outcomes"):
        add_file(
            tmp_path,
            name,
            table := pq.read_table(f"{get_dataset_dir('sf0.01')}/{name}.parquet"),
        )
    constant_scores = [
        make_model_score(app_id, 1, app_id, 0.1)
        for app_id in table["application_id"].to_pylist()
    ]
    add_rows(
        tmp_path,
        model_versions=[version(1, "champion")],
        model_scores=constant_scores,
        model_terms=[],
        model_nodes=[],
    )
    command = [
        "challenge_champion",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "work"),
        "--trees",
        "2",
    ]

    assert main([*command, "--result", str(tmp_path / "first")]) == 0
    old_champion, (*new_champion, auc) = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "first"))
    )
    assert (old_champion, new_champion) == (
        (1, "champion", "archived", 0.5),
        [2, "challenger", "champion"],
    ) and auc > 0.55
    assert main([*command, "--result", str(tmp_path / "second")]) == 0
    expected = [(2, "champion", "champion", auc), (3, "challenger", "challenger", auc)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "second"))) == expected


def test_score_overwrites_output_table(spark, tmp_path):
    for _ in range(2):
        assert (
            main(
                [
                    "score",
                    "--data",
                    get_dataset_dir("sf0.001"),
                    "--output",
                    str(tmp_path),
                ]
            )
            == 0
        )
    scores_df = spark.read.parquet(str(tmp_path / "processed" / "scores"))
    assert (
        0
        < scores_df.count()
        == scores_df.select("model_id", "application_id").distinct().count()
    )


def test_score_accepts_single_application_json_file(spark, tmp_path):
    input_path = tmp_path / "application.json"
    input_path.write_text(json.dumps(DEFAULT_LOAN, indent=2))
    assert (
        main(
            [
                "score",
                "--data",
                get_dataset_dir("sf0.001"),
                "--output",
                str(tmp_path),
                "--input-path",
                str(input_path),
            ]
        )
        == 0
    )
    scores_df = spark.read.parquet(str(tmp_path / "processed" / "input_scores"))
    assert set(
        collect_sorted_rows(
            scores_df.selectExpr("application_id", "probability BETWEEN 0 AND 1")
        )
    ) == {(1, True)}


def test_job_options_are_exposed_as_cli_flags(spark, tmp_path):
    result_path = str(tmp_path / "metrics")
    assert (
        main(
            [
                "evaluate",
                "--data",
                get_dataset_dir("sf0.001"),
                "--threshold",
                "0",
                "--result",
                result_path,
            ]
        )
        == 0
    )
    assert set(collect_sorted_rows(spark.read.parquet(result_path), "fn", "tn")) == {
        (0, 0)
    }


def test_missing_input_table_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["build_features", "--data", str(tmp_path)]) == 1
    assert "no table at" in capsys.readouterr().err

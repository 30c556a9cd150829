"""Tests for the command-line interface."""

import pytest

from tests.helpers import assert_tables_equal, read_csv_rows
from wakeline import cli
from wakeline.functions.gear import GEAR_CLASSES
from wakeline.plans import evaluate


def test_job_accepts_options_and_writes_result(spark, tiny_dir, tmp_path, capsys):
    cli.main(["margin_decisions", tiny_dir, str(tmp_path), "--alpha", "0.2"])
    result_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_tables_equal(
        result_df, evaluate.margin_decisions(spark, tiny_dir, alpha=0.2)
    )


def test_job_writes_files_to_output_dir(spark, tiny_dir, tmp_path):
    cli.main(["rank_importances", tiny_dir, str(tmp_path)])
    (ranking_path,) = tmp_path.glob("rankings/v000001/model=0/part-*.csv")
    header, *lines = ranking_path.read_text(encoding="utf-8").splitlines()
    assert header == "name,score,n_folds,rank"
    assert [int(line.rsplit(",", 1)[1]) for line in lines] == list(
        range(1, len(lines) + 1)
    )


def test_csv_folders_to_predictions_end_to_end(spark, tmp_path):
    # Synthetic track files in which speed alone determines the gear class.
    for ship in range(126):
        label = ship % 3
        gear, folder = (
            (f",{GEAR_CLASSES[label]}", "labelled")
            if ship < 120
            else ("", "unlabelled")
        )
        lines = [
            f"{ship},{n},{n},{3 * label + n / 9},90,1110 1{n}:00:00{gear}"
            for n in range(4)
        ]
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / f"{ship}.csv").write_bytes(
            "\n".join(["header", *lines]).encode()
        )
    cli.main(["point_tables_from_folders", str(tmp_path), str(tmp_path / "data")])
    cli.main(["classify_basic_cv", str(tmp_path / "data"), str(tmp_path / "out")])
    predictions = sorted(read_csv_rows(*tmp_path.glob("out/predictions_*")))
    assert predictions == [
        [str(ship), GEAR_CLASSES[ship % 3]] for ship in range(120, 126)
    ]


def test_every_job_has_help(capsys):
    assert "classify_basic_cv" in cli.build_parser().format_help()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert "data_dir output_dir" in " ".join(capsys.readouterr().out.split())

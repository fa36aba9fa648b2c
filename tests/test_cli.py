import os
import subprocess
import sys
from pathlib import Path

import pytest

import tablefit
from tablefit import cli
from tablefit.jobs import JOBS
from tests.helpers import column, collect_records
from tests.odd_inputs import make_page_line


def run_cli(spark, *args) -> None:
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_result(spark, odd, tmp_path):
    run_cli(
        spark,
        "sweep_iterations",
        "--input",
        odd,
        "--output",
        tmp_path,
        "--limits",
        1,
        3,
    )
    assert column(
        collect_records(tmp_path / "result", "rounds"), "rounds"
    ).tolist() == [1, 3]


def test_option_without_default_uses_annotated_type(spark, odd, tmp_path):
    run_cli(
        spark, "user_ratings", "--input", odd, "--output", tmp_path, "--user-id", 90
    )
    assert collect_records(tmp_path / "result") == [
        {"user_id": 90, "movie_id": 90, "rating": 0.0}
    ]


def test_named_input_overrides_input_directory(spark, odd, tmp_path):
    (tmp_path / "genres.txt").write_text("A|0\nB|1\nC|2\nD|3\n")
    input_args = ["--input", f"genre_lines={tmp_path}/genres.txt", "--input", odd]
    run_cli(spark, "decode_genres", *input_args, "--output", tmp_path / "out")
    assert collect_records(tmp_path / "out" / "unknown_flags") == []
    assert collect_records(tmp_path / "out" / "result", "movie_id")[0]["genres"] == [
        "A",
        "C",
    ]


def test_job_runs_end_to_end_in_subprocess_with_text_input(tmp_path):
    lines = [make_page_line([value] * 22, int(value > 4)) for value in range(10)]
    (tmp_path / "pages.tsv").write_text("\n".join(["header", *lines]))
    command = ["compare_scaling", "--input", f"page_lines={tmp_path}/pages.tsv"]
    command += ["--conf", "spark.tablefit.pageFeatures=22"]
    subprocess.run(
        [sys.executable, "-m", "tablefit", *command, "--output", tmp_path / "out"],
        cwd=Path(tablefit.__file__).parent.parent,
        env=os.environ | {"TMPDIR": str(tmp_path)},
        check=True,
        timeout=300,
    )
    assert not list(tmp_path.glob("tablefit-*"))
    report = {
        row["variant"]: row for row in collect_records(tmp_path / "out" / "report")
    }
    assert report["scaled"]["auc_roc"] == 1 > report["raw"]["auc_roc"]
    assert len(collect_records(tmp_path / "out" / "feature_summary")) == 22
    assert collect_records(tmp_path / "out" / "quarantine" / "page_lines") == [
        {"line_id": 1, "line": "header", "status": "field_count"}
    ]

from tablefit import cli
from tablefit.llm.__main__ import PARSER
from tests.helpers import collect_records


def test_help_lists_corpus_jobs():
    assert {"benchmark_leaks", "near_duplicate_groups"} <= set(
        PARSER.format_help().split()
    )


def test_job_reads_named_input_and_writes_result(spark, small, tmp_path):
    argv = ["license_report", f"--input=documents={small}/documents.parquet"]
    cli.run(spark, PARSER.parse_args([*argv, f"--output={tmp_path}"]))
    assert len(collect_records(tmp_path / "result")) == 200

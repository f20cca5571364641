"""Tests for the corpus job CLI."""

import pytest

from gaugehouse.llm import __main__ as command_line
from gaugehouse.llm.queries import read_table


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert set(command_line.JOBS) <= set(capsys.readouterr().out.split())


def test_job_saves_one_row_per_document(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["license_scan", small_data, "--save", f"{tmp_path}/licenses.parquet"]
    )
    saved_df = read_table(spark, str(tmp_path), "licenses")
    assert saved_df.count() == read_table(spark, small_data, "documents").count()

"""Test the command-line interface."""

import pytest

from tamis import cli
from tamis.catalog import get_jobs
from tests.support import read_pandas


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert [name for name, _ in lines] == list(get_jobs())


def test_describe_shows_job_options(capsys):
    cli.main(["describe", "customer_seeded_sample"])
    assert "--set size=...  (default: 300)" in capsys.readouterr().out


def test_run_writes_output_under_job_name(spark, source, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    options = ["--set", "condition=age_chef > 120", "--set", 'columns=["age_chef"]']
    cli.main(
        [
            "run",
            "household_text_filter",
            "--input",
            source,
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    assert read_pandas(tmp_path, "household_text_filter").to_dict("list") == {
        "age_chef": [121.0]
    }


def test_rejects_unknown_option_before_running_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "income_ecdf",
                "--input",
                "in",
                "--output",
                "out",
                "--set",
                "bins=3",
            ]
        )
    assert "income_ecdf has no option bins" in capsys.readouterr().err

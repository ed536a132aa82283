import json

import pytest

from airlag import cli
from airlag.plans.models.alerting import AlertSettings
from tests.made_up import flights


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out


def test_options_populate_job_settings(spark, monkeypatch, capsys):
    def job(
        spark,
        source: str,
        year: int,
        settings: AlertSettings = AlertSettings(),
        run_id: str | None = None,
    ):
        """Echo the arguments."""
        return {
            "given": [source, year, settings.min_recall, settings.weighting, run_id]
        }

    monkeypatch.setitem(cli.COMMANDS, "echo", job)
    cli.main(["echo", "here", "2026", "--min-recall", "0.8"])
    assert json.loads(capsys.readouterr().out)["given"] == [
        "here",
        2026,
        0.8,
        "sqrt_flights",
        None,
    ]


def test_list_option_accepts_multiple_values():
    args = cli.build_parser().parse_args(
        ["compare-backends", "a", "b", "c", "--backends", "x", "y", "--trees", "5"]
    )
    assert (args.backends, args.trees) == (["x", "y"], 5)


def test_refresh_command_with_silver_only_skips_gold(spark, tmp_path, capsys):
    flights(spark, [{}]).write.parquet(f"{tmp_path}/landing")
    cli.main(["refresh", f"{tmp_path}/landing", f"{tmp_path}/layers", "--silver-only"])
    stdout = capsys.readouterr().out
    assert "silver" in stdout and "gold" not in stdout

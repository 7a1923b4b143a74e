"""Tests for the command-line interface."""

import inspect

import pytest

from depotflow import cli
from tests.awkward import days_ago


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_option_has_a_flag(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    help_text = capsys.readouterr().out
    for param in inspect.signature(cli.COMMANDS[name]).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            assert (
                "--" + {"pace": "every"}.get(param.name, param.name).replace("_", "-")
                in help_text
            )


def test_filters_accept_lists_and_ranges(awkward_dir, capsys):
    query_args = ["--measures", "demand_units", "--by", "sku_id"]
    filter_args = ["--filters", "sku_id=K10,K99", f"date_id={days_ago(4)}.."]
    assert (
        cli.main(
            ["ad_hoc_measure_query", "--input", awkward_dir, *query_args, *filter_args]
        )
        == 0
    )
    assert "|K10|30|" in capsys.readouterr().out.replace(" ", "")

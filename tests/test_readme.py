"""Test that the README example runs and that every CLI command is documented."""

import re
from pathlib import Path

from tallyframe.cli import build_parser

README = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")


def test_operator_example_runs(spark, people, output, capsys):
    customers = people.filter("key < 150").selectExpr(
        "key AS id",
        "colour AS country",
        "size AS plan",
        "`hours-a week` AS age",
        "score AS spend",
        "if(label = 1, ' yes', 'no.') AS renewed",
    )
    example = re.search("```python\n(.*?)```", README, re.DOTALL)[1]
    exec(example, {"spark": spark, "customers": customers, "model_dir": output})
    assert "weighted avg" in capsys.readouterr().out


def test_every_command_is_documented():
    commands = re.findall(r"^ {4}([a-z-]+)", build_parser().format_help(), re.MULTILINE)
    assert commands
    assert [command for command in commands if f"`{command}" not in README] == []

"""Check that the documentation lists every query and CLI command."""

import re
from pathlib import Path

from hazeline import cli, queries

ROOT = Path(__file__).resolve().parent.parent


def test_every_query_is_documented():
    names = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
    )
    assert sorted(names) == sorted(queries.__all__)


def test_every_command_is_documented():
    names = re.findall(r"`([a-z-]+)`", (ROOT / "README.md").read_text(encoding="utf-8"))
    assert set(cli.COMMANDS) <= set(names)

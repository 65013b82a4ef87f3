"""Test that the documentation lists every query and CLI command."""

import re
from pathlib import Path

from wattledger.cli import COMMANDS
from wattledger.queries.catalog import QUERIES

ROOT = Path(__file__).parents[1]


def table_entries(doc_path: str) -> set[str]:
    return set(
        re.findall(r"^\| `([\w-]+)` \|", (ROOT / doc_path).read_text(), re.MULTILINE)
    )


def test_every_query_is_documented():
    assert table_entries("docs/queries.md") == set(QUERIES)


def test_every_command_is_documented():
    assert table_entries("README.md") >= {
        job.__name__.replace("_", "-") for job in COMMANDS
    }

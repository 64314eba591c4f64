"""Tests for the command-line interface."""

import math
from pathlib import Path

import pytest
from railpulse.plans.catalog import QUERIES
from tests.building import at, rows


def test_docs_list_every_query_with_its_docstring():
    text = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in text
    ] == []

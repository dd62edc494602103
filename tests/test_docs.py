"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

import pytest

from tillwise.queries.catalogue import discover_queries

ROOT = Path(__file__).parent.parent
EXAMPLES = re.findall(
    r"```python\n(.*?)```", (ROOT / "README.md").read_text(encoding="utf-8"), re.DOTALL
)


@pytest.mark.parametrize("example", EXAMPLES, ids=range(len(EXAMPLES)))
def test_readme_example_runs(spark, small_dir, finished_run, example):
    exec(example, {"spark": spark, "DATA": small_dir, "OUT": str(finished_run)})


def test_every_query_is_documented():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(
        discover_queries()
    )

"""The SQL statements (DuckDB dialect) that define what the queries return.

Each `.sql` file is one SELECT over the input tables and over other files' results, which it lists
in a line `-- uses: a, b`. A file that reads `{input}` states a rule for any input: the result
`scores_of_customer_features` is `scores.sql` applied to `customer_features`. The statements are
written for clarity, not for scale, and the tests compare the queries with them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def list_statement_names() -> list[str]:
    """The names of all statements: those of queries, and of steps that several of them share."""
    return list(_read_sql_files())


def build_sql(name: str) -> str:
    """One self-contained statement, with everything that it uses as common table expressions."""
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{statement})"
        for step, statement in resolve_dependencies(name).items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def render_rule_sql(file: str, source: str) -> str:
    """One file's statement, reading `source` wherever it reads `{input}`."""
    return _read_sql_files()[file].replace("{input}", source)


def resolve_dependencies(name: str) -> dict[str, str]:
    """The statements that lead to a result, by name, each after those that it uses."""
    file, _, source = name.partition("_of_")
    statement = render_rule_sql(file, source)
    listed = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    steps = {}
    for used in listed[1].split(", ") if listed else []:
        steps |= resolve_dependencies(used)
    return steps | {name: statement}


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }

"""DuckDB SQL reference implementations of the queries, used by tests to verify the Spark jobs.

Each spec is stored next to the code it describes, in `sql/<name>.sql`, and is not designed to scale.
A spec can reference another as a table: `${fct_match}`, or `${fct_match over slice_replace}` to run
the same statement with the result of `slice_replace` in place of `raw_matches`.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?: over (\w+))?\}")


@cache
def spec_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_spec_sql(name: str) -> str:
    """Return the fully expanded SQL for spec `name`, which references the input tables by name."""
    return expand_includes(spec_files()[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace every `${...}` in `statement` with a subquery."""

    def build_subquery(match: re.Match) -> str:
        name, source_spec = match.groups()
        subquery = f"({load_spec_sql(name)})"
        if not source_spec:
            return subquery
        return f"(WITH given AS ({load_spec_sql(source_spec)}) FROM (WITH raw_matches AS (FROM given) FROM {subquery}))"

    return _INCLUDE_PATTERN.sub(build_subquery, statement)

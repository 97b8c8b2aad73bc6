"""Reference SQL definitions for the jobs whose results can be expressed in SQL.

Each definition is a DuckDB query in the `sql` folder next to the job's code, and reads
views named after the input tables. They specify a job's expected output without
regard to scale, and the tests compare the jobs against them. A first line of
`-- uses: a, b` makes other definitions available as CTEs.
"""

import re
from importlib.resources import files

_FOLDERS = ("plans", "streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_text(dep)}\n)"
        for dep in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def list_definitions() -> list[str]:
    file_names = (
        entry.name
        for folder in _FOLDERS
        for entry in (files(__package__) / folder / "sql").iterdir()
    )
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep for line in _USES_PATTERN.findall(_text(name)) for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def _text(name: str) -> str:
    for folder in _FOLDERS:
        sql_file = files(__package__) / folder / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return sql_file.read_text(encoding="utf-8").strip()
    raise KeyError(f"There is no SQL definition of {name}.")

"""Reference implementations of the jobs in DuckDB SQL, using their default parameters.

The statements in `jobs/sql` and `streaming/sql` favour clarity over speed. They document what each job returns, and
the tests compare job output against them. A statement references input tables and other statements by name;
`$name` inlines the text of another file, which then reads the tables defined by the enclosing statement.
"""

import re
from functools import cache
from importlib.resources import files


def get_statement(name: str) -> str:
    """Build a self-contained query over the input table views, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _expand_includes(cte_name)
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if (
                source in _load_sql_files()
                and source != cte_name
                and source not in ctes
            ):
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def _expand_includes(name: str) -> str:
    return re.sub(
        r"\$(\w+)", lambda match: _expand_includes(match[1]), _load_sql_files()[name]
    )


@cache
def _load_sql_files() -> dict[str, str]:
    folders = (
        files(package) / "sql" for package in ("wayline.jobs", "wayline.streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }

"""Reference implementations in DuckDB SQL, used by the tests to verify query results.

Each statement is stored in `<query name>.sql` and expects the input tables as views. A header
like `-- uses: readings, history` lists the shared CTEs in `steps/` that it depends on.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement, including its shared CTEs."""
    return prepend_shared_ctes((files(__name__) / f"{name}.sql").read_text("utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that `query` depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            cte = (files(__name__) / "steps" / f"{name}.sql").read_text("utf-8")
            collect_ctes(cte)
            ctes.setdefault(name, cte)

    collect_ctes(query)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte})" for name, cte in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if ctes else query

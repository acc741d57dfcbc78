"""Independent reference implementations of the queries, in DuckDB SQL over the same tables.

The statements favour obvious correctness over performance, and the tests compare the queries
against them. A statement declares its dependencies in a `-- uses:` line.
"""

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Return `{name}.sql` as a runnable statement that includes its dependencies."""
    return with_ctes(f"-- uses: {name}\nSELECT * FROM {name}")


def with_ctes(sql: str) -> str:
    """Prepend the transitive dependencies of `sql` as common table expressions."""
    definitions: dict[str, str] = {}

    def resolve_dependencies(statement: str) -> None:
        for name in re.findall(
            r"\w+", " ".join(re.findall(r"-- uses:(.*)", statement))
        ):
            if name not in definitions:
                dependency_sql = (
                    resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
                )
                resolve_dependencies(dependency_sql)
                definitions[name] = dependency_sql

    resolve_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"

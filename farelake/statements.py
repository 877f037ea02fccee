"""Reference SQL for validating the results of the built-in queries.

Each package keeps its statements in a `sql` directory, written in DuckDB's dialect against the
input tables. They prioritize obvious correctness over speed. A statement can query another one as
a table by declaring it as a dependency in a `-- uses:` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the statements in the library and `extra_dirs` as standalone queries, keyed by name."""
    search_dirs = Path(__file__).parent, *extra_dirs
    sql_by_name = {
        file.stem: file.read_text()
        for root in search_dirs
        for file in root.rglob("sql/*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [
            *(resolved for dep in direct_deps for resolved in resolve_deps(dep)),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_deps(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}

"""Reference DuckDB queries that define each job's expected output for the tests.

Each spec is stored next to its job as `<job>.sql` and refers to an export's tables by file name.
Specs favor clarity over performance. A `-- uses: a, b` directive on the first line makes other
specs available as CTEs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_spec_sql(name: str) -> str:
    """Load the SQL for the named spec with its dependencies expanded."""
    return expand_dependencies(_find_spec_files()[name].read_text(encoding="utf-8"))


def has_spec(name: str) -> bool:
    """Return whether the named spec exists."""
    return name in _find_spec_files()


def expand_dependencies(sql: str) -> str:
    """Prepend the specs listed in the query's `-- uses:` directive as CTEs."""
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_USES_DIRECTIVE):
        return sql
    names = [
        name.strip() for name in first_line.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(f"{name} AS (\n{load_spec_sql(name)})" for name in names)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

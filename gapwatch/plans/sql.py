"""DuckDB SQL equivalents of the queries, for testing their results against a second engine.

Each SQL file declares its dependencies in a `-- uses:` line. These are loaded from `common/` and
prepended as common table expressions (CTEs). The `covers(s, ts)` macro expands to a predicate that
checks whether row `s` of `schedule_values` matches the timestamp on all five schedule fields.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_COMMON_SQL_DIR = _PLANS_DIR / "common"

_COVERS_MACRO_PATTERN = re.compile(r"covers\((\w+), ([^()]+)\)")
_COVERS_MACRO_TEMPLATE = (
    r"coalesce(minute(\2) IN \1.minutes AND hour(\2) IN \1.hours AND day(\2) IN \1.days"
    r" AND month(\2) IN \1.months AND (dayofweek(\2) + 1) % 7 IN \1.weekdays, false)"
)


def find_sql_files() -> dict[str, Path]:
    """Map query names to their SQL files, for queries that have one."""
    return {
        path.stem: path
        for path in sorted(_PLANS_DIR.glob("*/*.sql"))
        if path.parent != _COMMON_SQL_DIR
    }


def load_statement(name: str) -> str:
    """Load a query's SQL as a single statement over views named after the input datasets."""
    return with_common_ctes(find_sql_files()[name].read_text(encoding="utf-8"))


def with_common_ctes(sql: str) -> str:
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _find_referenced_ctes(sql).items()
    )
    statement = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return _COVERS_MACRO_PATTERN.sub(_COVERS_MACRO_TEMPLATE, statement)


def _find_referenced_ctes(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            cte_sql = (_COMMON_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes |= _find_referenced_ctes(cte_sql) | {name: cte_sql}
    return ctes

"""Expected-result SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``<query>.sql`` file lives beside the module that implements the query
and reads the stored tables under their own names (raw_games, raw_batting,
...).  The test suite runs both and compares the results row for row.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = ["operators", "sources", "plans", "streaming"]


def oracle_sql(name: str) -> str | None:
    for folder in _FOLDERS:
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    return None


def all_oracle_sql() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out

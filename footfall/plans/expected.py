"""Reference DuckDB SQL that defines the expected result of each query."""

from __future__ import annotations

from pathlib import Path

_PLANS_DIR = Path(__file__).parent
# Files that define shared CTEs such as "sessions" and "clicks", in dependency order.
_SHARED_CTES = ("actions", "tasks", "clicks")


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTE definitions to a SQL statement."""
    ctes = ",\n".join(
        (_PLANS_DIR / "terms" / f"{name}.sql").read_text().strip()
        for name in _SHARED_CTES
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{statement})"


def load_expected_sql(package_dir: Path = _PLANS_DIR) -> dict[str, str]:
    """Load a package's ``.sql`` queries with the shared CTEs prepended, keyed by file stem."""
    paths = [
        path
        for path in sorted(package_dir.glob("*/*.sql"))
        if path.parent.name != "terms"
    ]
    return {path.stem: with_shared_ctes(path.read_text()) for path in paths}

"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them."""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL for query ``name``, over views named after the input tables."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

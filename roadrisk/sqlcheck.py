"""DuckDB statements that state what a query returns, kept beside the operators.

Each ``<name>.sql`` file under a ``sql`` folder of the package reads the
stored tables as views named after them.  Tests run the Spark job and the
statement over the same files and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every statement file in the package, by query name."""
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def load(name: str) -> str:
    """The statement for query ``name``."""
    return sql_files()[name].read_text()

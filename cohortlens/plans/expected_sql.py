"""DuckDB SQL stating what a job returns, kept beside the jobs as ``sql/<job>.sql``.

The statements read the input tables as views named after them
(``cell_counts``, ``condition_ref``, ``treatment_ref``, ``sample_type_ref``)
and serve as independent checks of the Spark jobs. ``$name`` stands for the text of
``sql/shared/name.sql``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_FOLDER = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Jobs that have expected SQL."""
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))


def expected_sql(name: str) -> str:
    """The expected SQL of job ``name``."""
    shared = {p.stem: p.read_text() for p in (SQL_FOLDER / "shared").glob("*.sql")}
    return Template((SQL_FOLDER / f"{name}.sql").read_text()).substitute(shared)

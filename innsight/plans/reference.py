"""Reference SQL for the named queries, one ``.sql`` file each.

Each text states what a query returns in plain SQL over views named after
the input tables (DuckDB dialect), written in the most direct form - window
``lag``, ``EXCEPT``, ``OR`` joins - so that it checks the rewrites the Spark
jobs use for scale."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None if it has none."""
    res = resources.files("innsight.plans").joinpath("reference_sql", f"{name}.sql")
    return res.read_text(encoding="utf-8") if res.is_file() else None


def reference_names() -> list[str]:
    folder = resources.files("innsight.plans").joinpath("reference_sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file is one SELECT over the input tables, registered as
views under their own names; ``prelude.sql`` holds the shared definitions
(clean incidents, clean weather, prepared lookups, enriched incidents) that
the SELECTs build on. The test suite runs them with DuckDB and compares the
Spark jobs' results with them.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have a reference query."""
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "prelude")


def reference_sql(name: str) -> str:
    """The complete reference query for job ``name``: the prelude's definitions, then its SELECT."""
    prelude = "\n".join(line for line in _read("prelude.sql").splitlines() if not line.startswith("--"))
    body = _read(f"{name}.sql").strip().rstrip(";")
    return f"WITH {prelude.strip()}\n{body}\n"

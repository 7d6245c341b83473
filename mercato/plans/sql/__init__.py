"""DuckDB statements of what the reports compute, used to test the Spark jobs.

``warehouse_candidates.sql`` derives the warehouse tables from staged views
named ``stg_*`` as common table expressions; each report file continues that
``WITH`` list (optionally with more expressions) and ends in its ``SELECT``.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "warehouse_candidates.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the reports that have a statement."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name != PRELUDE:
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def compose(body: str) -> str:
    """Prefix a report body (``SELECT ...`` or ``, more AS (...) SELECT ...``) with the prelude."""
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    return _read(PRELUDE) + "\n" + "\n".join(lines).strip()


def statement(name: str) -> str:
    """The full DuckDB statement for one report."""
    return compose(_read(f"{name}.sql"))

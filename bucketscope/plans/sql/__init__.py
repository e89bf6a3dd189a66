"""DuckDB SQL stating what some jobs return, used to test the Spark jobs.

Each ``<job>.sql`` file holds the final query of the job of the same name. Its first line,
``-- uses: ...``, names the shared ``_*.sql`` fragments (common table expressions over the
raw tables ``inventory_lines``, ``inventory_manifests`` and ``access_lines``) that go in
front of it. The SQL follows the report definition step by step (every read joined and
expanded to its prefixes), so it checks the Spark jobs' single-pass plans independently.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The complete DuckDB query for job ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    first, _, body = text.partition("\n")
    fragments = first.removeprefix("-- uses:").split()
    ctes = ",\n".join((_HERE / f"{f}.sql").read_text().strip() for f in fragments)
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))

"""Reference SQL for DuckDB, one ``.sql`` file per query beside the job code.

Each file states what its query returns, over the input tables registered as views under
their own names.  Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every ``sql/<query>.sql`` file."""
    folder = resources.files("strata.plans") / "sql"
    return {f.name[:-4]: f.read_text(encoding="utf-8")
            for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".sql")}

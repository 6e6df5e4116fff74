"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file computes the same rows as the Spark job of that
name, in DuckDB's dialect, over the input tables registered as views under
their table names.  Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

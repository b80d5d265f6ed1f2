"""Reference SQL of the jobs, for checking them against another engine.

Each ``<job>.sql`` file beside the job modules states in DuckDB SQL what the
job of that name returns, over the stored tables registered as views under
their table names. Jobs whose result cannot be stated exactly in SQL
(approximate sketches, archive parsing, written side effects only) have no
file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

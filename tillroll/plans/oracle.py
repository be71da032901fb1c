"""Reference SQL for the reports, used to test them against an independent engine.

Each ``sql/<report>.sql`` file states a report's result in DuckDB SQL over
the five extracts registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name -> reference SQL text."""
    folder = resources.files("tillroll.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out

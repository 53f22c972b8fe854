"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file in this package computes the result of the job of the same name
over the input tables registered as views under their table names. Tests run
them with DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    out = {}
    for f in sorted(resources.files("canvass.plans").iterdir(), key=lambda f: f.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out

"""Reference SQL for queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside the code of a query describes what the query
returns, in DuckDB's dialect, over the input tables registered as views under
their own names.  Tests run both and compare.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Map of query name to its reference SQL text."""
    found: dict[str, str] = {}
    for folder, _dirs, files in os.walk(_ROOT):
        for name in sorted(files):
            # Spark-dialect recipes are job inputs, not reference SQL.
            if name.endswith(".sql") and not name.endswith(".spark.sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    found[name[:-4]] = fh.read()
    return found

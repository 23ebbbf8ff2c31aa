"""Access to the reference SQL files kept beside the operators they describe.

Each ``.sql`` file states, in plain SQL over the base tables registered as
views under their own names, what one operator returns.  The test suite runs
them in DuckDB and compares the rows with the Spark plan's rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in the given package (e.g. 'tamerlake.operators')."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")

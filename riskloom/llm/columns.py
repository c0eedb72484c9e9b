"""Names for helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, *names: str) -> list[str]:
    """``names``, each with as many underscores behind it as it takes to differ from the columns of ``table``."""
    taken, out = {c.lower() for c in table.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
    return out

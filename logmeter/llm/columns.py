"""Names for working columns beside whatever columns a table already has."""

from pyspark.sql import DataFrame


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` is called that, in any case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name

"""A fence that keeps filters above expensive expressions.

Catalyst pushes a filter on a derived column below the projection that
derives it, substituting the whole expression into the filter. For the log
parser that means every regular expression runs twice per row and the
generated code of one stage passes the JVM's 64 KB method limit. Wrapping
the row in a one-element ``inline`` (a Generate node) stops the push-down
for conditions on the generated columns, so each expression is evaluated
once per row and the filter sees plain columns. Key columns stay outside the
generator, so a hash partitioning on them survives the fence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("file_name", "line_number")


def fence(df: DataFrame, keys: tuple[str, ...] = KEYS) -> DataFrame:
    keys = tuple(k for k in keys if k in df.columns)
    rest = [F.col(f"`{c}`") for c in df.columns if c not in keys]
    if not rest:
        return df
    out = df.select(*keys, F.inline(F.array(F.struct(*rest))))
    return out.select(*df.columns)

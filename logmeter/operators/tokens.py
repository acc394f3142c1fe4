"""Resolving API tokens written in log lines to token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_tokens(requests: DataFrame, tokens: DataFrame, token_col: str = "token",
                   time_col: str = "time_local",
                   spread_cols: tuple[str, ...] = ("file_name", "line_number")) -> DataFrame:
    """Add ``token_id``: the token equal to the request's token (exact text)
    and valid at the request time, ``start_date <= t < end_date`` with NULL
    bounds open. Unknown, not yet valid or expired tokens give NULL.

    Most requests carry no token. If the token table is too large to
    broadcast, a sort-merge join would send every NULL key to one task, so
    rows without a token get a distinct key that matches nothing, spread by a
    hash of ``spread_cols``.
    """
    t = tokens.select(F.col("token").alias("_tok"), F.col("token_id"),
                      F.col("start_date").alias("_t0"), F.col("end_date").alias("_t1"))
    token = F.col(token_col)
    key = F.when(token.isNull(), F.concat(F.lit("\u0000"), F.xxhash64(*spread_cols).cast("string"))
                 ).otherwise(token)
    time = F.col(time_col)
    keyed = requests.withColumn("_key", key)
    cond = ((keyed["_key"] == t["_tok"])
            & (t["_t0"].isNull() | (t["_t0"] <= time))
            & (t["_t1"].isNull() | (time < t["_t1"])))
    return keyed.join(t, cond, "left").drop("_key", "_tok", "_t0", "_t1")

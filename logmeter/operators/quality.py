"""Data-quality checks of stored rollups: every count is 0 on correct rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import LEVEL_BELOW, period_start
from .rollups import MEASURES, endpoint_credits, ip_hours_as_hourly

M = list(MEASURES)


def _differs(a: str, b: str):
    cond = F.lit(False)
    for m in M:
        cond = cond | ~F.col(f"{a}{m}").eqNullSafe(F.col(f"{b}{m}"))
    return cond


def _sums(prefix: str):
    return [F.sum(m).cast("bigint").alias(f"{prefix}{m}") for m in M]


def _rename(df, prefix):
    return df.select(*[F.col(c).alias(f"{prefix}{c}") if c in M else F.col(c) for c in df.columns])


def _either(is_total, prefixes=("t_", "s_")):
    """Sums of the rows where ``is_total`` holds and of the others, side by side."""
    return [F.sum(F.when(cond, F.col(m))).cast("bigint").alias(f"{prefix}{m}")
            for prefix, cond in zip(prefixes, (is_total, ~is_total)) for m in M]


def _subtotal(df: DataFrame, keys: list[str], detail: str, owner: str) -> DataFrame:
    """Rows of an ``owner`` with ``detail`` NULL that differ from the sum of their detail rows."""
    total = F.col(detail).isNull()
    both = df.groupBy(*keys, owner).agg(F.count_if(total & F.col(owner).isNotNull()).alias("_totals"), *_either(total))
    return both.where((F.col("_totals") > 0) & _differs("t_", "s_"))


def _level_sum(df: DataFrame, owner: list[str]) -> DataFrame:
    """Day, month and year rows that differ from the sum of the rows one level
    below in the same period and owner (NULL owners compare equal).

    Each row counts once for its own period and once for the one that holds it."""
    start, level = F.col("period_start_date"), F.col("period_level")
    own = F.struct(level.alias("_level"), start.alias("_start"), F.lit(True).alias("_total"))
    above = F.lit(None)
    for upper, below in LEVEL_BELOW.items():
        above = F.when(level == below, F.struct(F.lit(upper).alias("_level"), period_start(start, upper).alias("_start"),
                                                F.lit(False).alias("_total"))).otherwise(above)
    rows = df.select(*owner, *M, F.inline(F.filter(F.array(own, above), lambda x: x.isNotNull())))
    both = rows.groupBy("_level", "_start", *owner).agg(F.count_if("_total").alias("_totals"), *_either(F.col("_total")))
    return both.where((F.col("_level") != "hour") & (F.col("_totals") > 0) & _differs("t_", "s_")).select("_start")


def rollup_consistency(ip_rollup: DataFrame, endpoint_rollup: DataFrame, token_rollup: DataFrame,
                       endpoints: DataFrame) -> DataFrame:
    """Violations per check: ip_subtotal, service_subtotal, level_sum,
    token_split, tokenless_le_all and endpoint_hours."""
    base = ["period_level", "period_start_date", "token_used"]
    # The checks per address share one shuffle of the address rollup.
    by_ip = ip_rollup.select(*base, "ip", "service_id", *M).repartition("ip")
    ip_sub = _subtotal(by_ip, base, "service_id", "ip")
    # The all-services column is a key here; -1 stands for its NULL ("all").
    svc_sub = _subtotal(ip_rollup.withColumn("service_id", F.coalesce("service_id", F.lit(-1))),
                        base, "ip", "service_id")
    level = (_level_sum(by_ip, ["ip", "service_id", "token_used"])
             .unionByName(_level_sum(endpoint_rollup, ["endpoint_id", "service_id"]))
             .unionByName(_level_sum(token_rollup, ["token_id", "service_id"])))
    grand = ip_rollup.where(F.col("ip").isNull() & F.col("service_id").isNull())
    all_t = _rename(grand.where("token_used"), "a_").drop("token_used", "ip", "service_id", "period_end_date")
    free = _rename(grand.where(~F.col("token_used")), "f_").drop("token_used", "ip", "service_id", "period_end_date")
    tok = (token_rollup.where(F.col("service_id").isNull())
           .groupBy("period_level", "period_start_date").agg(*_sums("k_")))
    split = all_t.join(free, ["period_level", "period_start_date"], "left").join(
        tok, ["period_level", "period_start_date"], "left")
    split_bad = split.where(_split_cond())
    keys = ["period_level", "period_start_date", "ip", "service_id"]
    le = by_ip.groupBy(*keys).agg(F.count_if(~F.col("token_used")).alias("_free"), *_either(F.col("token_used"), ("a_", "f_")))
    le = le.where((F.col("_free") > 0) & _le_cond())
    credits = (endpoint_credits(ip_hours_as_hourly(ip_rollup), endpoints)
               .groupBy(F.col("hour_start").alias("period_start_date"), "endpoint_id", "service_id")
               .agg(*_sums("s_")))
    hours = _rename(endpoint_rollup.where((F.col("period_level") == "hour") & F.col("service_id").isNotNull()), "t_")
    ep_keys = ["period_start_date", "endpoint_id", "service_id"]
    ep_bad = hours.join(credits, ep_keys, "full").where(_differs("t_", "s_"))

    checks = [("ip_subtotal", ip_sub), ("service_subtotal", svc_sub), ("level_sum", level),
              ("token_split", split_bad), ("tokenless_le_all", le), ("endpoint_hours", ep_bad)]
    out = None
    for name, df in checks:
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations")
        out = part if out is None else out.unionByName(part)
    return out


def _split_cond():
    cond = F.lit(False)
    for m in M:
        cond = cond | ~((F.col(f"a_{m}") - F.coalesce(F.col(f"f_{m}"), F.lit(0)))
                        .eqNullSafe(F.coalesce(F.col(f"k_{m}"), F.lit(0))))
    return cond


def _le_cond():
    cond = F.col("a_cnt_requests").isNull()
    for m in M:
        cond = cond | (F.col(f"f_{m}") > F.col(f"a_{m}"))
    return cond

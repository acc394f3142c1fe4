"""Charging usage: prices in force, monthly charge lines and how usage reaches an account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import period_end, period_start
from .attribution import endpoint_attribution

USAGE_COLUMNS = ("time_local", "service_id", "unit")


def _price_lists(pricing: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The usable prices of each key as one array; a key has few prices."""
    price = F.struct("valid_from", "pricing_id", "valid_till", F.col("unit").alias("per"), "price")
    return pricing.where(F.col("unit") > 0).groupBy(*keys).agg(F.collect_list(price).alias(name))


def _in_force(prices: Column, at: Column) -> Column:
    """The latest valid price at a time, the highest id among equals."""
    return F.array_max(F.filter(prices, lambda p: (p["valid_from"] <= at)
                                & (p["valid_till"].isNull() | (at < p["valid_till"]))))


def charged_amount(units: Column, price: Column, per: Column) -> Column:
    """``units * price / per``, rounded once, half up, to four decimals.

    Computed in whole ten-thousandths, as a decimal division would round before.
    """
    cost = (units.cast("decimal(13,0)") * price * 10000).cast("decimal(38,0)")
    return (F.call_function("div", 2 * cost + per, (2 * per).cast("decimal(11,0)")).cast("decimal(20,0)")
            * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(38,4)")


def monthly_charges(facts: DataFrame, endpoints: DataFrame, tokens: DataFrame, pricing: DataFrame,
                    users: DataFrame) -> DataFrame:
    """Charge lines per owner (verified endpoint or API token), month, service and price.

    An account's own price goes before a default one. Usage without a price
    is listed with a NULL price id and amount. Prices are attached as arrays
    per service and account, so the join never multiplies requests.
    """
    by_endpoint = endpoint_attribution(facts, endpoints.where("is_verified"), keep=USAGE_COLUMNS).select(
        F.lit("endpoint").alias("owner_kind"), F.col("endpoint_id").alias("owner_id"), "user_id", *USAGE_COLUMNS)
    owners = tokens.select("token_id", "user_id")
    by_token = facts.where(F.col("token_id").isNotNull()).join(owners, "token_id", "left").select(
        F.lit("token").alias("owner_kind"), F.col("token_id").alias("owner_id"), "user_id", *USAGE_COLUMNS)
    own = _price_lists(pricing.where(F.col("user_id").isNotNull()), ["service_id", "user_id"], "_own")
    default = _price_lists(pricing.where(F.col("user_id").isNull()), ["service_id"], "_default")
    at = F.col("time_local")
    priced = (by_endpoint.unionByName(by_token).join(own, ["service_id", "user_id"], "left")
              .join(default, "service_id", "left")
              .withColumn("_price", F.coalesce(_in_force(F.col("_own"), at), _in_force(F.col("_default"), at))))
    month = period_start(at, "month")
    lines = (priced.groupBy("owner_kind", "owner_id", "user_id", month.alias("period_start_date"), "service_id",
                            F.col("_price.pricing_id").alias("pricing_id"), F.col("_price.price").alias("_each"),
                            F.col("_price.per").alias("_per"))
             .agg(F.count(F.lit(1)).alias("requests"), F.sum("unit").cast("bigint").alias("units")))
    return lines.join(users.select("user_id", "is_paying"), "user_id", "left").select(
        "owner_kind", "owner_id", "user_id", "is_paying", "period_start_date",
        period_end(F.col("period_start_date"), "month").alias("period_end_date"), "service_id", "pricing_id",
        "requests", "units", charged_amount(F.col("units"), F.col("_each"), F.col("_per")).alias("amount"))


def changed_price_list(prices: DataFrame) -> DataFrame:
    """The rows of ``split_prices`` as a price list of their own, with ids that rank changes above stored prices."""
    rank = F.struct((F.col("source") == "change").cast("int").alias("change"), "source_id", "valid_from")
    per_key = Window.partitionBy("service_id", "user_id").orderBy(rank)
    own = F.col("user_id").isNotNull().cast("bigint")  # so that no own price has the id of a default one
    return prices.select((2 * F.row_number().over(per_key) + own).alias("pricing_id"),
                         "service_id", "user_id", "unit", "price", "valid_from", "valid_till")


def price_change_impact(charges: DataFrame, changed: DataFrame) -> DataFrame:
    """Every account's monthly bill under two price lists, given the charge lines of both."""
    def bills(lines: DataFrame, now: bool) -> DataFrame:
        amount, none = F.coalesce("amount", F.lit(0)), F.lit(0)
        return lines.select("user_id", "period_start_date", (amount if now else none).cast("decimal(28,4)").alias("now"),
                            (none if now else amount).cast("decimal(28,4)").alias("changed"))

    now, then = (F.sum(c).cast("decimal(38,4)") for c in ("now", "changed"))
    return (bills(charges, True).unionByName(bills(changed, False))
            .groupBy("user_id", "period_start_date").agg(now.alias("amount_now"), then.alias("amount_changed"))
            .withColumn("difference", (F.col("amount_changed") - F.col("amount_now")).cast("decimal(38,4)")))


def attribution_coverage(facts: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Monthly usage per service by the channel that leads to an account: token, endpoint or none."""
    first = (endpoints.where(F.col("is_active") & F.col("start_date").isNotNull())
             .groupBy(F.col("ip").alias("_ip")).agg(F.min("start_date").alias("_since")))
    channel = (F.when(F.col("token_id").isNotNull(), "token")
               .when(F.col("_since") <= period_start(F.col("time_local"), "hour"), "endpoint").otherwise("none"))
    keys = ["period_start_date", "service_id", "channel"]
    per_client = (facts.join(first, F.col("remote_addr") == F.col("_ip"), "left")
                  .groupBy(period_start(F.col("time_local"), "month").alias(keys[0]), "service_id",
                           channel.alias("channel"), "remote_addr")
                  .agg(F.count(F.lit(1)).alias("requests"), F.sum("unit").alias("units")))
    return per_client.groupBy(*keys).agg(
        F.sum("requests").alias("requests"), F.sum("units").cast("bigint").alias("units"),
        F.count("remote_addr").alias("clients"))

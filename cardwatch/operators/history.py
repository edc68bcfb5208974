"""What a card did before each of its payments, and where cards paid before they met fraud.

For the history, each payment becomes three events on its card's time line: the question it
asks, its arrival one second later, and its leaving the recent window.  Running
totals over the events answer the questions without comparing payments in pairs.
They run within one card and day and start from totals of the days before, so a
card with very many payments is spread over as many tasks as it has days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.cumulative import reuse

RECENT_SECONDS = 86_400
DAY_SECONDS = 86_400
EARTH_KM = 6371.0


def great_circle_km(lat_a: Column, long_a: Column, lat_b: Column, long_b: Column) -> Column:
    """Haversine distance between two points given in degrees; null if any coordinate is."""
    lat_a, long_a, lat_b, long_b = (F.radians(c) for c in (lat_a, long_a, lat_b, long_b))
    h = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin((long_b - long_a) / 2) ** 2
    return EARTH_KM * F.when(h >= 1, math.pi).otherwise(2 * F.asin(F.sqrt(h)))  # rounding may exceed 1


def card_history(payments: DataFrame, recent: int = RECENT_SECONDS) -> DataFrame:
    """Number of earlier payments, recent number and amount, time and distance since the last one.

    ``payments`` has one row per row_id.  Payments of the same second do not count as earlier.  A
    payment without card number or time has no history and is none for others; a missing amount adds 0.
    """
    place = F.struct("unix_time", "row_id", "merch_lat", "merch_long")
    amount = F.coalesce(F.col("amt").try_cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)"))
    none = F.lit(0).cast("decimal(18,4)")

    def event(at: Column, asks: bool, came: int, stays: int, amt: Column) -> Column:
        return F.struct(at.alias("at"), F.lit(asks).alias("asks"), F.lit(came).alias("came"),
                        F.lit(stays).alias("stays"), amt.alias("amt"), F.when(F.lit(came == 1), place).alias("last"))

    time = F.col("unix_time")
    events = (
        payments.where(F.col("cc_num").isNotNull() & time.isNotNull())
        .select("cc_num", place.alias("asked"), F.inline(F.array(
            event(time, True, 0, 0, none), event(time + 1, False, 1, 1, amount),
            event(time + recent + 1, False, 0, -1, -amount))))
        .withColumn("day", F.floor(F.col("at") / DAY_SECONDS))
    )
    sums = ["came", "stays", "amt"]
    earlier_days = Window.partitionBy("cc_num").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("cc_num", "day").agg(*[F.sum(c).alias(c) for c in sums], F.max("last").alias("last")).select(
        "cc_num", "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_before") for c in sums],
        F.max("last").over(earlier_days).alias("last_before"))
    until_now = Window.partitionBy("cc_num", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    asked = (
        events.select("cc_num", "day", "asks", "asked", *[F.sum(c).over(until_now).alias(c) for c in sums],
                      F.max("last").over(until_now).alias("last"))
        .where("asks").join(days, ["cc_num", "day"])
        .withColumn("last", F.coalesce("last", "last_before"))
    )
    known = asked.select(
        F.col("asked.row_id").alias("row_id"),
        (F.col("came") + F.col("came_before")).alias("n_before"),
        (F.col("stays") + F.col("stays_before")).alias("n_24h"),
        F.round((F.col("amt") + F.col("amt_before")), 2).cast("double").alias("amt_24h"),
        (F.col("asked.unix_time") - F.col("last.unix_time")).alias("seconds_since_last"),
        great_circle_km(F.col("last.merch_lat"), F.col("last.merch_long"),
                        F.col("asked.merch_lat"), F.col("asked.merch_long")).alias("km_from_last"),
    )
    unknown = payments.where(F.col("cc_num").isNull() | time.isNull()).selectExpr(
        "row_id", "0L AS n_before", "0L AS n_24h", "0D AS amt_24h", "CAST(NULL AS long) AS seconds_since_last",
        "CAST(NULL AS double) AS km_from_last")
    return known.unionByName(unknown)


def purchase_points(payments: DataFrame, within: int = 30 * DAY_SECONDS) -> DataFrame:
    """Per shop: the cards that paid there, and how many of them met fraud anywhere within ``within`` seconds.

    Shops are compared without outer spaces and in lower case.  Time is cut into stretches of ``within``
    seconds.  A visit and a later fraud of the same stretch are always close enough; in the next stretch only the
    earliest fraud and the latest visit matter.  So the first and last times of each stretch answer
    for all pairs, and a card with very many payments is never compared with itself row by row.
    """
    time = F.col("unix_time")
    shop = F.nullif(F.lower(F.trim("merchant")), F.lit(""))
    timed = payments.select("cc_num", "is_fraud", time, shop.alias("merchant"),
                            F.floor(time / within).alias("stretch")).where(F.col("cc_num").isNotNull())
    visits = timed.where((F.col("is_fraud") == 0) & F.col("merchant").isNotNull()).groupBy(
        "merchant", "cc_num", "stretch").agg(F.min(time).alias("first_visit"), F.max(time).alias("last_visit"))
    nothing = F.lit(None).cast("long")
    frauds = (
        timed.where(F.col("is_fraud") == 1).groupBy("cc_num", "stretch")
        .agg(F.min(time).alias("first"), F.max(time).alias("last"))
        .select("cc_num", F.inline(F.array(
            F.struct(F.col("stretch"), F.col("last").alias("last_fraud"), nothing.alias("next_fraud")),
            F.struct((F.col("stretch") - 1).alias("stretch"), nothing.alias("last_fraud"), F.col("first").alias("next_fraud")))))
        .groupBy("cc_num", "stretch").agg(F.max("last_fraud").alias("last_fraud"), F.min("next_fraud").alias("next_fraud"))
    )
    hit = (F.col("first_visit") < F.col("last_fraud")) | (F.col("next_fraud") - F.col("last_visit") <= within)
    shops = reuse(
        visits.join(frauds, ["cc_num", "stretch"], "left")
        .groupBy("merchant", "cc_num").agg(F.max(F.coalesce(hit, F.lit(False))).alias("hit"))
        .groupBy("merchant").agg(F.count(F.lit(1)).alias("cards"), F.count_if("hit").alias("hit_cards")))
    share = F.col("hit_cards").cast("double") / F.col("cards")
    usual = shops.agg(F.sum("hit_cards").cast("double") / F.sum("cards")).scalar()
    return shops.select("merchant", "cards", "hit_cards", share.alias("hit_share"), F.try_divide(share, usual).alias("lift"))

"""Forecasts from the clean sales: orders per store and day, for planning staff, and customers who will return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import iso_weekday
from salesmart.sources.tables import materialize

DAY = "transaction_date"
#: Days that are forecast at once, which is also the span of recent sales; days of a year in whole weeks.
SPAN, YEAR = 28, 364
#: Orders that are added to both sides of the seasonal ratio, so that few sales cannot make it extreme.
PRIOR = 100


def store_orders_forecast(sales: DataFrame) -> DataFrame:
    """Forecast each store's orders for the last ``SPAN`` days, from earlier sales only, beside what came.

    A store's level is the mean of two: its own orders per day in the span before,
    and its share of the past year's orders times those of the whole chain in that
    span.  The level is scaled by the weekday's share in the past year, and by how
    the chain's orders changed between the same two spans one year earlier, where sales
    reach back that far.  Every store with an earlier sale has a row per day; a
    store without recent ones is near 0.
    """
    days = materialize(sales.groupBy("store_id", DAY).agg(F.count("*").alias("n")), "store-days")
    last = days.agg(F.max(DAY)).first()[0]
    # Days before the forecast: 1 is the last one that may be used.
    ago = F.date_diff(F.lit(last).cast("date"), DAY) - (SPAN - 1)
    past = days.withColumn("ago", ago).where("ago > 0")
    within = lambda first, end: F.coalesce(F.sum(F.when(F.col("ago").between(first, end), F.col("n"))), F.lit(0))
    weekday = lambda d: F.coalesce(F.sum(F.when((iso_weekday(DAY) == d) & (F.col("ago") <= YEAR), F.col("n"))), F.lit(0))
    chain = past.agg(
        F.coalesce(F.max("ago"), F.lit(0)).alias("oldest"),
        within(1, SPAN).alias("recent"),
        within(1, YEAR).alias("year"),
        within(YEAR - SPAN + 1, YEAR).alias("then"),
        within(YEAR + 1, YEAR + SPAN).alias("before_then"),
        F.array(*(weekday(d) for d in range(1, 8))).alias("weekdays"),
    ).first()
    season = (chain.then + PRIOR) / (chain.before_then + PRIOR) if chain.oldest >= YEAR + SPAN else 1.0
    # With under a week of history, weekdays cannot be told apart.
    weekdays = [7 * n / chain.year if chain.oldest >= 7 and chain.year else 1.0 for n in chain.weekdays]

    own, share = within(1, SPAN), within(1, YEAR) / F.lit(max(chain.year, 1))
    levels = past.groupBy("store_id").agg(((own + share * chain.recent) / (2 * SPAN) * season).alias("level"))
    dates = F.sequence(F.date_sub(F.lit(last).cast("date"), SPAN - 1), F.lit(last).cast("date"))
    ahead = levels.select("store_id", "level", F.explode(dates).alias(DAY))
    factor = F.element_at(F.array(*map(F.lit, weekdays)), iso_weekday(DAY).cast("int"))
    return ahead.join(days, ["store_id", DAY], "left").select(
        "store_id",
        DAY,
        (F.col("level") * factor).alias("forecast_orders"),
        F.coalesce("n", F.lit(0)).cast("long").alias("actual_orders"),
    )


def customer_return_forecast(sales: DataFrame, span: int = 90) -> DataFrame:
    """Predict for each customer the chance of a sale within the last ``span`` days, from earlier sales only.

    Customers are sorted into cells by how many days they bought on and how long
    ago the last of these was, both on a logarithmic scale.  A cell's chance is the
    share of the customers who were in it one span earlier and bought within that span.
    A cell that was empty then says nothing and gives 0.5.  ``returned`` tells what came.
    """
    visits = materialize(sales.select("customer_id", DAY).distinct(), "visits")
    last = visits.agg(F.max(DAY)).first()[0]
    visits = visits.withColumn("ago", F.date_diff(F.lit(last).cast("date"), DAY) - (span - 1))

    def seen_from(start: int) -> DataFrame:
        """Each customer's cell at ``start`` days before the forecast, and whether they came back in the span after it."""
        ago = F.col("ago") - start
        known = visits.groupBy("customer_id").agg(
            F.count_if(ago > 0).alias("days"),
            F.min(F.when(ago > 0, ago)).alias("since"),
            F.max(ago.between(1 - span, 0)).alias("returned"),
        )
        often, since = F.floor(3 * F.log1p("days")).alias("often"), F.floor(1.5 * F.log1p("since")).alias("since")
        return known.where("days > 0").select("customer_id", often, since, "returned")

    chance = (F.count_if("returned") + 0.5) / (F.count("*") + 1)
    cells = seen_from(span).groupBy("often", "since").agg(chance.alias("chance"))
    found = seen_from(0).join(cells, ["often", "since"], "left")
    return found.select("customer_id", F.coalesce("chance", F.lit(0.5)).alias("return_probability"), "returned")

"""Demand forecasts for every store and product, with a measured error.

Sales are summed over periods of 28 days that count back from the last day of the history.  A product sells so few
units in one shop that its own past alone is mostly noise, so the model weighs it against what the shop's size and
the product's sales in the whole chain suggest.  The weights are fitted on the latest period that may be used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopline.operators.lines import distinct_lines
from shopline.session import stored

PERIOD_DAYS = 28
PERIODS = 13
KEY = ["store_id", "barcode_number"]
FEATURES = ["own", "recent", "chain"]


def units_by_period(t: dict[str, DataFrame]) -> DataFrame:
    """Units sold of every stocked product in each of the last 13 periods: columns u0 (the latest) to u12."""
    day = F.col("sale_date").cast("date")
    last_day = t["sale"].agg(F.max(day)).first()[0]
    sale = t["sale"].select("sale_id", "store_id", F.floor(F.datediff(F.lit(last_day), day) / PERIOD_DAYS).alias("age"))
    lines = distinct_lines(t["sale_detail"]).where("quantity > 0")
    sold = lines.join(sale.where(F.col("age") < PERIODS), "sale_id").groupBy(*KEY).agg(
        *[F.sum(F.when(F.col("age") == n, F.col("quantity"))).alias(f"u{n}") for n in range(PERIODS)])
    stock = t["store_inventory"].select(*KEY)
    return stock.join(sold, KEY, "left").select(*KEY, *[F.coalesce(f"u{n}", F.lit(0)).alias(f"u{n}") for n in range(PERIODS)])


def _mean(first: int, last: int) -> Column:
    """Units a period over the periods first..last."""
    return reduce(Column.__add__, [F.col(f"u{n}") for n in range(first, last + 1)]) / (last - first + 1)


def features(units: DataFrame, since: int) -> DataFrame:
    """What is known when the periods from `since` on (and older) have passed.

    own and recent are the units a period over all and over three of them; chain is what the product would sell here
    if every store sold the same mix.
    """
    known = units.withColumns({"own": _mean(since, PERIODS - 1), "recent": _mean(since, since + 2)})
    stores = known.groupBy("store_id").agg(F.sum("own").alias("store_units"))
    products = known.groupBy("barcode_number").agg(F.sum("own").alias("product_units"))
    total = known.agg(F.sum("own")).first()[0] or 1.0
    return (known.join(stores, "store_id").join(products, "barcode_number")
            .withColumn("chain", F.col("store_units") * F.col("product_units") / total))


def forecast(units: DataFrame, since: int) -> DataFrame:
    """Expected units of every row in the period before `since`, from periods since..12 only: adds `forecast_units`.

    The weights are fitted to period `since`, as seen from the older ones.
    """
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = features(units, since + 1).withColumn("label", F.col(f"u{since}").cast("double"))
    result = features(units, since)
    if past.isEmpty():
        return result.withColumn("forecast_units", F.col("own"))
    model = LinearRegression(solver="normal", regParam=1e-6).fit(assemble.transform(past))
    expected = reduce(Column.__add__, [F.col(f) * float(w) for f, w in zip(FEATURES, model.coefficients)])
    return result.withColumn("forecast_units", F.greatest(F.lit(0.0), expected + float(model.intercept)))


def forecast_demand(t: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The forecast for the latest period from older sales only, its error, and the forecast for the next period.

    The first has store_id, barcode_number, actual_units and forecast_units, one row for every row of store_inventory.
    The second has one row with the squared error of the model and of the plain guess, the mean of the twelve periods before.
    """
    units = stored(units_by_period(t), "units-by-period")
    tested = stored(forecast(units, 1).select(*KEY, F.col("u0").alias("actual_units"), "forecast_units", "own"), "tested-forecast")
    squares = lambda guess: F.sum((F.col(guess) - F.col("actual_units")) ** 2)
    error = tested.agg(squares("forecast_units").alias("model_error"), squares("own").alias("plain_error"))
    return tested.drop("own"), error, forecast(units, 0).select(*KEY, "forecast_units")

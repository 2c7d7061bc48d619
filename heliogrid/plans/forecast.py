"""Daily city temperature forecast from a per-city seasonal fit.

Each city's daily mean temperature (the city-day averages of the geos
model) before a cut-off day is fitted with an annual harmonic,
``y = a + b sin(w) + c cos(w)`` with ``w`` the day's angle in the year. The
least-squares fit needs only nine sums per city, so it is one grouped
aggregation followed by a closed-form 3 x 3 solve in column expressions; the
forecast days are then generated per city. Nothing on or after the cut-off
is read, so later values cannot change the forecast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliogrid import schemas
from heliogrid.functions.calendar import to_day
from heliogrid.plans.models import DEFAULT_RADIUS_M, city_frame, geos_model_frame
from heliogrid.session import prepare
from heliogrid.sources.tables import read_cities, read_grid

# Days of one mean tropical year, the period of the seasonal harmonic.
YEAR_DAYS = 365.25
_ORIGIN = "2000-01-01"


def _angle(day: Column) -> Column:
    return F.datediff(day, F.lit(_ORIGIN).cast("date")) * F.lit(2.0 * math.pi / YEAR_DAYS)


def city_daily_temperature(geos_model: DataFrame) -> DataFrame:
    """(city_id, day, temperature): the mean T2M_CELCIUS of each city-day with a value."""
    return (
        geos_model.groupBy("city_id", F.to_date("time").alias("day"))
        .agg(F.avg("T2M_CELCIUS").alias("temperature"))
        .where(F.col("temperature").isNotNull())
    )


def _det3(a, b, c, d, e, f, g, h, i) -> Column:
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_seasonal(daily: DataFrame, cutoff) -> DataFrame:
    """Per city: harmonic coefficients fitted on days before ``cutoff`` (plain mean when too few days)."""
    train = daily.where(F.col("day") < F.lit(to_day(cutoff)))
    w = _angle(F.col("day"))
    s, c, y = F.sin(w), F.cos(w), F.col("temperature")
    sums = train.groupBy("city_id").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(s).alias("ss1"), F.sum(c).alias("sc1"),
        F.sum(s * s).alias("sss"), F.sum(c * c).alias("scc"), F.sum(s * c).alias("ssc"),
        F.sum(y).alias("sy"), F.sum(y * s).alias("sys"), F.sum(y * c).alias("syc"),
    )
    n, s1, c1, ss, cc, sc, sy, ys, yc = (F.col(x) for x in ("n", "ss1", "sc1", "sss", "scc", "ssc", "sy", "sys", "syc"))
    det = _det3(n, s1, c1, s1, ss, sc, c1, sc, cc)
    ok = (n >= 3) & (F.abs(det) > F.lit(1e-9) * n * n * n)
    a = F.when(ok, _det3(sy, s1, c1, ys, ss, sc, yc, sc, cc) / det).otherwise(sy / n)
    b = F.when(ok, _det3(n, sy, c1, s1, ys, sc, c1, yc, cc) / det).otherwise(F.lit(0.0))
    cc_ = F.when(ok, _det3(n, s1, sy, s1, ss, ys, c1, sc, yc) / det).otherwise(F.lit(0.0))
    return sums.select("city_id", a.alias("a"), b.alias("b"), cc_.alias("c"))


def forecast_days(fits: DataFrame, start, end) -> DataFrame:
    """(city_id, day, predicted) for every fitted city and every day from ``start`` to ``end``."""
    days = F.sequence(F.lit(to_day(start)), F.lit(to_day(end)), F.expr("interval 1 day"))
    per_day = fits.select("*", F.explode(days).alias("day"))
    w = _angle(F.col("day"))
    return per_day.select(
        "city_id", "day", (F.col("a") + F.col("b") * F.sin(w) + F.col("c") * F.cos(w)).alias("predicted")
    )


def city_temperature_forecast(spark: SparkSession, base_dir: str, cutoff: str = "2023-03-01",
                              end: str = "2023-03-31", radius: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Forecast each city's daily mean temperature from ``cutoff`` to ``end`` from earlier days only."""
    prepare(spark)
    cities_f = city_frame(read_cities(spark, base_dir))
    geos = read_grid(spark, base_dir, schemas.GEOS).where(F.col("time") < F.lit(to_day(cutoff)))
    daily = city_daily_temperature(geos_model_frame(cities_f, geos, radius))
    return forecast_days(fit_seasonal(daily, cutoff), cutoff, end)

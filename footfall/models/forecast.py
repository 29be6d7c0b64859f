"""Forecast one day of hourly ad clicks per province."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from footfall.functions.clock import HOUR, window_start
from footfall.runtime import materialize


def forecast_hourly_clicks(clicks: DataFrame, forecast_date: date) -> DataFrame:
    """Return predicted and actual clicks per province for each hour of ``forecast_date``.

    The forecast uses only clicks that arrived before that date. All provinces share the same daily
    seasonality, so each prediction is the province's traffic share times that hour's median over all
    days. The median is robust to one-off spikes. Hours before the feed started or after its last
    known message are excluded because they carry no information about seasonality.
    """
    cutoff_sql = f"TIMESTAMP'{forecast_date} 00:00:00'"
    hourly_clicks = materialize(
        clicks.groupBy("province", window_start("click_time", HOUR).alias("start")).agg(
            expr("count(*) AS actual_clicks"),
            expr(f"count_if(arrival_time < {cutoff_sql}) AS known_clicks"),
            expr("min(arrival_time) AS first_arrival"),
            expr(
                f"max(arrival_time) FILTER (WHERE arrival_time < {cutoff_sql}) AS last_arrival"
            ),
        )
    )
    history = (
        hourly_clicks.selectExpr(
            "min(first_arrival) AS since", "max(last_arrival) AS till"
        )
        .selectExpr(
            "explode(sequence(date_trunc('hour', since), till, INTERVAL 1 HOUR)) AS start"
        )
        .join(hourly_clicks, "start", "left")
    )
    hourly_medians = (
        history.groupBy("start")
        .agg(expr("coalesce(sum(known_clicks), 0) AS clicks"))
        .groupBy(expr("hour(start) AS hour"))
        .agg(expr("median(clicks) AS typical_clicks"))
    )
    province_totals = hourly_clicks.groupBy("province").agg(
        expr("sum(known_clicks) AS own_clicks")
    )
    actuals = hourly_clicks.filter(
        f"to_date(start) = DATE'{forecast_date}'"
    ).selectExpr("province", "hour(start) AS hour", "actual_clicks")
    return (
        province_totals.filter("own_clicks > 0")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .join(hourly_medians, "hour", "left")
        .join(actuals, ["province", "hour"], "left")
        .withColumn("all_clicks", province_totals.agg(F.sum("own_clicks")).scalar())
        .selectExpr(
            "province",
            "hour",
            "coalesce(actual_clicks, 0) AS actual_clicks",
            "coalesce(typical_clicks * try_divide(own_clicks, all_clicks), 0) AS predicted_clicks",
        )
    )

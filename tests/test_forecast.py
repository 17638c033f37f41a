"""The call volume forecast against a direct computation in pandas, and its held-out error."""

import pandas as pd
from pyspark.sql import functions as F

from switchboard.operators.calls import call_volume_forecast
from switchboard.sources.parquet import load_tables


def test_forecast_is_the_mean_of_the_past_week(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    got = {(r.campaign_id, str(r.interval_start)): r.forecast_calls
           for r in call_volume_forecast(t.calls, "2024-01-15 18:00:00").collect()}
    calls = t.calls.select("campaign_id", "start").toPandas()
    week = calls[(calls.start >= "2024-01-08") & (calls.start < "2024-01-15")].copy()
    week["slot"] = week.start.dt.floor("15min")
    week["slot_of_day"] = week.slot - week.slot.dt.normalize()
    counts = week.groupby(["campaign_id", "slot_of_day"], dropna=False).size()
    want = {(None if pd.isna(c) else int(c), str(pd.Timestamp("2024-01-16") + s)): n / 7.0
            for (c, s), n in counts.items()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_forecast_beats_a_zero_forecast_on_a_held_out_day(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.1")
    # Forecast 2024-01-14 from the week before it and compare with what happened that day.
    forecast = call_volume_forecast(t.calls, "2024-01-13 12:00:00")
    actual = (t.calls.where(F.to_date("start") == F.lit("2024-01-14").cast("date"))
              .groupBy("campaign_id", (F.col("start") - F.make_dt_interval(
                  F.lit(0), F.lit(0), F.minute("start") % 15, F.extract(F.lit("SECOND"), F.col("start"))))
                  .alias("interval_start"))
              .agg(F.count(F.lit(1)).alias("actual")))
    match = forecast.campaign_id.eqNullSafe(actual.campaign_id) & (forecast.interval_start == actual.interval_start)
    joined = forecast.join(actual, match, "full_outer").fillna(0, ["forecast_calls", "actual"])
    err = joined.agg(F.sum(F.abs(F.col("forecast_calls") - F.col("actual"))).alias("model"),
                     F.sum(F.col("actual")).alias("zero")).first()
    assert err.model < err.zero

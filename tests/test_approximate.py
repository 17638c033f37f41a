"""Approximate aggregates stay inside their stated error against exact counts and ranks."""

from pyspark.sql import functions as F

from switchboard.functions.durations import seconds_between
from switchboard.operators import calls as C
from switchboard.sources.parquet import load_tables


def within(estimate, exact):
    return estimate == exact if exact == 0 else abs(estimate - exact) <= 0.05 * exact


def test_distinct_callers(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    exact = (t.calls.groupBy("campaign_id", F.to_date("start").alias("day"))
             .agg(F.count_distinct("phone_number").alias("exact"), F.count(F.lit(1)).alias("n")))
    a = C.approx_distinct_callers(t.calls)
    got = a.join(exact, a.campaign_id.eqNullSafe(exact.campaign_id) & (a.day == exact.day), "full_outer").collect()
    assert got and all(within(r.distinct_callers, r.exact) and r.calls == r.n for r in got)


def test_active_agents(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    a = C.approx_active_agents_hourly(t.calls, t.transfers, t.campaigns, t.operations)
    e = C.exact_active_agents_hourly(t.calls, t.transfers, t.campaigns, t.operations).withColumnRenamed(
        "active_accounts", "exact").withColumnRenamed("calls", "n")
    rows = a.join(e, a.Campana.eqNullSafe(e.Campana) & (a.hour == e.hour), "full_outer").collect()
    assert rows and all(within(r.active_accounts, r.exact) and r.calls == r.n for r in rows)


def test_talk_time_quantiles(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.01")
    q = {r.campaign_id: r for r in C.approx_talk_time_quantiles(t.calls).collect()}
    talks = (t.calls.where(F.col("end").isNotNull() & (F.col("end") >= F.col("start")))
             .select("campaign_id", seconds_between(F.col("start"), F.col("end")).alias("x")).toPandas())
    for campaign, group in talks.groupby("campaign_id", dropna=False):
        key = None if campaign != campaign else int(campaign)
        values = sorted(group.x)
        n = len(values)
        row = q[key]
        assert row.completed == n
        for value, p in ((row.p50, 0.5), (row.p90, 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-9]
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)

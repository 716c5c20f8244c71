"""Click analytics against brute-force pandas versions; the stream equals the batch."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from retailsmith import jobs
from retailsmith.plans import clickstream as CS
from tests.conftest import data_dir
from tests.rows import assert_same_rows, norm_rows, spark_rows


def silver_pdf(spark, folder):
    return jobs.clickstream_silver_events(spark, folder).toPandas()


def rows_of(pdf, columns):
    recs = [{c: (None if pd.isna(v) else v) for c, v in zip(columns, t)}
            for t in pdf[columns].itertuples(index=False, name=None)]
    return norm_rows(recs, columns)


def brute_funnel(ev):
    ev = ev[ev.session_id.notna() & ev.event_ts.notna()]
    out = []
    for sid, g in ev.groupby("session_id"):
        v = g[g.event_type == "product_view"].event_ts.min()
        if pd.isna(v):
            continue
        c = g[(g.event_type == "add_to_cart") & (g.event_ts >= v)].event_ts.min()
        p = g[(g.event_type == "purchase") & (g.event_ts >= c)].event_ts.min() if not pd.isna(c) else pd.NaT
        out.append((v.date(), not pd.isna(c), not pd.isna(p)))
    df = pd.DataFrame(out, columns=["d", "c", "p"])
    agg = df.groupby("d").agg(Viewed=("c", "size"), Carted=("c", "sum"), Purchased=("p", "sum")).reset_index()
    return agg.rename(columns={"d": "SessionDate"})


def brute_abandonment(ev):
    ev = ev[ev.session_id.notna() & ev.event_ts.notna()]
    out = []
    for sid, g in ev.groupby("session_id"):
        carts = g[g.event_type == "add_to_cart"].event_ts
        if carts.empty:
            continue
        bought_after = (g[g.event_type == "purchase"].event_ts >= carts.max()).any()
        out.append((carts.min().date(), not bought_after))
    df = pd.DataFrame(out, columns=["d", "a"])
    agg = df.groupby("d").agg(carted_sessions=("a", "size"), abandoned_sessions=("a", "sum")).reset_index()
    agg["abandonment_rate"] = agg.abandoned_sessions / agg.carted_sessions
    return agg.rename(columns={"d": "CartDate"})


def test_funnel_and_abandonment_match_brute_force(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        ev = silver_pdf(spark, folder)
        got = spark_rows(jobs.clickstream_funnel(spark, folder))
        assert_same_rows(got, rows_of(brute_funnel(ev), ["SessionDate", "Viewed", "Carted", "Purchased"]), "funnel")
        cols = ["CartDate", "carted_sessions", "abandoned_sessions", "abandonment_rate"]
        assert_same_rows(spark_rows(jobs.cart_abandonment(spark, folder)), rows_of(brute_abandonment(ev), cols),
                         "abandonment")


def test_session_summary_matches_brute_force(spark):
    folder = data_dir("odd")
    ev = silver_pdf(spark, folder)
    ev = ev[ev.session_id.notna()].copy()
    ev["_null_ts"] = ev.event_ts.isna()
    ev = ev.sort_values(["session_id", "_null_ts", "event_ts", "event_id"])
    out = []
    for sid, g in ev.groupby("session_id", sort=False):
        known = g[g.customer_id.notna()]
        start, end = g.event_ts.min(), g.event_ts.max()
        out.append({"session_id": sid, "customer_id": None if known.empty else int(known.customer_id.iloc[0]),
                    "channel": g.channel.iloc[0], "start_ts": start, "end_ts": end,
                    "duration_seconds": None if pd.isna(start) else (end - start).total_seconds(),
                    "events": len(g), "views": int((g.event_type == "product_view").sum()),
                    "carts": int((g.event_type == "add_to_cart").sum()),
                    "purchases": int((g.event_type == "purchase").sum()),
                    "products": int(g.product_id.dropna().nunique())})
    cols = list(out[0].keys())
    want = norm_rows([{k: (None if (v is not None and not isinstance(v, str) and pd.isna(v)) else
                           (v.to_pydatetime() if isinstance(v, pd.Timestamp) else v)) for k, v in r.items()}
                      for r in out], cols)
    assert_same_rows(spark_rows(jobs.session_summary(spark, folder), cols), want, "sessions")


def test_silver_keeps_first_copy_and_known_types(spark):
    folder = data_dir("odd")
    silver = jobs.clickstream_silver_events(spark, folder)
    assert silver.groupBy("event_id").count().filter("count > 1").count() == 0
    assert {r.event_type for r in silver.select("event_type").distinct().collect()} <= \
        {"product_view", "add_to_cart", "purchase"}
    bronze = jobs.clickstream_bronze(spark, folder).filter("event_id IS NOT NULL")
    first = bronze.groupBy("event_id").agg({"kafka_ts": "min"}).withColumnRenamed("min(kafka_ts)", "m")
    joined = silver.join(first, "event_id")
    assert joined.filter("kafka_ts != m").count() == 0


def test_approximate_measures_within_bounds(spark):
    folder = data_dir("sf0.01")
    silver = jobs.clickstream_silver_events(spark, folder)
    exact = (silver.filter("event_ts IS NOT NULL AND customer_id IS NOT NULL")
             .groupBy(CS.F.to_date("event_ts").alias("event_date"))
             .agg(CS.F.count_distinct("customer_id").alias("n")))
    approx = jobs.approx_daily_active_customers(spark, folder)
    bad = approx.join(exact, "event_date").filter("abs(active_customers - n) > 0.05 * n")
    assert bad.count() == 0
    assert jobs.approx_top_viewed_products(spark, folder).count() == 20


def test_a_payload_is_exactly_one_object(spark):
    from retailsmith.sources.clickstream import parse_payload
    # Made-up payloads.
    good = ['{"event_id": "a"}', ' {"event_id": "a", "more": {"x": [1]}} ', '{}', '{"event_id": 5}', '{"event_id": "]} {"}']
    bad = ['{"event_id": "a"} tail', '{"event_id": "a"} {"event_id": "b"}', '{"event_id": "a"}, {"event_id": "b"}', '[]',
           '[{"event_id": "a"}]', '5', '"a"', 'null', '', '{"event_id": "a"', "{'event_id': 'a'}", '{"event_id": "a"},', None]
    df = spark.createDataFrame([(p,) for p in good + bad], "payload string")
    found = {r[0]: r[1] for r in df.select("payload", parse_payload(F.col("payload"))).collect()}
    assert [p for p in good + bad if found[p] is not None] == good
    assert found[good[3]].event_id == "5"


def test_a_payload_is_exactly_one_object(spark):
    from retailsmith.sources.clickstream import is_json_object
    payloads = {'{"event_id": "x"}': True, ' {"event_id": "]"} ': True, "{}": True, '{"event_id": "x"}] tail': False,
                '{"event_id": "x"}] {}': False, '{"a": 1}, {"b": 2}': False, '{"event_id": "x"': False, "[1]": False, "1": False,
                "": False, "[{}]": False}
    rows = spark.createDataFrame([(p,) for p in payloads], "p string").select("p", is_json_object(F.col("p")).alias("ok"))
    assert {r.p: bool(r.ok) for r in rows.collect()} == payloads

"""Properties: cleansing is idempotent, history is well formed and order-free, silver has no orphans."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailsmith import jobs
from retailsmith.functions import cleanse as C
from retailsmith.plans import gold as G
from retailsmith.plans.silver import silver_customers
from tests.conftest import data_dir
from tests.test_history import RAW_DDL

TEXT = st.text(alphabet=st.sampled_from(list("aAbB eEéÉ_-+0012389()\tñÑ@.")), max_size=14)
CLEANERS = {
    "email": C.clean_email, "name": C.clean_name, "country": C.clean_country,
    "segment": C.clean_segment, "category": C.clean_category, "channel": C.clean_channel,
    "priority": C.clean_priority, "ticket_status": C.clean_ticket_status, "event_type": C.clean_event_type,
}
SLOW = settings(max_examples=15, deadline=None, derandomize=True,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(values=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_cleansing_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(*[f(F.col("v")).alias(n) for n, f in CLEANERS.items()])
    twice = once.select(*[CLEANERS[n](F.col(n)).alias(n) for n in CLEANERS])
    assert once.collect() == twice.collect()


@SLOW
@given(values=st.lists(st.one_of(st.none(), TEXT, st.from_regex(r"(00|\+)?[0-9 ]{4,9}", fullmatch=True)), min_size=1, max_size=20))
def test_phones_keep_their_digits(spark, values):
    # Cleaning twice may differ: 0012345 has enough digits, the +12345 it becomes has not.
    for raw, phone in spark.createDataFrame([(v,) for v in values], "v string").select("v", C.clean_phone("v")).collect():
        digits = [c for c in raw or "" if c.isdigit()]
        assert (phone is None) == (len(digits) < 7)
        assert phone is None or "".join(digits).endswith(phone.lstrip("+")) and phone.count("+") <= 1


BASE = dt.datetime(2024, 1, 1)
CHANGE = st.tuples(st.integers(1, 3), st.sampled_from(["Regular", "VIP", "premium", None]),
                   st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 5))


@SLOW
@given(changes=st.lists(CHANGE, min_size=1, max_size=14), seed=st.randoms(use_true_random=False))
def test_history_is_well_formed_and_order_free(spark, changes, seed):
    # Made-up change rows: (customer, segment, day of UpdatedAt or NULL, day of arrival).
    rows = [(cid, "ana", "a@x.com", "999999999", "Lima", "PE", seg, dt.date(2023, 1, 1), BASE,
             None if upd is None else BASE + dt.timedelta(days=upd), None, BASE + dt.timedelta(days=arr))
            for cid, seg, upd, arr in changes]
    h = G.dim_customer(silver_customers(spark.createDataFrame(rows, RAW_DDL))).collect()
    shuffled = list(rows)
    seed.shuffle(shuffled)
    h2 = G.dim_customer(silver_customers(spark.createDataFrame(shuffled, RAW_DDL))).collect()
    def key(r):
        return [(x is None, str(x)) for x in r]
    assert sorted(map(tuple, h), key=key) == sorted(map(tuple, h2), key=key)
    by_key = {}
    for r in h:
        by_key.setdefault(r["CustomerID"], []).append((r["__START_AT"], r["__END_AT"]))
    for cid, spans in by_key.items():
        spans.sort()
        assert sum(1 for _, e in spans if e is None) == 1
        assert spans[-1][1] is None
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 == s2 and s1 < e1  # contiguous, non-overlapping, ordered
    with_dates = {cid for cid, _, upd, _ in changes if upd is not None}
    assert set(by_key) == with_dates


def test_silver_has_no_orphans(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        orders = jobs.silver_orders(spark, folder)
        customers = jobs.silver_customers(spark, folder).select("CustomerID")
        assert orders.join(customers, "CustomerID", "left_anti").count() == 0
        items = jobs.silver_order_items(spark, folder)
        assert items.join(orders.select("OrderID"), "OrderID", "left_anti").count() == 0
        assert items.join(jobs.silver_products(spark, folder).select("ProductID"), "ProductID",
                          "left_anti").count() == 0
        assert items.filter("Quantity IS NULL OR Quantity <= 0").count() == 0
        payments = jobs.silver_payments(spark, folder)
        assert payments.join(orders.select("OrderID"), "OrderID", "left_anti").count() == 0
        tickets = jobs.silver_support_tickets(spark, folder)
        assert tickets.join(customers, "CustomerID", "left_anti").count() == 0
        for df, key in ((orders, "OrderID"), (items, "OrderItemID"), (payments, "PaymentID"),
                        (tickets, "TicketID")):
            assert df.groupBy(key).count().filter("count > 1").count() == 0

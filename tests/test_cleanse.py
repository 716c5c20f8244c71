"""Edge cases of the cleansing expressions and silver rules on hand-made rows.

All names, emails and phone numbers below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailsmith.functions import cleanse as C
from retailsmith.functions import keys as K


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_email_phone_country(spark):
    emails = one_column(spark, [" A@B.COM ", " ", None]).select(C.clean_email("v").alias("r"))
    assert [r.r for r in emails.collect()] == ["a@b.com", None, None]
    phones = one_column(spark, ["+51 987-654-321", "0051 987654321", "(01) 234-5678", "123456",
                                "0012345", "   ", None]).select(C.clean_phone("v").alias("r"))
    assert [r.r for r in phones.collect()] == ["+51987654321", "+51987654321", "012345678", None,
                                               "+12345", None, None]
    countries = one_column(spark, [" pe", "brasil", "perú", "MX", None]).select(C.clean_country("v").alias("r"))
    assert [r.r for r in countries.collect()] == ["Peru", "Brasil", "Perú", "Mexico", None]


def test_codes(spark):
    ch = one_column(spark, ["tienda_fisica", "phone", " WEB ", "App"]).select(C.clean_channel("v").alias("r"))
    assert [r.r for r in ch.collect()] == ["Tienda", None, "Web", "App"]
    st = one_column(spark, ["in_progress", "Cerrado", "OPEN "]).select(C.clean_ticket_status("v").alias("r"))
    assert [r.r for r in st.collect()] == ["In Progress", None, "Open"]
    seg = one_column(spark, ["vip\t", " Regular", "Gold"]).select(C.clean_segment("v").alias("r"))
    # A tab is not trimmed (trim removes spaces only), so the tabbed value is unknown.
    assert [r.r for r in seg.collect()] == [None, "Regular", None]
    ev = one_column(spark, ["ADD_TO_CART", "add-to-cart", "Purchase ", "productView", "search"]) \
        .select(C.clean_event_type("v").alias("r"))
    assert [r.r for r in ev.collect()] == ["add_to_cart", "add_to_cart", "purchase", "product_view", None]


def test_name_and_category(spark):
    names = one_column(spark, ["  smart TV wi-fi 65W  "]).select(C.clean_name("v").alias("r"))
    assert names.first().r == "Smart Tv Wi-fi 65w"
    cats = one_column(spark, ["deporte", "ELECTRONICA", "mascotas ", None]).select(C.clean_category("v").alias("r"))
    assert [r.r for r in cats.collect()] == ["Deportes", "Electrónica", "Mascotas", None]


def test_prices_and_mismatch(spark):
    prices = one_column(spark, [Decimal("-5.00"), Decimal("0.00"), None], "decimal(10,2)")
    rows = prices.select(C.negative_to_null("v").alias("p"), C.is_negative("v").alias("f")).collect()
    assert [(r.p, r.f) for r in rows] == [(None, True), (Decimal("0.00"), False), (None, False)]
    amounts = spark.createDataFrame([(Decimal("100.01"),), (Decimal("100.02"),), (None,)], "a decimal(12,2)")
    flags = amounts.select(C.differs_by_more_than("a", F.lit(Decimal("100.00")).cast("decimal(12,2)")).alias("f"))
    assert [r.f for r in flags.collect()] == [False, True, False]


def test_keys_and_durations(spark):
    d = spark.createDataFrame([(dt.date(2024, 2, 29),), (None,)], "d date")
    assert [r.k for r in d.select(K.date_key("d").alias("k")).collect()] == [20240229, -1]
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0, 900000)
    t = spark.createDataFrame([(t0, t0 + dt.timedelta(hours=36))], "a timestamp, b timestamp")
    assert t.select(K.whole_second_days("a", "b").alias("x")).first().x == 1.5
    q = spark.createDataFrame([(3, Decimal("0.335"))], "q int, p decimal(10,3)")
    assert q.select(K.line_total("q", "p").alias("x")).first().x == Decimal("1.01")

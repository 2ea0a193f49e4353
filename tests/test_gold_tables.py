"""Gold tables that keep empty text, publish in one step, count active customers and cut topics at one position."""

import datetime as dt

import pytest
from helpers import envelope, message, messages, order, rows_of

from tidemark.plans import marts, orders, publishing, quality
from tidemark.plans.inventory import current_lines, orphan_lines
from tidemark.sources.tables import read_messages

TOPIC, LINES = "cdc.public.orders", "cdc.public.order_lines"
MEASURES = ["ds", "country", "currency", "orders", "gmv", "unique_customers"]


def countries(spark, values, first=0):
    return [message(TOPIC, envelope("c", None, order(f"o-{first + k}", country=c), first + k + 1), offset=first + k) for k, c in enumerate(values)]


def test_readers_see_one_whole_build(spark, scratch):
    old, new = (orders.daily_aggregate(orders.live_orders(messages(spark, countries(spark, c)))) for c in (["US", ""], ["DE"]))
    publishing.publish_gold(spark, old, "gold.t_published", scratch)

    def fail(build):
        raise ValueError(build.count())

    with pytest.raises(ValueError, match="1"):
        publishing.publish_gold(spark, new, "gold.t_published", scratch, fail)
    assert rows_of(spark.table("gold.t_published"), *MEASURES) == rows_of(old, *MEASURES)
    publishing.publish_gold(spark, new, "gold.t_published", scratch)
    assert rows_of(spark.table("gold.t_published"), *MEASURES) == rows_of(new, *MEASURES)


def test_active_customers_of_any_range(spark, data_root):
    source = f"{data_root}/sf0.01"
    live = [r for r in orders.live_orders(read_messages(spark, source)).select("ds", "country", "customer_id").collect() if r.ds]

    def exact(day, days, country=None, every=False):
        first = day - dt.timedelta(days=days - 1)
        return len({r.customer_id for r in live if first <= r.ds <= day and (every or r.country == country)} - {None})

    found = marts.gold_active_customers(spark, source).collect()
    assert {(r.ds, r.country) for r in found} == {(r.ds, r.country) for r in live} and len(found) == len({(r.ds, r.country) for r in live})
    assert all((r.customers_1d, r.customers_7d, r.customers_28d) == tuple(exact(r.ds, n, r.country) for n in (1, 7, 28)) for r in found)
    sketches = marts.daily_customer_sketches(orders.live_orders(read_messages(spark, source)))
    assert marts.customers_between(sketches, dt.date(2026, 2, 1), dt.date(2026, 2, 28)).first()[0] == exact(dt.date(2026, 2, 28), 28, every=True)


def test_position_cuts_both_topics(spark, data_root):
    line = {"order_id": "o-1", "line_no": 1, "product_id": 5, "qty": 1, "unit_price": 2.5}
    rows = [
        message(TOPIC, envelope("c", None, order("o-1"), 1), offset=1),
        message(LINES, envelope("c", None, line, 2), offset=2),
        message(LINES, envelope("c", None, line | {"order_id": "o-2"}, 8), offset=3),  # its order is not there yet
        message(TOPIC, envelope("c", None, order("o-0"), 3), offset=4),
        message(TOPIC, envelope("d", order("o-1"), None, 5), offset=5),
    ]
    table = messages(spark, rows)
    assert marts.common_position(table) == 5
    found = {p: rows_of(marts.orders_with_lines(table, p), "order_id", "line_no", "order_live") for p in (4, 5, 9)}
    assert found == {4: [("o-0", None, True), ("o-1", 1, True)], 5: [("o-0", None, True), ("o-1", 1, False)], 9: [("o-0", None, True), ("o-1", 1, False), ("o-2", 1, False)]}
    whole = read_messages(spark, f"{data_root}/sf0.01")
    last = marts.orders_with_lines(whole, 2**62).checkpoint()
    assert rows_of(last.where("line_no is not null"), "order_id", "line_no", "qty") == rows_of(current_lines(whole), "order_id", "line_no", "qty")
    assert rows_of(last.where("not order_live"), "order_id", "line_no") == rows_of(orphan_lines(whole), "order_id", "line_no")


def test_derived_contract_lists_types_and_breaks(spark):
    images = [{"id": "a", "total": 1.5, "tags": [1], "new": {"x": 1}}, {"id": None, "total": "2", "tags": None, "Id": True}, {"total": None, "id": ""}]
    rows = [message(TOPIC, envelope("c", None, image, k), offset=k) for k, image in enumerate(images)]
    rows += [rows[0], message(TOPIC, envelope("d", images[0], None, 9), offset=9), message(TOPIC, b"{broken", offset=10), message(TOPIC, None, offset=11)]
    found = quality.derive_contract(messages(spark, rows), [("id", "string", True), ("total", "number", False), ("gone", "string", False)]).collect()
    assert {r.field: (r.types, r.images, r.missing, r.declared, r.breaking) for r in found} == {
        "id": (["string"], 3, 1, True, True), "total": (["number", "string"], 3, 1, True, True), "gone": ([], 3, 3, True, False),
        "tags": (["array"], 3, 2, False, False), "new": (["object"], 3, 2, False, False), "Id": (["boolean"], 3, 2, False, False),
    }
    assert ("total", "number", False) in quality.declared_fields(quality.load_contract()) and ("placed_at", "string", True) in quality.declared_fields(quality.load_contract())

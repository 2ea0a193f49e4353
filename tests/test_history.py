import datetime as dt

from helpers import envelope, message, messages
from tidemark.plans.inventory import price_history


def customer(cid, email="a@x.io", phone="555-0100", country="US", segment="smb", name="A", updated="2026-01-01T00:00:00Z"):
    return {"customer_id": cid, "name": name, "email": email, "phone": phone, "country": country,
            "segment": segment, "updated_at": updated}


def ms(day):
    return int(dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_price_history_starts_from_snapshot(spark):
    snapshot = spark.createDataFrame(
        [(1, 10.0, dt.datetime(2025, 12, 1)), (2, 5.0, dt.datetime(2025, 12, 2))],
        "product_id bigint, price double, updated_at timestamp",
    ).selectExpr("product_id", "CAST(price AS DECIMAL(12,2)) AS price", "updated_at")
    P = "cdc.inventory.products"

    def prod(pid, price):
        return {"product_id": pid, "price": price, "updated_at": "2026-01-01T00:00:00Z"}

    rows = [
        message(P, envelope("u", after=prod(1, 10.0), file="binlog.000002", pos=5, commit_ms=ms(2)), offset=0),  # same price
        message(P, envelope("u", after=prod(1, 12.0), file="binlog.000001", pos=9, commit_ms=ms(1)), offset=1),  # earlier in binlog
        message(P, envelope("u", after=prod(1, 12.0), file="binlog.000003", pos=1, commit_ms=ms(3)), offset=2),
        message(P, envelope("d", before=prod(1, 12.0), file="binlog.000004", pos=1, commit_ms=ms(4)), offset=3),
        message(P, envelope("c", after=prod(3, 7.0), file="binlog.000004", pos=2, commit_ms=ms(4)), offset=4),
    ]
    hist = {(r.product_id, r.version): r for r in price_history(messages(spark, rows), snapshot).collect()}
    assert float(hist[(1, 1)].price) == 10.0 and hist[(1, 1)].valid_to.day == 1
    assert float(hist[(1, 2)].price) == 12.0 and hist[(1, 2)].valid_from.day == 1
    assert float(hist[(1, 3)].price) == 10.0 and hist[(1, 3)].valid_to.day == 3
    assert float(hist[(1, 4)].price) == 12.0 and hist[(1, 4)].valid_to.day == 4 and not hist[(1, 4)].is_current
    assert hist[(2, 1)].is_current and (3, 1) in hist and hist[(3, 1)].is_current


def union_find_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, email, phone in rows:
        idents = []
        if email is not None and "@" in email:
            idents.append("e" + email.strip(" ").lower())
        if phone is not None:
            digits = "".join(ch for ch in phone if ch in "0123456789")
            if len(digits) >= 7:
                idents.append("p" + ("1" + digits if len(digits) == 10 else digits))
        for ident in idents:
            if ident in owners:
                a, b = find(owners[ident]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[ident] = cid
    comps = {}
    for cid in parent:
        comps.setdefault(find(cid), []).append(cid)
    return {cid: (min(members), len(members)) for members in comps.values() for cid in members}

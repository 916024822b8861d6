"""Demand, double bookings, linked accounts and monthly accounts against slow, plain versions. Built rows are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from frames import frame

from fleetlake.operators import accounting, demand, late_payments, links, overlaps
from fleetlake.sources.tables import Tables

FOLDERS = ["sf0.01", "odd", None]
DAY, NEW_YEAR = dt.timedelta(days=1), dt.date(2024, 1, 1)


def made_up_shop(spark):
    """Few cars with many overlapping and some very long bookings; one car has a third of them."""
    rng = random.Random(12)
    bookings = []
    for i in rng.sample(range(5000), 600):
        start = NEW_YEAR + DAY * rng.randint(0, 200)
        bookings.append(dict(
            id=i, code=f"B{i}", car_id=1 if rng.random() < 0.3 else rng.randint(1, 9), start_date=start, end_date=start + DAY * rng.choice([-1, 0, 1, 3, 8, 90]),
            status=rng.choice(["confirmed"] * 5 + [None, "cancelled", "completed"]), payment_status=rng.choice(["paid"] * 5 + [None, "pending"]),
            total=Decimal(rng.randint(0, 99999)), booked_at=rng.choice([None] + [dt.datetime(2023, m, 3, 4) for m in range(1, 13)]),
            paid_at=rng.choice([None, dt.datetime(2024, 1, rng.randint(1, 30))])))
    at = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=12 * rng.randint(0, 120))
    tables = {
        "bookings": bookings,
        "cars": [dict(id=i, car_type="abc"[i % 3]) for i in range(1, 9)],
        "car_status_log": [dict(id=i, car_id=rng.randint(1, 9), status=rng.choice(["available", "rented", None]), changed_at=at()) for i in range(200)],
        "booking_requests": [dict(seq=i, car_id=rng.randint(1, 9), requested_at=at()) for i in range(300)],
        "payments": [dict(id=i, booking_id=rng.choice(bookings)["id"] if i % 9 else -i, amount=Decimal(5), status=rng.choice(["success", "capture", "failed", None]))
                     for i in range(400)],
        "gateway_logs": [dict(id=i, code=f"b{rng.choice(bookings)['id']}", transaction_status=rng.choice(["settlement"] * 3 + ["capture", "pending", "deny", None]),
                              created_at=dt.datetime(2024, 1, rng.randint(1, 30))) for i in range(500)],
        "users": [dict(id=i, email=rng.choice(["", None, f" A{i // 3}@x"]), national_id=str(i // 2 * 97), phone=rng.choice([None, "-", f"+62 {i // 5}"]),
                       status=rng.choice(["active", "banned"])) for i in range(80)],
        "signups": [dict(seq=i, email=f"a{i}@X ", national_id=rng.choice([None, "x", f"{i * 97}"]), phone=f"0{i % 30}") for i in range(60)],
    }
    return {n: frame(spark, n, rows) for n, rows in tables.items()}


@pytest.fixture(params=FOLDERS)
def shop(request, spark, data_dir):
    return Tables(spark, f"{data_dir}/{request.param}") if request.param else made_up_shop(spark)


def test_double_bookings(shop):
    rows = [b for b in shop["bookings"].collect() if b.payment_status == "paid" and b.status not in (None, "cancelled", "completed") and b.start_date <= b.end_date]
    kept, expected = defaultdict(list), {}
    for b in sorted(rows, key=lambda b: (b.paid_at is None, b.paid_at or dt.datetime.min, b.id)):
        met = [k for k in kept[b.car_id] if k.start_date <= b.end_date and b.start_date <= k.end_date]
        if met:
            expected[b.id] = (b.car_id, b.start_date, b.end_date, met[0].id)
        else:
            kept[b.car_id].append(b)
    found = overlaps.double_bookings(shop["bookings"]).collect()
    assert len(found) == len(expected) and {r.id: tuple(r)[1:] for r in found} == expected


def test_car_type_demand(shop):
    types = {c.id: c.car_type for c in shop["cars"].collect()}
    log = sorted(((r.changed_at, r.id, r.car_id, r.status) for r in shop["car_status_log"].collect() if r.car_id in types))
    monday = lambda t: t.date() - DAY * t.weekday()
    # Every moment at which something may change, with the cars available then.
    free, states = set(), []
    for i, (at, _, car, status) in enumerate(log):
        (free.add if status == "available" else free.discard)(car)
        if i + 1 == len(log) or log[i + 1][0] != at:
            states.append((at, frozenset(free)))
    requests, expected = [r for r in shop["booking_requests"].collect() if r.car_id in types], defaultdict(lambda: [0, 0, 0, set()])
    for r in requests:
        now = max((s for s in states if s[0] <= r.requested_at), default=(None, frozenset()), key=lambda s: s[0])[1]
        row = expected[types[r.car_id], monday(r.requested_at)]
        row[0] += 1
        row[1] += r.car_id not in now
        row[2] += r.car_id not in now and not any(types[c] == types[r.car_id] for c in now)
    for (kind, week), row in expected.items():
        start = dt.datetime.combine(week, dt.time())
        at_start = max((s for s in states if s[0] <= start), default=(None, frozenset()), key=lambda s: s[0])[1]
        seen = at_start.union(*(s for at, s in states if start < at < start + 7 * DAY))
        row[3] = sum(types[c] == kind for c in seen)
    found = demand.car_type_demand(shop["booking_requests"], shop["cars"], shop["car_status_log"]).collect()
    assert {(r.car_type, r.week): [r.requests, r.refused, r.no_car_left, r.available_cars] for r in found} == expected


def test_fleet_need(shop):
    types = {c.id: c.car_type for c in shop["cars"].collect()}
    fleet, out = Counter(types.values()), Counter()
    for b in shop["bookings"].collect():
        if b.payment_status == "paid" and b.status != "cancelled" and b.car_id in types:
            out.update((types[b.car_id], b.start_date + DAY * i) for i in range((b.end_date - b.start_date).days + 1))
    months = defaultdict(list)
    for (kind, day), n in out.items():
        months[kind, day.replace(day=1)].append((-n, day))
    expected = {(k, m): (-min(days)[0], min(days)[1], fleet[k], sum(-n > fleet[k] for n, _ in days)) for (k, m), days in months.items()}
    assert {(r.car_type, r.month): tuple(r)[2:] for r in demand.fleet_need(shop["bookings"], shop["cars"]).collect()} == expected


def test_earned_revenue(shop):
    booked, earned = Counter(), Counter()
    for b in shop["bookings"].collect():
        if b.payment_status == "paid" and b.booked_at:
            booked[b.booked_at.date().replace(day=1)] += Fraction(b.total)
            days = max(1, (b.end_date - b.start_date).days + 1)
            for i in range(days):
                earned[(b.start_date + DAY * i).replace(day=1)] += Fraction(b.total) / days
    balance, expected = Fraction(0), {}
    for month in sorted(booked | earned):
        balance += booked[month] - earned[month]
        expected[month] = tuple(float(Decimal(v.numerator) / Decimal(v.denominator)) for v in (booked[month], earned[month], balance))
    found = {r.month: tuple(r)[1:] for r in accounting.earned_revenue(shop["bookings"]).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(a - b) <= 0.5 + 1e-6 and a == int(a) for m in found for a, b in zip(found[m], expected[m]))
    assert found[max(found)][2] == 0


def test_ledger_reconciliation(shop):
    received, bookings = defaultdict(list), {b.id: b for b in shop["bookings"].collect()}
    for p in shop["payments"].collect():
        if p.status in ("success", "capture", "settlement"):
            received[p.booking_id].append(p.amount)
    expected = {}
    for i in bookings.keys() | received.keys():
        b, got = bookings.get(i), received.get(i, [])
        owed = b.total if b and b.payment_status == "paid" else Decimal(0)
        paid = b is not None and b.payment_status == "paid"
        problem = ("unknown_booking" if b is None else "not_paid" if got and not paid else "missing" if paid and not got
                   else "duplicate" if len(got) > 1 else "amount" if got and got[0] != owed else None)
        if problem:
            expected[i] = (problem, len(got), owed, sum(got), sum(got) - owed)
    assert {r.booking_id: tuple(r)[1:] for r in accounting.ledger_reconciliation(shop["bookings"], shop["payments"]).collect()} == expected


def test_linked_accounts(shop):
    digits = lambda v: "".join(c for c in v or "" if c in "0123456789")
    records, holders = {}, defaultdict(list)
    for kind, table, key in ((0, "users", "id"), (1, "signups", "seq")):
        for r in shop[table].collect():
            records[kind, r[key]] = r
            phone = digits(r.phone)
            for value in (("e", (r.email or "").strip().lower()), ("n", digits(r.national_id)[:16]), ("p", "0" + phone[2:] if phone[:2] == "62" else phone)):
                if value[1]:
                    holders[value].append((kind, r[key]))
    group = {r: r for r in records}
    for _ in records:
        before = dict(group)
        for members in holders.values():
            least = min(group[m] for m in members)
            group.update({m: least for m in members})
        if group == before:
            break
    sizes = Counter(group.values())
    banned = {group[r] for r, row in records.items() if r[0] == 0 and row.status == "banned"}
    names = ("user", "signup")
    expected = {(names[r[0]], r[1]): (f"{names[g[0]]}:{g[1]}", sizes[g], g in banned) for r, g in group.items() if sizes[g] > 1}
    found = links.linked_accounts(shop["users"], shop["signups"]).collect()
    assert len(found) == len(expected) and {(r.source, r.record_id): tuple(r)[2:] for r in found} == expected


def settled(bookings, logs, cars, as_of):
    last, holds, decisions = {}, defaultdict(list), {}
    for r in sorted((r for r in logs if r.created_at and r.transaction_status not in (None, "pending", "authorize")), key=lambda r: (r.created_at, r.id)):
        last[r.code.lower()] = r
    late = [(last[b.code.lower()].created_at, b.id, b) for b in bookings if b.payment_status != "paid" and b.status != "completed"
            and b.code.lower() in last and last[b.code.lower()].transaction_status in ("settlement", "capture")]
    for b in bookings:
        if b.payment_status == "paid" and b.status not in (None, "cancelled", "completed") and b.start_date <= b.end_date:
            holds[b.car_id].append(b)
    for at, i, b in sorted(late, key=lambda x: x[:2]):
        free = b.car_id in cars and as_of.date() < b.start_date <= b.end_date and not any(
            h.start_date <= b.end_date and b.start_date <= h.end_date for h in holds[b.car_id])
        decisions[i] = (b.code, at, "reinstate" if free else "refund", b.total)
        if free:
            holds[b.car_id].append(b)
    return decisions


@pytest.mark.parametrize("as_of", [dt.datetime(2025, 1, 1, 0, 5), dt.datetime(2024, 2, 1)])
def test_settle_late_payments(shop, as_of):
    bookings, logs = shop["bookings"], shop["gateway_logs"]
    expected = settled(bookings.collect(), logs.collect(), {c.id for c in shop["cars"].collect()}, as_of)
    done = late_payments.settle_late_payments(bookings, logs, shop["cars"], shop["payments"], as_of)
    assert {r.id: tuple(r)[1:] for r in done.decisions.collect()} == expected and expected
    back = {i for i, d in expected.items() if d[2] == "reinstate"}
    assert {b.id for b in done.bookings.collect() if (b.payment_status, b.updated_at) == ("paid", as_of)} == back
    again = late_payments.settle_late_payments(done.bookings, logs, done.cars, done.payments, as_of)
    assert {r.id for r in again.decisions.collect()} == expected.keys() - back
    assert again.payments.count() == done.payments.count()

"""Batches of account and fleet changes against a replay of one change after another. Built rows are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from frames import frame

from fleetlake.operators.account_changes import apply_account_changes
from fleetlake.operators.fleet_changes import apply_fleet_changes
from fleetlake.plans import runs
from fleetlake.sources.tables import Tables

AS_OF = dt.datetime(2025, 1, 1, 0, 5)
EDIT = ["name", "email", "national_id", "phone", "address", "birth_date", "role", "status"]
CAR = ["brand", "model", "model_year", "plate", "car_type", "transmission", "seats", "daily_rate", "description", "status"]


def replayed_accounts(changes, users):
    accounts = {u.id: u.asDict() for u in users}
    changed, refused = set(), {}
    for c in sorted(changes, key=lambda c: c.seq):
        u = accounts.get(c.user_id)
        if u is None:
            refused[c.seq] = "unknown_user"
            continue
        if c.action == "toggle":
            u["status"] = "inactive" if u["status"] == "active" else "active"
        elif c.action == "login":
            if u["status"] != "active":
                refused[c.seq] = "not_active"
                continue
            u["last_login"] = max(t for t in (u["last_login"], c.changed_at) if t)
        elif c.action in ("profile", "edit"):
            fields = EDIT if c.action == "edit" else ["name", "phone", "address", "birth_date"]
            others = [o for o in accounts.values() if o["id"] != c.user_id]
            if any(c[f] is None for f in {"name", "email", "national_id"} & set(fields)):
                refused[c.seq] = "missing_field"
            elif c.action == "edit" and any((o["email"] or "").lower() == c.email.lower() for o in others):
                refused[c.seq] = "email_taken"
            elif c.action == "edit" and any(o["national_id"] == c.national_id for o in others):
                refused[c.seq] = "national_id_taken"
            if c.seq in refused:
                continue
            u.update({f: c[f] for f in fields})
            if c.action == "profile" and c.photo:
                u["photo"] = c.photo
        else:
            refused[c.seq] = "unknown_action"
            continue
        u["updated_at"] = AS_OF
        changed.add(c.user_id)
    return accounts, changed, refused


def made_up_accounts(spark):
    """Few users who keep taking each other's emails and ids; one of them makes a third of all changes."""
    rng = random.Random(6)
    users = [dict(id=i, name=f"n{i}", email=f"M{i}@x.id", national_id=str(i), status=rng.choice(["active", "banned", None]),
                  last_login=rng.choice([None, dt.datetime(2024, 3, 1)])) for i in range(1, 8)]
    changes = [dict(seq=s, user_id=1 if rng.random() < 0.3 else rng.randint(1, 8), action=rng.choice(["edit"] * 4 + ["profile", "toggle", "login", "x"]),
                    name=rng.choice(["a", "b", "c", "d", None]), email=rng.choice([f"m{i}@x.id" for i in range(12)] + [None]),
                    national_id=rng.choice([str(i) for i in range(14)]), status=rng.choice(["active", "inactive", None]),
                    photo=rng.choice(["", None, "p.png"]), changed_at=dt.datetime(2024, rng.randint(1, 12), 1)) for s in rng.sample(range(900), 250)]
    return frame(spark, "account_changes", changes), frame(spark, "users", users)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", None])
def test_account_changes_equal_a_replay(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    changes, users = (t.account_changes, t.users) if folder else made_up_accounts(spark)
    accounts, changed, refused = replayed_accounts(changes.collect(), users.collect())
    done = apply_account_changes(changes, users, AS_OF)
    assert {r.seq: r.reason for r in done.refused.collect()} == refused
    rows = {r.id: r.asDict() for r in done.changed.collect()}
    assert rows == {i: {c: accounts[i][c] for c in done.changed.columns} for i in changed} and rows
    assert {r.id: r.asDict() for r in done.users.collect()} == accounts


def replayed_fleet(changes, cars):
    fleet = {c.id: c.asDict() for c in cars}
    last, refused, gone = {}, {}, set()
    for c in sorted(changes, key=lambda c: c.seq):
        if c.action not in ("add", "edit", "delete"):
            refused[c.seq] = "unknown_action"
        elif c.action != "add" and c.car_id not in fleet:
            refused[c.seq] = "car_removed" if c.car_id in gone else "unknown_car"
        elif c.action == "delete":
            del fleet[c.car_id]
            gone.add(c.car_id)
            last.pop(c.car_id, None)
        elif any(c[f] is None for f in ("brand", "model", "model_year", "plate", "car_type", "seats", "daily_rate")):
            refused[c.seq] = "missing_field"
        else:
            key = c.car_id if c.action == "edit" else f"new {c.seq}"
            if any(k != key and (o["plate"] or "").lower() == c.plate.lower() for k, o in fleet.items()):
                refused[c.seq] = "plate_taken"
                continue
            row = fleet.setdefault(key, {"image": None})
            row.update({f: c[f] for f in CAR})
            row["image"] = c.image or row["image"]
            row["status"] = c.status if c.action == "edit" else "available"
            last[key] = c.seq
    return fleet, last, refused


def made_up_fleet(spark):
    rng = random.Random(9)
    car = lambda: dict(brand="B", model=rng.choice(["M", "N", None] if rng.random() < 0.2 else ["M"]), model_year=2020, plate=rng.choice("abcdefghijABCDEFGHIJ"),
                       car_type="suv", seats=5, daily_rate=Decimal(1), image=rng.choice([None, "", "i.png"]), status=rng.choice([None, "rented"]))
    cars = [car() | dict(id=i, plate=p) for i, p in enumerate("aBcDeF", 1)]
    changes = [car() | dict(seq=s, action=a, car_id=None if a == "add" else rng.randint(1, 7)) for s, a in zip(
        rng.sample(range(500), 120), rng.choices(["add", "edit", "delete", None], [3, 12, 0.4, 0.5], k=120))]
    tables = {"cars": frame(spark, "cars", cars), "bookings": frame(spark, "bookings", [dict(id=i, car_id=i % 7) for i in range(20)]),
              "payments": frame(spark, "payments", [dict(id=i, booking_id=i) for i in range(20)]),
              "reviews": frame(spark, "reviews", [dict(id=i, booking_id=i, car_id=i % 5) for i in range(20)])}
    return frame(spark, "car_changes", changes), tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd", None])
def test_fleet_changes_equal_a_replay(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    changes, tables = (t.car_changes, {n: t[n] for n in ("cars", "bookings", "payments", "reviews")}) if folder else made_up_fleet(spark)
    fleet, last, refused = replayed_fleet(changes.collect(), tables["cars"].collect())
    done = apply_fleet_changes(changes, tables, AS_OF)
    assert {r.seq: r.reason for r in done.refused.collect()} == refused
    rows = {r.seq: r.asDict() for r in done.changed.collect()}
    assert rows == {s: {"seq": s, "car_id": k if isinstance(k, int) else None, **{f: fleet[k][f] for f in (*CAR, "image")}} for k, s in last.items()}
    cars = done.tables["cars"].collect()
    assert len({c.id for c in cars}) == len(cars) == len(fleet)
    assert sorted((c.plate, c.image or "") for c in cars) == sorted((c["plate"], c["image"] or "") for c in fleet.values())
    here = {c.id for c in cars} | {b.car_id for b in tables["bookings"].collect()} - {c.id for c in tables["cars"].collect()}
    assert all(b.car_id in here for b in done.tables["bookings"].collect())


def test_runs_save_the_changes(spark, data_dir, scratch):
    first = runs.run_account_changes(spark, f"{data_dir}/sf0.01", f"{scratch}/snaps", AS_OF)
    second = runs.run_fleet_changes(spark, first, f"{scratch}/snaps", AS_OF)
    t = Tables(spark, second)
    assert t.users.where("updated_at = TIMESTAMP_NTZ'2025-01-01 00:05:00'").count() > 0
    assert t.cars.where("created_at = TIMESTAMP_NTZ'2025-01-01 00:05:00'").count() > 0
    assert spark.read.parquet(f"{first}/refused_account_changes.parquet").count() > 0
    assert spark.read.parquet(f"{second}/refused_car_changes.parquet").count() > 0

"""Registration equals taking valid candidates one at a time in seq order."""

import datetime as dt

import pytest
from frames import frame

from fleetlake.operators import changes


def test_two_keys_in_one_batch(spark):
    # Made-up sign-ups: A(e1, n1), B(e1, n2), C(e2, n2) accept A and C.
    people = [
        {"seq": 1, "name": "A", "email": "e1@x.id", "national_id": "1111111111111111"},
        {"seq": 2, "name": "B", "email": "E1@x.id", "national_id": "2222222222222222"},
        {"seq": 3, "name": "C", "email": "e2@x.id", "national_id": "2222222222222222"},
        {"seq": 4, "name": "D", "email": "e3@x.id", "national_id": "3333-3333-3333-3333"},
        {"seq": 5, "name": "E", "email": "e4@x.id", "national_id": "4444444444444444"},
    ]
    for p in people:
        p["birth_date"] = dt.date(1990, 1, 1)
        p["submitted_at"] = dt.datetime(2024, 1, 1)
    signups = frame(spark, "signups", people)
    users = frame(spark, "users", [{"id": 9, "name": "Old", "email": "e4@X.id", "national_id": "9999999999999999"}])
    got = changes.register_users(signups, users, dt.date(2025, 1, 1))
    assert sorted(r.seq for r in got.accepted.collect()) == [1, 3, 4]
    reasons = {r.seq: r.reason for r in got.rejected.collect()}
    assert reasons == {2: "duplicate_in_batch", 5: "email_taken"}

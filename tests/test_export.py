"""Exported documents: one per user and per booking, valid JSON, no credentials."""

import json

from fleetlake.plans import jobs
from fleetlake.sources.export import write_documents
from fleetlake.sources.tables import Tables


def test_documents(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    docs = jobs.export_documents(spark, root)
    kinds = {r.kind: r["count"] for r in docs.groupBy("kind").count().collect()}
    assert kinds == {"user": t.users.count(), "booking": t.bookings.count()}
    users = {r.key: json.loads(r.document) for r in docs.where("kind = 'user'").collect()}
    assert all("password" not in d for d in users.values())
    clv = {r.id: r for r in jobs.customer_lifetime_value(spark, root).collect()}
    for key, d in list(users.items())[:50]:
        assert d["order_count"] == clv[key].order_count
    booking = json.loads(docs.where("kind = 'booking'").first().document)
    assert {"code", "car", "total"} <= set(booking)
    assert booking["customer"]["name"] == users[booking["user_id"]]["name"]
    write_documents(docs, f"{scratch}/docs")
    assert spark.read.text(f"{scratch}/docs/kind=user").count() == t.users.count()

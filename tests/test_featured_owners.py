"""Featured-list appearances and owner-estimate ranges against a plain-Python parse of the replies."""

from __future__ import annotations

import json

from storewright.plans import bronze
from storewright.sources.landing import read_landing


def test_featured_appearances_match_python(spark, data_root):
    responses = read_landing(spark, f"{data_root}/sf0.01", "responses")
    docs = bronze.bronze_featured(responses).collect()
    expected = set()
    for doc in docs:
        for key, value in json.loads(doc.body).items():
            if not isinstance(value, dict) or not isinstance(value.get("items"), list):
                continue
            for position, item in enumerate(value["items"], start=1):
                if isinstance(item, dict) and isinstance(item.get("id"), int):
                    expected.add((doc.period, key, value.get("id"), position, item["id"], item.get("name")))
    got = {
        (r.period, r.list_key, r.list_id, r.position, r.appid, r.name)
        for r in bronze.featured_appearances(bronze.bronze_featured(responses)).collect()
    }
    assert expected and got == expected


def _bounds(owners):
    if owners is None:
        return None, None
    parts = owners.replace(",", "").replace(" ", "").split("..")
    low = int(parts[0]) if parts and parts[0].isdigit() else None
    high = int(parts[1]) if len(parts) > 1 and parts[1].isdigit() else None
    return low, high


def test_owner_estimate_ranges_match_python(spark, data_root):
    responses = read_landing(spark, f"{data_root}/sf0.01", "responses")
    stored = bronze.bronze_owner_estimates(responses)
    expected = {}
    for row in stored.collect():
        payload = json.loads(row.body)
        tags = payload.get("tags") if isinstance(payload.get("tags"), dict) else None
        top = max(tags.items(), key=lambda kv: (kv[1], kv[0]))[0] if tags else None
        expected[(row.snapshot_date, row.requested_appid)] = (
            payload.get("appid", row.requested_appid),
            *_bounds(payload.get("owners")),
            payload.get("average_forever"),
            payload.get("median_forever"),
            payload.get("ccu"),
            top,
        )
    got = {
        (r.snapshot_date, r.requested_appid): (
            r.appid, r.owners_low, r.owners_high, r.average_playtime, r.median_playtime, r.ccu, r.top_tag,
        )
        for r in bronze.owner_estimate_ranges(stored).collect()
    }
    assert expected and got == expected

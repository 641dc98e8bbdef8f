"""Requests, windows and ranges against plain loops over the same rows (names and dates are made up for the tests)."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random
from types import SimpleNamespace

from pyspark.sql import functions as F

from ledgerlake.plans import loads as L
from ledgerlake.plans import reports as Rp
from ledgerlake.plans.warehouse import warehouse

DAY = dt.date(2024, 4, 1)


def day(n):
    return DAY + dt.timedelta(n)


def test_failed_windows_are_those_that_rejected_payloads_overlap(spark):
    rng = random.Random(4)
    payloads = []
    for i in range(60):
        start = rng.randrange(-20, 90)
        # Every tenth payload names a range that ends before it starts.
        payloads.append((i, rng.choice("AB"), "Sales", day(start), day(start + rng.randrange(0, 40) - 60 * (i % 10 == 9)),
                         dt.datetime(2024, 7, 1, 0, i), False, False, "malformed" if i % 2 else "line_error",
                         "vouchers_collection_range"))
    payloads = payloads[:8] + [payloads[9], (99, "A", "Sales", None, None, dt.datetime(2024, 1, 1), False, False, "malformed",
                                             "vouchers_collection_range")]
    verdict = spark.createDataFrame(payloads, "payload_id long, company_name string, voucher_type string, from_date date, "
                                    "to_date date, created_at timestamp_ntz, usable boolean, accepted boolean, status string, "
                                    "request_type string")
    records = [(rng.choice("AB"), "Sales", day(rng.randrange(0, 70)), f"g{i % 90}") for i in range(200)]
    recs = spark.createDataFrame(records, "company_name string, voucher_type string, voucher_date date, guid string")
    wh = SimpleNamespace(payload_verdict=verdict, accepted_records=lambda types: recs)
    req = spark.createDataFrame([(1, "A", "Sales", day(0), day(69), 10, False), (2, "B", "Sales", day(5), day(60), 7, True),
                                 (3, "A", "Receipt", day(0), day(9), 10, False)],
                                "request_id long, company_name string, voucher_type string, start_date date, end_date date, "
                                "chunk int, newest_first boolean")
    got = L.window_loads(wh, req).collect()
    assert {r["status"] for r in got} == {"success", "failed"}
    for r in got:
        hits = sorted((p[5], p[0], p[8]) for p in payloads if p[3] and p[1:3] == (r["company_name"], r["voucher_type"])
                      and p[3] <= r["window_end"] and p[4] >= r["window_start"])
        guids = {g for c, t, d, g in records if (c, t) == (r["company_name"], r["voucher_type"])
                 and r["window_start"] <= d <= r["window_end"]}
        assert (r["status"], r["reason"], r["saved"]) == (
            ("failed", hits[0][2], 0) if hits else ("success", None, len(guids)))


def test_selections_equal_a_loop_over_the_vouchers(spark, small_dir):
    vouchers = L.load_vouchers(spark, small_dir).collect()
    requests = spark.read.parquet(os.path.join(small_dir, "load_requests.parquet")).collect()
    known = {r["company_name"] for r in L.known_companies(warehouse(spark, small_dir)).collect()}
    want = set()
    for r in requests:
        name, low, high = (r["selector"] or "").strip(), r["from_date"] or r["to_date"], r["to_date"] or r["from_date"]
        if name in known and low:
            want |= {(r["request_id"], v["guid"]) for v in vouchers
                     if v["company_name"] == name and v["voucher_date"] and low <= v["voucher_date"] <= high}
    got = Rp.filter_date_range(spark, small_dir).collect()
    assert len(got) == len(want) and {(r["request_id"], r["guid"]) for r in got} == want


def test_profiles_of_windows_ranges_and_members_add_up(spark, mid_dir):
    windows = collections.Counter()
    for r in Rp.profile_by_window(spark, mid_dir).collect():
        windows[r["request_id"]] += r["vouchers"]
    ranges = collections.Counter()
    for r in L.profile_requested_ranges(spark, mid_dir).collect():
        ranges[r["request_id"]] += r["vouchers"]
    assert +windows == ranges and ranges
    merged = {(r["request_id"], r["voucher_type_name"]): (r["vouchers"], r["members"], r["first_date"])
              for r in Rp.profile_company_family(spark, mid_dir).where("status = 'ok'").collect()}
    members = collections.defaultdict(list)
    for r in Rp.profile_family_members(spark, mid_dir).collect():
        members[r["request_id"], r["voucher_type_name"]].append(r)
    assert merged and merged == {k: (sum(r["vouchers"] for r in rows), len(rows), min(r["first_date"] for r in rows))
                                 for k, rows in members.items()}


def test_backdated_vouchers_equal_a_loop_over_the_events(spark, mid_dir):
    wh = warehouse(spark, mid_dir)
    first = {}
    records = (wh.accepted_records(["vouchers_collection_range"]).where("guid != '' and voucher_date is not null")
               .select("guid", "company_name", "voucher_type", "voucher_date", F.col("created_at").cast("timestamp_ntz"),
                       "payload_id", "voucher_pos").collect())
    for r in sorted(records, key=lambda r: (r["created_at"], r["payload_id"], r["voucher_pos"])):
        first.setdefault(r["guid"], r)
    markers = collections.defaultdict(set)
    for e in (wh.table("load_events").where("status = 'success' and marker is not null")
              .select("company_name", "sync_type", F.col("ts").cast("timestamp_ntz").alias("ts"), "marker").collect()):
        markers[e["company_name"], e["sync_type"]].add((e["ts"], e["marker"]))
    want = {}
    for guid, r in first.items():
        passed = [m for t, m in markers[r["company_name"], f"vouchers:{r['voucher_type']}:range"] if t < r["created_at"]]
        if passed and max(passed) >= r["voucher_date"]:
            want[guid] = max(passed)
    got = {r["guid"]: r["marker"] for r in Rp.missed_backdated_vouchers(spark, mid_dir).collect()}
    assert want and got == want

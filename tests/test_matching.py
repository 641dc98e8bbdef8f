"""Similar names, matched payments, range estimates and outages against plain loops. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from ledgerlake.plans import estimates, reports

DAY = dt.date(2025, 4, 1)


def edits(a, b):
    """Number of single-character edits between two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_ranges_are_answered_from_daily_summaries(spark):
    rng = random.Random(9)
    rows = []
    for i in range(4000):
        lines = [(True, float(rng.randrange(1, 90000)) / 100), (False, 5.0), (True, -1.0)][:rng.randrange(4)]
        rows.append(("A", rng.choice(["Sales", "Receipt"]), None if i % 50 == 0 else DAY + dt.timedelta(rng.randrange(90)),
                     rng.choice(["", " ", f"party {rng.randrange(700)}"]), lines))
    vouchers = spark.createDataFrame(rows, "company_name string, base_voucher_type string, voucher_date date, party_name string, "
                                           "ledger array<struct<is_party_ledger: boolean, amount: double>>")
    requests = [(1, "A", None, DAY, DAY + dt.timedelta(89)), (2, "A", "Sales", DAY + dt.timedelta(9), DAY + dt.timedelta(9)),
                (3, "A", "Sales", DAY, DAY + dt.timedelta(30)), (4, "A", "Journal", DAY, DAY), (5, "A", None, DAY, DAY - dt.timedelta(1))]
    got = {r["request_id"]: r for r in estimates.range_statistics(
        estimates.daily_summaries(vouchers), spark.createDataFrame(requests, "request_id long, company_name string, voucher_type string, "
                                                                             "first date, last date")).collect()}
    for i, _, kind, first, last in requests:
        chosen = [r for r in rows if r[2] and first <= r[2] <= last and kind in (None, r[1])]
        amounts = sorted(round(abs(sum(a for party, a in r[4] if party)), 2) for r in chosen)
        parties = len({r[3] for r in chosen if r[3].strip()})
        assert got[i]["vouchers"] == len(chosen) and abs(got[i]["parties"] - parties) <= max(1, 0.05 * parties)
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            value, slack = got[i][name], max(1, 0.02 * len(amounts))
            if not amounts:
                assert value is None
                continue
            places = [k for k, a in enumerate(amounts, 1) if a == value]
            assert places[0] - slack <= q * len(amounts) <= places[-1] + slack


def test_outages_end_with_the_next_healthy_round(spark):
    probes, wanted = [], []
    at = lambda hour: dt.datetime(2025, 4, 1) + dt.timedelta(hours=hour)
    states = {"a": "hhuuhuh", "b": "uu", "c": "hhh", "d": "uhu"}
    for feed, rounds in states.items():
        run = []
        for i, state in enumerate(rounds):
            error = None if state == "h" else ("timeout" if i % 2 else "connection_error")
            probes.append((len(probes), feed, i, "companies", error, None if error else 3, 10, at(i)))
            if state == "u":
                run.append((i, "reachable_but_stalled" if i % 2 else "unreachable"))
            if run and (state == "h" or i == len(rounds) - 1):
                wanted.append((feed, run[0][0], at(run[0][0]), at(i) if state == "h" else None, len(run), len(run), sorted({s for _, s in run})))
                run = []
    random.Random(1).shuffle(probes)
    got = reports.outages(spark.createDataFrame(probes, "probe_id long, feed_id string, round_id long, request_type string, "
                                                        "error_kind string, row_count long, duration_ms long, ts timestamp_ntz"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted, key=str)

"""Stock values, registers and as-of joins against plain loops. All vouchers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlake.operators.asof import as_of_join
from ledgerlake.plans import stock

LINES = ("guid string, line_no int, company_name string, item_name string, voucher_date date, receives boolean, "
         "quantity double, amount double")


def movements():
    """Lines of several items, one of them with two thirds of all; and the opening stock of some."""
    rng = random.Random(4)
    items = [("A", "bolt")] * 8 + [("A", "nut"), (None, "bolt"), ("B", "bolt"), ("A", "Bolt")]
    lines = []
    for i in range(400):
        company, item = rng.choice(items)
        day = None if rng.random() < 0.05 else dt.date(2025, 4, 1) + dt.timedelta(rng.randrange(60))
        quantity = float(rng.randrange(1, 9))
        lines.append((f"g{i // 2:03d}", i % 2 + 1, company, item, day, rng.random() < 0.55, quantity, quantity * rng.randrange(1, 20)))
    return lines, [("A", "bolt", 10.0, 5.0), ("A", "nut", -3.0, 2.0), ("C", "unused", 4.0, 2.5), (None, "bolt", 0.0, 7.0)]


def in_order(lines, item):
    return sorted((l for l in lines if l[2:4] == item), key=lambda l: (l[4] is not None, l[4] or dt.date.min, l[0], l[1]))


def test_closing_stock_is_what_issues_left_of_the_receipts(spark):
    lines, opening = movements()
    items = [("A", "bolt", 7.0, 70.0), ("D", "never moved", None, None)]
    got = {(r[0], r[1]): r for r in stock.closing_stock(
        spark.createDataFrame(lines, LINES), spark.createDataFrame(opening, "company_name string, item_name string, quantity double, rate double"),
        spark.createDataFrame(items, "company_name string, item_name string, exported_quantity double, exported_value double")).collect()}
    wanted = {l[2:4] for l in lines} | {o[:2] for o in opening if o[2]} | {i[:2] for i in items}
    assert got.keys() == wanted
    for item in wanted:
        held, issued = [], 0.0
        for quantity, rate in [o[2:] for o in opening if o[:2] == item]:
            held, issued = ([[quantity, rate]], 0.0) if quantity > 0 else ([], -quantity)
        for line in in_order(lines, item):
            if line[5]:
                held.append([line[6], line[7] / line[6]])
            else:
                issued += line[6]
        received, out = sum(q for q, _ in held), issued
        for lot in held:
            used = min(lot[0], out)
            lot[0], out = lot[0] - used, out - used
        r = got[item]
        assert (r["received"], r["issued"], r["closing_quantity"]) == (received, issued, received - issued)
        assert r["closing_value"] == pytest.approx(sum(q * c for q, c in held) if received > issued else 0.0)
    assert got["A", "bolt"]["exported_value"] == 70.0 and got["D", "never moved"]["exported_value"] is None


@pytest.mark.parametrize("block", [7, 10_000])
def test_register_equals_a_plain_loop(spark, block):
    lines, opening = movements()
    got = {(r["guid"], r["line_no"]): r for r in stock.item_register(
        spark.createDataFrame(lines, LINES), spark.createDataFrame(opening, "company_name string, item_name string, quantity double, rate double"),
        block).collect()}
    assert len(got) == len(lines)
    for item in {l[2:4] for l in lines}:
        balance, cost = next((o[2:] for o in opening if o[:2] == item), (0.0, 0.0))
        for no, line in enumerate(in_order(lines, item), 1):
            quantity, amount = line[6], line[7]
            if line[5]:
                cost = (balance * cost + amount) / (balance + quantity) if balance > 0 else amount / quantity
            balance += quantity if line[5] else -quantity
            r = got[line[0], line[1]]
            assert (r["movement_no"], r["balance"], r["quantity"]) == (no, balance, quantity if line[5] else -quantity)
            assert r["average_cost"] == pytest.approx(cost)
            assert r["issue_cost"] == pytest.approx(0.0 if line[5] else quantity * cost)


def test_register_example(spark):
    lines = [("a", 1, "A", "x", dt.date(2025, 5, 1), True, 10.0, 70.0), ("b", 1, "A", "x", dt.date(2025, 5, 2), False, 4.0, 99.0)]
    opening = spark.createDataFrame([("A", "x", 10.0, 5.0)], "company_name string, item_name string, quantity double, rate double")
    last = stock.item_register(spark.createDataFrame(lines, LINES), opening).where("movement_no = 2").first()
    assert (last["average_cost"], last["issue_cost"], last["balance"]) == (6.0, 24.0, 16.0)


def test_rows_meet_the_version_in_force(spark):
    rng = random.Random(6)
    versions = [(rng.choice(["busy", "calm", None]), t, n, f"v{t}.{n}") for t in range(0, 60, 3) for n in (1, 2)]
    rows = [(i, rng.choice(["busy"] * 5 + ["calm", None, "unknown"]), rng.randrange(70), rng.randrange(3)) for i in range(300)]
    got = as_of_join(spark.createDataFrame(rows, "id int, k string, t int, n int"),
                     spark.createDataFrame(versions, "k string, t int, n int, version string"), ["k"], ["t", "n"], ["version"], parts=9)
    assert got.columns == ["id", "k", "t", "n", "version"] and got.count() == len(rows)
    for r in got.collect():
        earlier = [v for v in versions if v[0] == r["k"] and v[1:3] < (r["t"], r["n"])]
        assert r["version"] == (max(earlier, key=lambda v: v[1:3])[3] if earlier else None)
    following = as_of_join(spark.createDataFrame(rows, "id int, k string, t int, n int"),
                           spark.createDataFrame(versions, "k string, t int, n int, version string"), ["k"], ["t", "n"], ["version"],
                           parts=9, later=True)
    for r in following.collect():
        after = [v for v in versions if v[0] == r["k"] and v[1:3] > (r["t"], r["n"])]
        assert r["version"] == (min(after, key=lambda v: v[1:3])[3] if after else None)

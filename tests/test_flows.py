"""Money passed on and ties to fraud, against plain versions that follow every payment one by one."""

import datetime as dt
import os
import random
from collections import defaultdict, deque

import numpy as np
import pytest

from ledgerlake.operators import flows
from ledgerlake.operators.silver import rebuild_silver
from ledgerlake.plans import exposure, jobs
from ledgerlake.plans.tables import LayerStore
from ledgerlake.sources import landed
from tests.test_ledger import T, raw, row


def follow_money(rows):
    """{account: (received, spent, passed on within a day)} with a queue of unspent credits for each account."""
    moves = [r for r in rows if r.account_id is not None and r.transaction_timestamp and r.txn_type in ("C", "D")]
    moves = [r for r in moves if r.amount is not None and 0 < r.amount < float("inf")]
    out, purses = defaultdict(lambda: [0.0, 0.0, 0.0]), defaultdict(deque)
    for r in sorted(moves, key=lambda r: (r.transaction_timestamp, r.txn_type)):
        sums, purse, left = out[r.account_id], purses[r.account_id], r.amount
        if r.txn_type == "C":
            sums[0] += left
            purse.append([r.transaction_timestamp, left])
            continue
        while left > 0 and purse:
            part = min(left, purse[0][1])
            sums[1] += part
            sums[2] += part * (r.transaction_timestamp - purse[0][0] <= dt.timedelta(days=1))
            left -= part
            purse[0][1] -= part
            if purse[0][1] <= 0:
                purse.popleft()
    return {account: sums for account, sums in out.items() if sums[0]}


def same_money(found, rows):
    want = follow_money(rows)
    assert {r.account_id for r in found} == set(want) and len(found) == len(want)
    for r in found:
        assert (r.received, r.spent, r.passed_on) == pytest.approx(want[r.account_id], abs=1e-6 * r.received)
        assert r.passed_on <= r.spent <= r.received and r.pass_share == pytest.approx(r.passed_on / r.received)


def test_money_is_followed_over_days_ties_and_odd_amounts(spark):
    dice = random.Random(5)
    rows = [row("a", "x", T(1), 100.0, "C"), row("b", "x", T(1, 1), 150.0), row("c", "x", T(1, 2), 50.0, "C")]
    rows += [row("d", "edge", T(1), 5.0, "C"), row("e", "edge", T(2), 3.0), row("f", "edge", T(2, 1), 1.0), row("g", "spender", T(1), 9.0)]
    rows += [row("h", "odd", T(1), a, "C") for a in (None, float("nan"), float("inf"), -4.0, 0.0)] + [row("i", None, T(1), 1.0, "C"), row("j", "odd", None, 1.0, "C")]
    for n in range(1500):
        amount = dice.choice([dice.randint(1, 500) / 4, 1e9, 1e-3])
        rows.append(row(str(n), f"r{n % 5}", T(dice.randint(1, 9), dice.randint(0, 23)), amount, dice.choice("CD")))
    table = raw(spark, rows)
    found = flows.passed_on(flows.movements(table)).collect()
    same_money(found, table.collect())
    x = next(r for r in found if r.account_id == "x")
    assert (x.received, x.spent, x.passed_on, round(x.pass_share, 3)) == (150, pytest.approx(100), pytest.approx(100), 0.667)
    assert flows.passed_on(flows.movements(table.limit(0))).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_money_of_stored_tables(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    same_money(jobs.rapid_pass_through(spark, root).collect(), rebuild_silver(landed.raw_rows(spark, root)).collect())


def solve_walk(rows, watched):
    """{account: (exposure, lift)} from the linear equations of the walk."""
    rows = [(r.account_id, r.counterparty_id) for r in rows if r.account_id is not None and r.counterparty_id]
    accounts, shops = (sorted({r[i] for r in rows}) for i in (0, 1))
    places = {a: i for i, a in enumerate(accounts)}, {s: i for i, s in enumerate(shops)}
    counts = np.zeros((len(accounts), len(shops)))
    for a, s in rows:
        counts[places[0][a], places[1][s]] += 1
    step = (counts / counts.sum(1, keepdims=True)) @ (counts / counts.sum(0)).T
    start = np.array([a in watched for a in accounts], float)
    start /= max(start.sum(), 1)
    share = np.linalg.solve(np.eye(len(accounts)) - step.T / 2, start / 2)
    return dict(zip(accounts, zip(share, share * counts.sum() / counts.sum(1))))


def same_walk(found, want):
    assert len(found) == len(want)
    for r in found:
        exact, lift = want[r.account_id]
        assert r.exposure == pytest.approx(exact, rel=0.01, abs=1e-9) and r.lift == pytest.approx(lift, rel=0.01, abs=1e-4)


def test_exposure_on_separate_groups_and_chains(spark, scratch):
    # Two groups that share nothing, a long chain, an account on its own, and rows that tie nothing.
    pairs = [("a", "s1"), ("b", "s1"), ("b", "s2"), ("c", "s2"), ("p", "t1"), ("q", "t1"), ("alone", "u")]
    pairs += [(f"n{i + d}", f"link{i}") for i in range(12) for d in (0, 1)] + [("a", "s1")] * 30 + [("a", ""), ("b", None), (None, "s1")]
    table = raw(spark, [row(str(i), a, T(1), 1.0, other=s) for i, (a, s) in enumerate(pairs)])
    for n, watched in enumerate([["a", "n0", "unknown"], ["p"], []]):
        flagged = spark.createDataFrame([(w,) for w in watched], "account_id string")
        found = exposure.watchlist_exposure(LayerStore(spark, f"{scratch}/{n}"), exposure.payment_ties(table), flagged).collect()
        same_walk(found, solve_walk(table.collect(), set(watched)))
        assert sum(r.exposure for r in found) == pytest.approx(1.0 if watched else 0.0)
    assert exposure.watchlist_exposure(LayerStore(spark, f"{scratch}/none"), exposure.payment_ties(table.limit(0)), flagged).collect() == []


def test_steps_of_the_walk_move_sums_and_not_ties(spark, scratch, monkeypatch):
    pairs = [(f"{i}", f"a{i % 7}", f"s{i % 11}") for i in range(60)]
    table = raw(spark, [row(i, a, T(1), 1.0, other=s) for i, a, s in pairs])
    plans, average = [], exposure._average

    def noted(*args):
        result = average(*args)
        plans.append(result._jdf.queryExecution().executedPlan().toString())
        return result

    monkeypatch.setattr(exposure, "_average", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more accounts than a broadcast takes
    try:
        watched = spark.createDataFrame([("a1",)], "account_id string")
        same_walk(exposure.watchlist_exposure(LayerStore(spark, scratch), exposure.payment_ties(table), watched).collect(), solve_walk(table.collect(), {"a1"}))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Joins and sums add one exchange for each average taken: that of its sums.
    assert plans and [plan.count("ENSURE_REQUIREMENTS") for plan in plans] == [1, 2] * (len(plans) // 2)

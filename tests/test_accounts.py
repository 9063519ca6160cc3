"""Erasing an account, and ranking accounts by influence, against plain Python over the same tables."""

import datetime as dt
import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.jobs import social as jobs
from strata.operators import network
from strata.session import scratch_path
from tests import replays


def _kept_bodies(folder):
    """(fetch_id, page_no) -> parsed body of the kept pages."""
    latest, kept = {}, {}
    responses = replays.table(folder, "search_responses")
    for r in responses:
        key = (r["topic_id"], r["extract_date"])
        latest[key] = max(latest.get(key, (r["fetched_at"], 0)), (r["fetched_at"], r["fetch_id"]))
    for r in sorted(responses, key=lambda r: r["fetched_at"]):
        if (page := replays.page_of(r)) and latest[r["topic_id"], r["extract_date"]][1] == r["fetch_id"]:
            kept[r["fetch_id"], r["page_no"]] = page
    return kept


def _posts(pages):
    return [p for page in pages for p in page.get("data") or [] if p]


def _left(page, account):
    """The page without the account, and whether that differs."""
    left = json.loads(json.dumps(page))
    if "data" in left:
        left["data"] = [p if p is None else {k: v for k, v in p.items() if (k, v) != ("in_reply_to_user_id", account)} for p in left["data"] if p is None or p.get("author_id") != account]
    if "users" in left.get("includes", {}):
        left["includes"]["users"] = [u for u in left["includes"]["users"] if u is None or u.get("id") != account]
    return left, left != page


def _solved(links):
    """Exact ranks by solving the linear system, and the links that reach each account."""
    accounts = sorted({a for link in links for a in link})
    at, n = {a: k for k, a in enumerate(accounts)}, len(accounts)
    out, matrix = Counter(u for u, _ in links), np.zeros((n, n))
    for u, v in links:
        matrix[at[v], at[u]] = 1 / out[u]
    for a in accounts:
        if a not in out:
            matrix[:, at[a]] = 1 / n
    ranks = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    reached = Counter(v for _, v in links)
    return {a: (ranks[at[a]], reached[a]) for a in accounts}


def _check(df, links):
    rows, expected = df.collect(), _solved(links)
    assert len(rows) == len(expected) and abs(sum(r.influence for r in rows) - 1) < 1e-9
    for r in rows:
        rank, reached = expected[r.author_id]
        assert r.n_repliers == reached and abs(r.influence / rank - 1) < 5e-4


def test_influence_solves_the_equations(spark, lake):
    pairs = {(p.get("author_id"), p.get("in_reply_to_user_id")) for p in _posts(_kept_bodies(lake).values())}
    _check(jobs.author_influence(spark, lake), {(u, v) for u, v in pairs if u and v and u != v})


@pytest.mark.parametrize("links", [[("a", "b"), ("b", "a")], [(f"{k}", "hub") for k in range(50)] + [("hub", "0")], [("a", "b"), ("b", "c"), ("c", "d"), ("a", "d")]])
def test_influence_of_small_networks(spark, links):
    table = lambda rows: spark.createDataFrame(rows, "source string, target string")
    _check(network.influence(table(links)), links)
    assert network.influence(table([])).count() == 0

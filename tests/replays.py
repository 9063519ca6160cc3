"""Extract results worked out in plain Python from the recorded answers, to compare jobs with."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

DAY = dt.timedelta(days=1)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def page_of(row: dict) -> dict | None:
    """The JSON object of a good response or answer."""
    try:
        page = json.loads(row["body"]) if row["http_status"] == 200 and row["body"] is not None else None
    except ValueError:
        return None
    return page if isinstance(page, dict) else None


def in_order(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["answer_id"]):
        groups[tuple(r[k] for k in keys)].append(r)
    return groups


def search_chains(folder: str) -> dict[tuple, tuple[list[dict], int, str, str | None]]:
    """(topic_id, day) -> good pages, failed answers, outcome, pending cursor."""
    answers = table(folder, "search_answers")
    by_request, chains = in_order(answers, "topic_id", "day", "cursor"), {}
    for key in {(a["topic_id"], a["day"]) for a in answers}:
        pages, failed, cursors = [], 0, [None]
        while True:
            found = None
            for answer in by_request.get((*key, cursors[-1]), []):
                if found := page_of(answer):
                    break
                failed += 1
            if found is None:
                chains[key] = (pages, failed, "failed", cursors[-1])
                break
            pages.append(found)
            following = (found.get("meta") or {}).get("next_token")
            if following is None or following in cursors:
                chains[key] = (pages, failed, "complete" if following is None else "loop", following)
                break
            cursors.append(following)
    return chains


def days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + k * DAY for k in range((end - start).days + 1)]


def wanted_searches(folder: str) -> set[tuple]:
    """Active topic-days of the recorded span without a good landed response."""
    span = [a["day"] for a in table(folder, "search_answers")]
    wanted = {
        (t["topic_id"], d) for t in table(folder, "search_topics") for d in days(min(span), max(span)) if t["active_from"] <= d and (t["active_to"] is None or d <= t["active_to"])
    }
    return wanted - {(r["topic_id"], r["extract_date"]) for r in table(folder, "search_responses") if page_of(r)}


def engagement_after_catch_up(folder: str) -> dict[dt.date | None, tuple]:
    responses, chains = table(folder, "search_responses"), search_chains(folder)
    latest, kept = {}, {}
    for r in responses:
        key = (r["topic_id"], r["extract_date"])
        latest[key] = max(latest.get(key, (r["fetched_at"], r["fetch_id"])), (r["fetched_at"], r["fetch_id"]))
    for r in sorted(responses, key=lambda r: r["fetched_at"]):
        if (page := page_of(r)) and latest[r["topic_id"], r["extract_date"]][1] == r["fetch_id"]:
            kept[r["fetch_id"], r["page_no"]] = page
    pages = [*kept.values(), *(p for key in wanted_searches(folder) if key in chains and chains[key][2] == "complete" for p in chains[key][0])]
    authors, sums = defaultdict(set), defaultdict(lambda: [None] * 4)
    for post in (p for page in pages for p in page.get("data") or []):
        post = post or {}
        day = None
        if match := re.match(r"(\d{4}-\d{2}-\d{2})(?:$|[T ])", post.get("created_at") or ""):
            day = dt.date.fromisoformat(match[1])
        authors[day] |= {post["author_id"]} if post.get("author_id") is not None else set()
        for k, name in enumerate(["like_count", "quote_count", "reply_count", "retweet_count"]):
            count = (post.get("public_metrics") or {}).get(name)
            sums[day][k] = sums[day][k] if count is None else (sums[day][k] or 0) + count
    return {day: (len(authors[day]), *sums[day], day and f"{day:%a}") for day in sums}


def _records(body: str) -> list[dict]:
    return list(csv.DictReader(io.StringIO(body, newline="")))


def _number(text: str | None) -> float | None:
    return float(text) if text else None


def _good(answers: list[dict]) -> dict | None:
    return next((a for a in answers if a["http_status"] == 200 and a["body"] is not None), None)


def forecast_days(folder: str) -> list[tuple]:
    answers, landed = in_order(table(folder, "forecast_answers"), "city_id", "semana"), {(f["city_id"], f["semana"]) for f in table(folder, "forecast_days")}
    weeks, rows = [k[1] for k in answers], []
    for c in table(folder, "cities"):
        for monday in (d for d in days(min(weeks), max(weeks)) if d.weekday() == 0 and c["tracked_from"] <= d and (c["city_id"], d) not in landed):
            answer = _good(answers.get((c["city_id"], monday), []))
            for r in _records(answer["body"]) if answer else []:
                if re.fullmatch(r"\d{4}-\d{2}-\d{2}", r["datetime"]):
                    rows.append((c["city_id"], monday, dt.date.fromisoformat(r["datetime"]), *(_number(r[k]) for k in ("tempmin", "temp", "tempmax")), r["description"] or None, r["icon"] or None))
    return rows


def _bars(body: str) -> list[tuple]:
    instant = lambda text: dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)
    return [(instant(r["Datetime"]), *(_number(r[k]) for k in ("Open", "High", "Low", "Close")), int(r["Volume"]) if r["Volume"] else None) for r in _records(body)]


def price_files(folder: str) -> dict[tuple, tuple]:
    """(ticker, ds) -> requests made in two runs, landed, bars, first time, low, high, volume."""
    answers = in_order(table(folder, "price_answers"), "ticker", "start_date", "end_date")
    ends, landed, files = [k[2] for k in answers], {(b["ticker"], b["ds"]) for b in table(folder, "hourly_bars")}, {}
    for s in table(folder, "symbols"):
        for ds in days(min(ends), max(ends)):
            tracked = s["tracked_from"] <= ds - DAY and (s["tracked_to"] is None or ds - DAY < s["tracked_to"])
            if not tracked or (s["ticker"], ds) in landed or (s["asset_class"] != "crypto" and ds.weekday() in (0, 6)):
                continue
            asked = answers.get((s["ticker"], ds - DAY, ds), [])[:2]
            good = _good(asked)
            bars = _bars(good["body"]) if good else []
            pick = lambda k, of: of(values) if (values := [b[k] for b in bars if b[k] is not None]) else None
            files[s["ticker"], ds] = (1 if good and good is asked[0] else 2, good is not None, len(bars), pick(0, min), pick(3, min), pick(2, max), pick(5, sum))
    return files


def exported_bars(folder: str) -> list[tuple]:
    requests = in_order([a for a in table(folder, "price_answers") if a["end_date"] > a["start_date"] + DAY], "ticker", "start_date", "end_date")
    exports = {}
    for key, answers in sorted(requests.items(), key=lambda item: item[1][0]["answer_id"]):
        if good := _good(answers):
            exports[key[0]] = _bars(good["body"])
    return [(ticker, *bar) for ticker, bars in exports.items() for bar in bars]

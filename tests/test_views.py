"""Page views to clickstream pairs, including a visitor whose day spans many chunks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickgraph.operators import views

SCHEMA = "view_id long, user_id long, ts timestamp, lang string, page string, referrer_kind string, received_at timestamp"


def brute_force(rows):
    """Straight per-visitor, per-day previous view, as in the definition."""
    seen, clean = set(), []
    for r in rows:
        if r[0] in seen:
            continue
        seen.add(r[0])
        page = r[4].strip(" ") if r[4] is not None else None
        if page:
            clean.append((r[0], r[1], r[2], r[3], page, r[5]))
    clean.sort(key=lambda r: (r[1], r[2], r[0]))
    counts, prev = {}, {}
    for vid, user, ts, lang, page, kind in clean:
        day = (user, ts.date())
        before = prev.get(day)
        if kind == "link" and before is not None:
            src, ltype = before, "link"
        else:
            src, ltype = views.PSEUDO_SOURCES.get(kind, views.UNKNOWN_SOURCE)
        key = (lang, ts.year * 100 + ts.month, src, page, ltype)
        counts[key] = counts.get(key, 0) + 1
        prev[day] = page
    return counts


def test_pairs_match_brute_force(spark):
    base = dt.datetime(2024, 9, 30, 21, 0, 0)
    rows = []
    vid = 0
    # A crawler (user 1) viewing every 7 minutes across midnight and a month end.
    for i in range(60):
        vid += 1
        rows.append((vid, 1, base + dt.timedelta(minutes=7 * i), "zh", f"P{i % 5}", "link", base))
    # Another visitor with equal timestamps, a null page, a padded page and a copy.
    t = dt.datetime(2024, 10, 2, 10, 0, 0)
    rows += [
        (500, 2, t, "zh", "A", "search", t),
        (501, 2, t, "zh", " B ", "link", t),
        (502, 2, t, "zh", None, "link", t),
        (503, 2, t + dt.timedelta(seconds=1), "zh", "C", "link", t),
        (503, 2, t + dt.timedelta(seconds=1), "zh", "C", "link", t),
        (504, 2, t + dt.timedelta(hours=3), "en", "D", "empty", t),
        (505, 2, t + dt.timedelta(hours=3), "en", "E", "external", t),
        (506, 3, t, "zh", "   ", "internal", t),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        (r["lang"], r["period"], r["prev_page"], r["curr_page"], r["link_type"]): r["clicks"]
        for r in views.views_to_clickstream(df).collect()
    }
    assert got == {k: float(v) for k, v in brute_force(rows).items()}

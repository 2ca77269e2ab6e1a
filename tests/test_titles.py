"""Title variant groups against a plain Python grouping."""

from __future__ import annotations

import unicodedata

from clickgraph.operators.titles import title_variant_groups

SCHEMA = "prev_page string, curr_page string, link_type string, clicks double, period int, lang string"


def test_variant_groups_match_python(spark):
    cafe_composed, cafe_decomposed = "Café", "Café"
    rows = [
        (cafe_composed, "Paris", "link", 1.0, 202401, "zh"),
        (cafe_decomposed, "paris", "link", 1.0, 202401, "zh"),
        (" Paris ", cafe_composed, "link", 1.0, 202401, "zh"),
        (" Paris ", cafe_composed, "link", 1.0, 202401, "zh"),
        ("Straße", "STRASSE", "link", 1.0, 202401, "zh"),
        ("Other", None, None, None, 202401, "zh"),
        ("Other", "", None, None, 202401, "zh"),
        ("Paris", "PARIS", "link", 1.0, 202401, "en"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["variant_key"]: (r["titles"], r["row_count"]) for r in title_variant_groups(df, "zh").collect()}

    def key(t):
        return unicodedata.normalize("NFC", t).strip(" ").casefold()

    titles = {t for r in rows if r[5] == "zh" for t in r[:2] if t}
    groups = {}
    for t in titles:
        groups.setdefault(key(t), set()).add(t)
    want = {}
    for k, ts in groups.items():
        if len(ts) >= 2:
            count = sum(1 for r in rows if r[5] == "zh" and (r[0] in ts or r[1] in ts))
            want[k] = (sorted(ts), count)
    assert got == want

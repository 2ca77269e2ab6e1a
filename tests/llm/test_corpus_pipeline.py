"""The whole pipeline on a few texts that are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "ko", "li", "su") for b in ("ra", "ten", "mi") for c in ("", "n", "lo", "vek")]


def test_poor_copied_and_contaminated_documents_go(spark, tmp_path):
    rng = random.Random(3)

    def text(n: int = 60) -> str:
        return " ".join(rng.choices(WORDS, k=n))

    clean, copied, item = text(), text(), text(20)
    rows = [
        (1, clean), (2, copied), (3, copied), (3, copied), (None, copied), (4, copied + " more"),
        (5, f"{text()} {item} {text()}"), (6, "too short"), (7, None), (None, text()), (None, f"{item} {text()}"),
    ]
    docs = [(i, t, "en", "made-up", len(t or "")) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    whole = [r["doc_id"] for r in pieces if r["start"] == 0]
    assert sorted(whole, key=str) == [1, 2, None]

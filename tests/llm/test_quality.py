"""The measures equal a plain Python version, and the cascade's order changes no verdict."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from clickgraph.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def made_up_texts() -> list[str | None]:
    """Random words, marks and line ends, made up for the test."""
    chance = random.Random(3)
    parts = ["a ", "b ", "é😀\t", "c\n", "\n", "\x0b", "\x85", "# ", "<| ", "a b c d e ", "word\r\n"]
    return [None, "", " \n ", "x" * 5000, "one two three four five six", *(
        "".join(chance.choices(parts, k=chance.randint(1, 60))) for _ in range(300)
    )]


def test_measures_equal_the_plain_version(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = quality.measures(F.col("text"), F.col("words"))
    rows = docs.withColumn("words", quality.split_words(F.col("text"))).select("doc_id", *(c.alias(k) for k, c in found.items()))
    assert {r[0]: tuple(r[1:]) for r in rows.collect()} == {i: plain(t) for i, t in enumerate(texts)}


def test_cascade_keeps_what_every_rule_accepts(spark):
    texts = made_up_texts() + [" ".join(f"word{i}" for i in range(k)) for k in range(9, 40)] * 2
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, words string")
    kept = Counter(r.text for r in quality.good_documents(docs).collect())
    found = quality.measures(F.col("text"), quality.split_words(F.col("text")))
    each = docs.filter(~F.greatest(*(rule.rejects(found) for rule in quality.RULES)))
    assert kept == Counter(r.text for r in each.collect()) and len(kept) >= 30
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_order_stays_from_run_to_run(spark):
    # Made-up texts: half have too few words, the others too many marks.
    docs = spark.createDataFrame([("a few words",), ("# word " * 400,)] * 800, "text string")
    names = [[rule.name for rule in quality.order_rules(docs)] for _ in range(3)]
    assert names[0][0] == "few_words" and [n[0] for n in names] == ["few_words"] * 3
    assert all(set(n) == {rule.name for rule in quality.RULES} for n in names)


def test_the_sample_is_not_gathered_by_one_task(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 100)
    docs = spark.range(4000).select(F.concat_ws(" ", F.array_repeat(F.lit("word"), 20)).alias("text")).repartition(8)
    sizes = []
    monkeypatch.setattr(quality, "timed", lambda sample, result: (sizes.append((sample.count(), len(sample.inputFiles()))), (0.0, 0))[1])
    quality.order_rules(docs)
    rows, files = sizes[0]
    assert 50 < rows < 200 and files > 1


def test_rules_that_reject_more_come_first(spark):
    docs = spark.createDataFrame([("# " * 20,)] * 50, "text string")
    never = quality.Rule("never", lambda m: m["n_words"] < 0)
    ordered = quality.order_rules(docs, (never, quality.RULES[2]))
    assert [rule.name for rule in ordered] == ["symbols", "never"]

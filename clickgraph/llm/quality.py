"""Reject documents of poor quality with a cascade of rules, most worthwhile rule first.

What a rule costs and how much it rejects is measured on a random sample.  The rules then run in
the order of documents rejected per second, and a document that one of them rejects is not
measured for the others.  The order changes only the cost: a document is kept when every
rule accepts it.

Everything is a built-in expression, so the rules run inside the scan of the documents.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgraph.session import scratch_path

BLANKS = r"[\x20\x09-\x0D]+"
LINE_BLANKS = " \t\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
#: About so many documents are sampled, wherever they lie.
SAMPLE_ROWS = 2000
#: The fastest of so many runs over the sample counts; the first, which compiles, doesn't.
RUNS = 3
#: Costs below this many seconds can't be told apart.
LEAST_COST = 0.01
RUN = 5


def within(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def repeated_starts(windows: Column) -> Column:
    """Ascending positions of the array's values that occur twice or more."""
    def neighbours(a: Column) -> Column:
        pairs = F.zip_with(
            F.slice(a, 1, F.size(a) - 1), F.slice(a, 2, F.size(a) - 1),
            lambda x, y: F.when(x["value"] == y["value"], F.array(x["at"], y["at"])).otherwise(F.array().cast("array<int>")),
        )
        return F.array_sort(F.array_distinct(F.flatten(pairs)))

    return within(F.sort_array(F.transform(windows, lambda v, i: F.struct(v.alias("value"), i.alias("at")))), neighbours)


def covered(starts: Column) -> Column:
    """Positions within RUN of an ascending start: runs that overlap count once."""
    def total(s: Column) -> Column:
        steps = F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.least(F.lit(RUN), F.coalesce(b - a, F.lit(RUN))))
        return F.aggregate(steps, F.lit(0), lambda sum_, step: sum_ + step)

    return within(starts, total)


def repeated_words(words: Column) -> Column:
    """Words inside runs of RUN words that the text has twice or more.

    Runs are compared by a 64-bit hash.
    """
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    windows = within(hashes, lambda h: F.transform(
        F.arrays_zip(*(F.slice(h, i + 1, F.size(h) - RUN + 1).alias(f"w{i}") for i in range(RUN))),
        lambda run: F.xxhash64(run),
    ))
    repeats = within(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(repeated_starts(w))).otherwise(0))
    return F.when(F.size(words) <= RUN, 0).otherwise(repeats)


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(LINE_BLANKS)) != "")
    return within(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at; ``words`` are the words of ``text``."""
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": duplicate_lines(text).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
    }


class Rule(NamedTuple):
    name: str
    rejects: Callable[[dict[str, Column]], Column]


BASE_RULES = (
    Rule("few_words", lambda m: m["n_words"] < 10),
    Rule("repeated_runs", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("word_length", lambda m: ~m["word_chars"].between(2 * m["n_words"], 14 * m["n_words"])),
    Rule("repeated_lines", lambda m: (m["n_dup_lines"] > 3) & (20 * m["n_dup_lines"] > m["n_words"])),
)


def timed(sample: DataFrame, result: Column) -> tuple[float, int]:
    """The seconds that the fastest run takes to find ``result`` in the sample, and the result."""
    seconds = []
    for _ in range(RUNS + 1):
        began = time.monotonic()
        # A frame that has run keeps its shuffled rows, so each run needs a new one.
        value = sample.agg(result).collect()[0][0]
        seconds.append(time.monotonic() - began)
    return min(seconds[1:]), value


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> list[Rule]:
    """The rules by documents rejected per second on a sample, the best first.

    A rule's cost is the time it adds to a run that only reads the sample, in powers of two,
    so that chance doesn't decide between rules that cost about the same; these keep their
    order.  Rules that reject none of the sample come last, the cheapest first.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "rule-sample")
    text = F.col(text_col).cast("string").alias("text")
    share = min(1.0, SAMPLE_ROWS / max(docs.count(), 1))
    docs.select(text).sample(share, seed=1).withColumn("words", split_words(F.col("text"))).write.parquet(path)
    sample = spark.read.parquet(path)
    found = measures(F.col("text"), F.col("words"))
    reading, _ = timed(sample, F.sum(F.char_length("text") + F.size("words")))
    worth = {}
    for rule in rules:
        seconds, rejected = timed(sample, F.count_if(rule.rejects(found)))
        cost = 2.0 ** round(math.log2(max(seconds - reading, LEAST_COST)))
        worth[rule.name] = (rejected / cost, -cost)
    return sorted(rules, key=lambda rule: worth[rule.name], reverse=True)


def first_rejection(rules: Sequence[Rule], found: dict[str, Column]) -> Column:
    """Name of the first rule that rejects a document, null if none does.

    Spark evaluates a branch only where those before it are false.
    """
    chain = F.lit(None).cast("string")
    for rule in reversed(rules):
        chain = F.when(rule.rejects(found), F.lit(rule.name)).otherwise(chain)
    return chain


def good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that every rule accepts, with their columns.

    A null text has no words, so the rule on few words rejects it.  Repeated rows are
    judged alike.
    """
    text = F.col(text_col)
    rejected = within(split_words(text), lambda words: first_rejection(order_rules(docs, rules, text_col), measures(text, words)))
    return docs.filter(rejected.isNull())

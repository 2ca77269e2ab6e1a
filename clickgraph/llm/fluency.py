"""Score how fluent documents are with a network that reads both sides of every word.

The network predicts each word from the two words before and the two behind it.  A
document's score is the sum of the log-probabilities of all its words (its masked
pseudo-likelihood); text whose words stand where the corpus has them scores high.

Words are classes: the most frequent ones have their own, all others share some by hash.
The network gives the probability of a word's class, in two steps: of a group of classes, and
of the class in that group.  A word that shares its class also has a probability within it,
by how often the corpus has it.  Words that the corpus never has
count as one more word of each class, so they cost the most.

The counts of all words are a table that grows with the corpus.  Workers get those of common
words, of which there is a bounded number, and the others are joined.  The network
learns in rounds: every task trains a copy on every word of its documents of the round, and the
average of the copies is where the next round starts.  Each document trains once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.llm.shingles import word_hashes
from clickgraph.llm.units import slices
from clickgraph.session import scratch_path

GROUPS, MEMBERS, SHARED, WIDTH = 16, 64, 64, 32
CLASSES = GROUPS * MEMBERS
OWN = CLASSES - SHARED
NEAR = (-2, -1, 1, 2)
BATCH, RATE, CAUTION = 2048, 0.3, 1.0
SLICE_BYTES = 1 << 20
#: The rounds share the texts out; each starts from the average of the copies that the one before it trained.
ROUNDS = 4
#: A copy learns little from few words, so a task takes so many or more.
TASK_WORDS = 1 << 20
#: Share of the time that a word comes regardless of those around it, so none is ruled out by rare surroundings.
ANYWHERE = 0.05
#: Words that make up at least one in so many of the corpus are common; no more than that can be.
COMMON = 1 << 20
#: Products of so few multiplications start no threads, which would only wait for each other: tasks share the cores.
SMALL = 1 << 18


class Words(NamedTuple):
    """Hashes and classes of the words of some texts, and the words before each text and after all."""

    hashes: np.ndarray
    classes: np.ndarray
    before: np.ndarray

    def around(self) -> list[np.ndarray]:
        """Classes of the words near each word, for each place of NEAR; CLASSES where the text has none."""
        at = np.arange(len(self.classes))
        text = np.searchsorted(self.before, at, "right")
        found = []
        for step in NEAR:
            near = at + step
            inside = (near >= self.before[text - 1]) & (near < self.before[text])
            found.append(np.where(inside, self.classes[np.clip(near, 0, len(self.classes) - 1)], CLASSES))
        return found


def hashed_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return word_hashes(data, offsets - offsets[0])


class Weights(NamedTuple):
    """Views of the network's values: ``near`` has a vector per place and class, ``top`` and
    ``top_bias`` predict the group of a word's class, ``out`` and ``bias`` the class in each group."""

    near: np.ndarray
    top: np.ndarray
    top_bias: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Weights:
        shapes = (len(NEAR), CLASSES + 1, WIDTH), (WIDTH, GROUPS), (GROUPS,), (GROUPS, WIDTH, MEMBERS), (GROUPS, MEMBERS)
        ends = np.cumsum([np.prod(shape) for shape in shapes])
        return cls(*(part.reshape(shape) for part, shape in zip(np.split(values, ends[:-1]), shapes)))


N_VALUES = len(NEAR) * (CLASSES + 1) * WIDTH + (WIDTH + 1) * (GROUPS + CLASSES)


class Fluency:
    """The network: it predicts the group of a word's class, and the class within the group.

    ``usual`` has the log-probability of each class among all words of the corpus."""

    def __init__(self, frequent: np.ndarray, usual: np.ndarray, values: np.ndarray) -> None:
        self.frequent, self.usual, self.values = frequent, usual, values.astype(np.float32)
        self.weights = Weights.of(self.values)
        self.squares = np.full(len(values), CAUTION, np.float32)

    @classmethod
    def untrained(cls, frequent: np.ndarray, counts: np.ndarray, shared: np.ndarray) -> Fluency:
        """Small random vectors; the biases alone give the classes' frequencies in the corpus."""
        values = np.random.default_rng(1).normal(0, 0.1, N_VALUES)
        order, weights = np.argsort(frequent), Weights.of(values)
        sizes = np.concatenate([counts[order], np.ones(OWN - len(counts)), shared + 1]).reshape(GROUPS, MEMBERS)
        weights.top_bias[:], weights.bias[:] = np.log(sizes.sum(1)), np.log(sizes)
        return cls(frequent[order], np.log(sizes / sizes.sum()).ravel(), values)

    def words(self, texts: pa.StringArray) -> Words:
        hashes, before = hashed_words(texts)
        at, own = places_in(self.frequent, hashes)
        classes = np.where(own, at, OWN + (hashes % np.uint64(SHARED)).astype(np.int64))
        return Words(hashes, classes, before)

    def predict(self, near: list[np.ndarray], classes: np.ndarray, change: Weights | None = None) -> np.ndarray:
        """The log-probability of each class, which must come in ascending groups; ``change``
        receives the slope of their sum for every weight."""
        own, (group, member) = self.weights, np.divmod(classes, MEMBERS)
        hidden = np.tanh(sum(own.near[i][c] for i, c in enumerate(near)))
        logs, error = compare(hidden, own.top, own.top_bias, group)
        if change:
            back = product(error, own.top.T)
            change.top[:], change.top_bias[:] = summed(hidden, error), error.sum(0)
        ends = np.searchsorted(group, np.arange(GROUPS + 1))
        for g in np.flatnonzero(np.diff(ends)):
            rows = slice(ends[g], ends[g + 1])
            inner, error = compare(hidden[rows], own.out[g], own.bias[g], member[rows])
            logs[rows] += inner
            if change:
                back[rows] += product(error, own.out[g].T)
                change.out[g], change.bias[g] = summed(hidden[rows], error), error.sum(0)
        if change:
            back *= 1 - hidden**2
            for i, c in enumerate(near):
                cells = (c[:, None] * WIDTH + np.arange(WIDTH)).ravel()
                change.near[i] = np.bincount(cells, back.ravel(), change.near[i].size).reshape(-1, WIDTH)
        return logs

    def train(self, words: Words) -> int:
        """One pass over all words, each batch from all over the texts; returns how many those are.

        A value moves less the more its slopes add up to, so those of rare words keep up."""
        count, around = len(words.classes), words.around()
        batches = -(-count // BATCH)
        for start in range(batches):
            at = np.arange(start, count, batches)
            at = at[np.argsort(words.classes[at] // MEMBERS, kind="stable")]
            slopes = np.zeros_like(self.values)
            self.predict([c[at] for c in around], words.classes[at], Weights.of(slopes))
            self.squares += slopes * slopes
            self.values += RATE * slopes / np.sqrt(self.squares)
        return count

    def class_logs(self, words: Words) -> np.ndarray:
        """The log-probability of each word's class."""
        logs, around = np.zeros(len(words.classes)), words.around()
        order = np.argsort(words.classes // MEMBERS, kind="stable")
        for start in range(0, len(logs), BATCH):
            at = order[start:start + BATCH]
            logs[at] = self.predict([c[at] for c in around], words.classes[at])
        return np.logaddexp(logs + np.log(1 - ANYWHERE), self.usual[words.classes] + np.log(ANYWHERE))


def compare(hidden: np.ndarray, out: np.ndarray, bias: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-probability of what was found in each row, and its slope for each weight of the choice."""
    logits, rows = product(hidden, out), np.arange(len(found))
    logits += bias
    logits -= logits.max(1, keepdims=True)
    own = logits[rows, found]
    np.exp(logits, out=logits)
    sums = logits.sum(1)
    logits /= -sums[:, None]
    logits[rows, found] += 1
    return own - np.log(sums), logits


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    found, rows = np.empty((len(a), b.shape[1]), np.float32), SMALL // b.size
    for i in range(0, len(a), rows):
        np.matmul(a[i:i + rows], b, out=found[i:i + rows])
    return found


def summed(hidden: np.ndarray, error: np.ndarray) -> np.ndarray:
    """The product of the transposed hidden layer and the error: one matrix, summed over all rows."""
    rows = SMALL // (hidden.shape[1] * error.shape[1])
    return sum(hidden[i:i + rows].T @ error[i:i + rows] for i in range(0, len(hidden), rows))


def places_in(ascending: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in ``ascending``, and whether it does."""
    if not len(ascending):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return at, ascending[at] == values


class Model(NamedTuple):
    """The network and the counts of words: ``counted`` has ``word`` and ``count`` of all,
    ``common`` and ``counts`` those of common ones, ``shared`` the size of each shared class."""

    network: Fluency
    counted: DataFrame
    common: np.ndarray
    counts: np.ndarray
    shared: np.ndarray


def train_fluency(docs: DataFrame, text_col: str = "text") -> Model:
    """A network trained on all of ``docs``, and the counts of all their words."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "word-counts")
    texts = docs.select(F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            words, counts = np.unique(hashed_words(part.column("text"))[0], return_counts=True)
            yield pa.record_batch([words.view(np.int64), counts], ["word", "count"])

    texts.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")).write.parquet(path)
    counted = spark.read.parquet(path)
    # The network has one class for each of these words.
    top = counted.orderBy(F.desc("count"), "word").limit(OWN).collect()
    frequent = np.array([r["word"] for r in top], np.int64).view(np.uint64)
    counts = np.array([r["count"] for r in top], np.float64)
    rest = counted.filter(~F.col("word").isin([r["word"] for r in top]))
    words, distinct = np.zeros(SHARED), np.zeros(SHARED)
    for row in rest.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("class")).agg(F.sum("count").alias("words"), F.count("*").alias("distinct")).collect():
        words[row["class"]], distinct[row["class"]] = row["words"], row["distinct"]
    common = rest.filter(F.col("count") * COMMON >= int(words.sum() + counts.sum())).toArrow().sort_by("word")
    network = Fluency.untrained(frequent, counts, words)

    total = int(words.sum() + counts.sum())
    numbered = texts.withColumn("part", F.monotonically_increasing_id() % ROUNDS)
    for turn in range(ROUNDS):
        some = numbered.filter(F.col("part") == turn).select("text")
        network = trained_once(some.coalesce(max(1, total // ROUNDS // TASK_WORDS)), network)
    return Model(network, counted, common.column("word").to_numpy(), common.column("count").to_numpy(), words + distinct + 1)


def trained_once(texts: DataFrame, start: Fluency) -> Fluency:
    """The average of the copies of ``start`` that the tasks train, by the words each has seen."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = Fluency(start.frequent, start.usual, start.values.copy()), 0
        for part in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            seen += own.train(own.words(part.column("text")))
        if seen:
            # The last value is the weight of all others.
            yield pa.record_batch([np.arange(N_VALUES + 1, dtype=np.int32), np.append(own.values, np.float32(1)) * np.float32(seen)], ["at", "value"])

    sums = texts.mapInArrow(train, "at int, value float").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    if not len(sums):
        return start
    values = np.empty(N_VALUES + 1)
    values[sums.column("at").to_numpy()] = sums.column("value").to_numpy()
    return Fluency(start.frequent, start.usual, values[:-1] / values[-1])


def score_documents(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``log_likelihood`` (the sum over its words) and
    ``mean_log_likelihood``, null for texts that are null or have no words."""
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "fluency")
    network = model.network
    sent = spark.sparkContext.broadcast((network.frequent, network.usual, network.values, model.common, np.log1p(model.counts), np.log(model.shared)))
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, usual, values, common, gains, sizes = sent.value
        own, sizes = Fluency(frequent, usual, values), np.concatenate([np.zeros(OWN), sizes])
        for part in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
            words = own.words(part.column("text"))
            logs, hashes = own.class_logs(words) - sizes[words.classes], words.hashes.view(np.int64)
            shared = np.flatnonzero(words.classes >= OWN)
            at, known = places_in(common, hashes[shared])
            logs[shared[known]] += gains[at[known]]
            rare = np.zeros(len(logs) + 1, np.int32)
            rare[shared[~known] + 1] = 1
            others = pa.ListArray.from_arrays(np.cumsum(rare, dtype=np.int32)[words.before], hashes[shared[~known]])
            sums = np.diff(np.concatenate([[0], np.cumsum(logs)])[words.before])
            yield pa.record_batch([part.column("row"), part.column("id"), np.diff(words.before), sums, others],
                                  ["row", "id", "n_words", "log_likelihood", "rare"])

    docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        score, f"row long, id {id_type}, n_words long, log_likelihood double, rare array<long>").write.parquet(path)
    scored = spark.read.parquet(path)
    gains = scored.select("row", F.explode("rare").alias("word")).join(model.counted, "word").groupBy("row").agg(
        F.sum(F.log1p("count")).alias("gain"))
    whole = scored.join(gains, "row", "left").select(
        "id", "n_words", (F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))).alias("log_likelihood"))
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return whole.withColumn("mean_log_likelihood", mean).withColumnRenamed("id", id_col)

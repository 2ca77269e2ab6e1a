"""Count the tokens of every text with a tokenizer compiled into a transducer.

Long texts are cut into pieces of ``PIECE_CHARS`` characters.  A piece is read without
knowing where the piece before it left the transducer, so its result is a map from that
state to a count.  White space behind other characters brings the transducer to the same
state whatever came before; only the text before the first and behind the last such place
stays open.  Maps of neighbouring pieces compose to the map of both, in any grouping, so
pieces are read independently and a scan over their small maps gives the whole count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgraph.llm.transducer import CountingTransducer
from clickgraph.llm.units import UNIT, slices

PIECE_CHARS = 1 << 20


@cache
def transducer(path: str) -> CountingTransducer:
    """The compiled tokenizer, once for each worker process."""
    return CountingTransducer(path)


class StateMap(NamedTuple):
    """``head`` depends on what comes before, ``tail`` on what comes behind; ``tail`` is
    None where the head is the whole piece."""

    head: str
    tokens: int
    tail: str | None

    @classmethod
    def of(cls, text: str, machine: CountingTransducer) -> StateMap:
        units = UNIT.findall(text)
        if len(units) < 2:
            return cls(text, 0, None)
        return cls(units[0], sum(map(machine.units.__getitem__, units[1:-1])), units[-1])

    def then(self, other: StateMap, machine: CountingTransducer) -> StateMap:
        """The map of this piece and the next one together."""
        if self.tail is None:
            return StateMap(self.head + other.head, other.tokens, other.tail)
        seam = self.tail + other.head
        if other.tail is None:
            return StateMap(self.head, self.tokens, seam)
        return StateMap(self.head, self.tokens + machine.count(seam) + other.tokens, other.tail)

    def total(self, machine: CountingTransducer) -> int:
        return machine.count(self.head) + self.tokens + machine.count(self.tail or "")


def token_counts(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library that
    every worker can read; counts equal the library's without added tokens.  A null text
    counts as empty.  Every row gives one row, also where ids repeat or are null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                maps = [StateMap.of(text, machine) for text in part.column("text").to_pylist()]
                columns = [pa.array([m[i] for m in maps], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("row", "id", "piece", "bytes")), *columns],
                    ["row", "id", "piece", "bytes", "head", "tokens", "tail"],
                )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(tokenizer)
        for batch in batches:
            totals = [
                reduce(lambda a, b: a.then(b, machine), (StateMap(m["head"], m["tokens"], m["tail"]) for m in maps)).total(machine)
                for maps in batch.column("maps").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("bytes"), pa.array(totals, pa.int64())], ["id", "bytes", "tokens"]
            )

    text = F.coalesce(F.col("text"), F.lit(""))
    last = F.floor((F.greatest(F.char_length(text), F.lit(1)) - 1) / PIECE_CHARS).cast("int")
    pieces = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "id", "text", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
        .withColumn(
            "text",
            F.when(F.char_length(text) <= PIECE_CHARS, text)
            .otherwise(F.substring(text, F.col("piece") * PIECE_CHARS + 1, F.lit(PIECE_CHARS))),
        )
        .withColumn("bytes", F.octet_length("text").cast("long"))
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    maps = pieces.mapInArrow(read, f"row long, id {id_type}, piece int, bytes long, head string, tokens long, tail string")
    joined = maps.groupBy("row").agg(
        F.first("id").alias("id"),
        F.sum("bytes").alias("bytes"),
        F.array_sort(F.collect_list(F.struct("piece", "head", "tokens", "tail"))).alias("maps"),
    )
    counted = joined.mapInArrow(scan, f"id {id_type}, bytes long, tokens long")
    return counted.select(
        F.col("id").alias(id_col),
        F.col("bytes").alias("n_bytes"),
        F.col("tokens").alias("n_tokens"),
        (F.col("tokens") > limit).alias("over_limit"),
    )

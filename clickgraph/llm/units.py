"""Units of text that a tokenizer encodes independently of their neighbours.

A unit is a run of white space and the characters up to the next white space.  Tokenizers
whose pre-tokenizer never joins a character to the white space behind it give a text the
tokens of its units, one after the other.  Most units of a corpus repeat, so each worker
keeps the results of those it has seen.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: The separators U+001C to U+001F are white space for Python, but not for tokenizers.
UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Letters that no Unicode version classes, composes or lower-cases in another way.
LATIN = re.compile("[\\x00-\u012f\u0131-\u017f]*")
#: How a byte-level pre-tokenizer with ``use_regex`` splits text.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What a worker may hold of each kind of result, in bytes, and what Python adds to an entry.
MAX_KEPT, ENTRY_BYTES = 96 << 20, 200
#: Characters that an Arrow batch may hold before it is cut into smaller ones.
BATCH_CHARS = 8_000_000


class Kept(dict):
    """``kept[unit]`` is ``work(unit)``, remembered within ``MAX_KEPT`` bytes.

    When half of them are full, what was used since the last time stays and the rest goes.
    Units without white space can be whole texts, so their lengths count, not their number.
    """

    def __init__(self, work: Callable[[str], object]) -> None:
        super().__init__()
        self.work, self.held, self.older = work, 0, {}

    def __missing__(self, unit: str) -> object:
        result = self.older[unit] if unit in self.older else self.work(unit)
        self.held += ENTRY_BYTES + 2 * len(unit) + (len(result) if isinstance(result, bytes) else 0)
        if 2 * self.held > MAX_KEPT:
            self.older, self.held = dict(self), 0
            self.clear()
        self[unit] = result
        return result


class WordSplitter:
    """Splits units into words, spelled in the byte letters of the tokenizer's vocabulary.

    Takes byte-level tokenizers that split by a pattern, with or without lower-casing and
    composing first.  Units of plain Latin text are split here, as calls into the library
    cost more than the work; it splits all others itself.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.spec = json.loads(self.tokenizer.to_str())
        steps = self.spec["pre_tokenizer"].get("pretokenizers") or [self.spec["pre_tokenizer"]]
        normal = {step["type"] for step in (self.spec["normalizer"] or {}).get("normalizers", [])}
        if steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"] or normal - {"NFC", "Replace", "Lowercase"}:
            raise ValueError(f"{path}: only byte-level tokenizers that split by a pattern are supported")
        self.lower = "Lowercase" in normal
        self.split = regex.compile(BYTE_LEVEL if steps[-1]["use_regex"] else steps[0]["pattern"]["Regex"]).findall
        self.specials = {token["content"]: token["id"] for token in self.spec["added_tokens"]}
        self.letters = Kept(lambda char: "".join(w for w, _ in self.byte_letters(char)))
        self.byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def plain_words(self, unit: str) -> list[str] | None:
        """The words of a unit of Latin text as they are written, None for other units."""
        return self.split(unit.lower() if self.lower else unit) if LATIN.fullmatch(unit) else None

    def words(self, unit: str) -> list[str]:
        """The words of a unit without special strings."""
        found = self.plain_words(unit)
        if found is not None:
            if unit.isascii() and unit.isprintable():
                return [word.replace(" ", self.letters[" "]) for word in found]
            return ["".join(map(self.letters.__getitem__, word)) for word in found]
        if self.tokenizer.normalizer:
            unit = self.tokenizer.normalizer.normalize_str(unit)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(unit)]

    def pieces(self, unit: str) -> Iterator[int | str]:
        """The unit in order: the number of each special string, and the text between."""
        for special, number in self.specials.items():
            if special in unit:
                head, _, tail = unit.partition(special)
                yield from self.pieces(head)
                yield number
                yield from self.pieces(tail)
                return
        if unit:
            yield unit


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no piece holds many more than ``limit`` bytes of text."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        size += n or 0
        if size >= limit:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)

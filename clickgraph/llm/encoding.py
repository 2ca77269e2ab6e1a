"""Encode texts to token numbers, unit by unit, exactly as the tokenizers library does."""

from __future__ import annotations

from array import array
from functools import cache

import tiktoken

from clickgraph.llm.units import UNIT, Kept, WordSplitter

ID_BYTES = 4
#: Stands for the end of a word where the vocabulary marks it.
END = "\0"


def fast_merges(splitter: WordSplitter) -> tiktoken.Encoding:
    """The tokenizer's merges for tiktoken, which runs them several times faster.

    A merge's rank is the number of its token, so both give a word the same tokens.
    """
    letters = {}
    for char in map(chr, [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x400)]):
        letters |= zip(splitter.letters[char], char.encode())
    model = splitter.spec["model"]
    mark, ranks = model["end_of_word_suffix"] or "", {}
    for word, number in model["vocab"].items():
        ends = bool(mark) and word.endswith(mark)
        spelled = word.removesuffix(mark) if ends else word
        if word not in splitter.specials and all(letter in letters for letter in spelled):
            ranks[bytes(letters[letter] for letter in spelled) + END.encode() * ends] = number
    return tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})


class TokenEncoder:
    """Texts to little-endian unsigned 32-bit token numbers, without added tokens.

    Special strings inside a text become their own numbers, the library's default.
    """

    def __init__(self, path: str) -> None:
        self.splitter = WordSplitter(path)
        self.end = END if self.splitter.spec["model"]["end_of_word_suffix"] else ""
        self.merge = fast_merges(self.splitter).encode_ordinary
        # Many units differ only in the marks behind a word.
        self.words = Kept(self.encode_word)
        self.units = Kept(self.encode_unit)

    def encode_word(self, word: str) -> bytes:
        return array("I", self.merge(word + self.end)).tobytes()

    def encode_unit(self, unit: str) -> bytes:
        found = []
        for piece in self.splitter.pieces(unit):
            if isinstance(piece, int):
                found.append(array("I", [piece]).tobytes())
            elif END not in piece and (words := self.splitter.plain_words(piece)) is not None:
                found += map(self.words.__getitem__, words)
            else:
                found.append(array("I", self.splitter.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes())
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """The numbers of a whole text; null counts as empty."""
        return b"".join(map(self.units.__getitem__, UNIT.findall(text or "")))


@cache
def encoder(path: str) -> TokenEncoder:
    """The tokenizer stored at ``path``, once for each worker process."""
    return TokenEncoder(path)

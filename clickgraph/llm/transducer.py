"""A byte-level BPE tokenizer compiled into a transducer that only counts tokens.

The automaton reads the bytes of a word.  Its state is the set of suffixes of the text
read so far that some longer vocabulary entry begins with, so it has no more states than
the vocabulary has beginnings.  Every transition is annotated with the vocabulary entries
that end there.  The encoding of the text read so far ends in exactly one of them: the one
that the merges leave whole and apart from the last token in front of it.  The number of
tokens is one more than in front of that entry, and no token is ever built.

Which pairs of tokens the merges leave apart is asked of the tokenizer itself, once for
each pair that occurs.  States and pairs are compiled when a text first needs them.
"""

from __future__ import annotations

from clickgraph.llm.units import UNIT, Kept, WordSplitter

MAX_PAIRS = 1_000_000


class State(dict):
    """Transitions by byte: (length and number of each vocabulary entry that ends there, next
    state).  ``suffixes`` are the open ones, longest first."""

    __slots__ = ("machine", "suffixes")

    def __missing__(self, byte: str) -> tuple[tuple[tuple[int, int], ...], State]:
        vocabulary, beginnings = self.machine.vocabulary, self.machine.beginnings
        words = [suffix + byte for suffix in self.suffixes]
        ends = tuple((len(word), vocabulary[word]) for word in words if word in vocabulary)
        self[byte] = found = (ends, self.machine.state((*(w for w in words if w in beginnings), "")))
        return found


class CountingTransducer:
    """Counts the tokens of texts as the tokenizer stored at ``path`` would encode them."""

    def __init__(self, path: str) -> None:
        self.splitter = WordSplitter(path)
        model = self.splitter.spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] or model["continuing_subword_prefix"]:
            raise ValueError(f"{path}: only byte-level BPE without word marks can be compiled")
        self.vocabulary: dict[str, int] = model["vocab"]
        self.words = {number: word for word, number in self.vocabulary.items()}
        self.beginnings = {word[:n] for word in self.vocabulary for n in range(len(word))}
        self.states: dict[tuple[str, ...], State] = {}
        self.start = self.state(("",))
        self.apart: dict[tuple[int, int], bool] = {}
        self.units = Kept(self.count_unit)

    def state(self, suffixes: tuple[str, ...]) -> State:
        found = self.states.get(suffixes)
        if found is None:
            found = self.states[suffixes] = State()
            found.machine, found.suffixes = self, suffixes
        return found

    def stay_apart(self, before: int, token: int) -> bool:
        """Whether the merges leave ``token`` whole behind ``before`` (-1: at the start)."""
        if len(self.apart) >= MAX_PAIRS:
            self.apart.clear()
        ids = [t.id for t in self.splitter.tokenizer.model.tokenize(self.words.get(before, "") + self.words[token])]
        found = self.apart[before, token] = ids == ([token] if before < 0 else [before, token])
        return found

    def count_word(self, word: str) -> int:
        """Tokens of one word as the pre-tokenizer gives it."""
        last, tokens, state, apart = [-1], [0], self.start, self.apart
        for i, byte in enumerate(word, 1):
            ends, state = state[byte]
            for length, token in ends:
                before = last[i - length]
                found = apart.get((before, token))
                if found or found is None and self.stay_apart(before, token):
                    last.append(token)
                    tokens.append(tokens[i - length] + 1)
                    break
        return tokens[-1]

    def count_unit(self, unit: str) -> int:
        """Tokens of a unit; a special string inside it is one token."""
        return sum(
            1 if isinstance(piece, int) else sum(map(self.count_word, self.splitter.words(piece)))
            for piece in self.splitter.pieces(unit)
        )

    def count(self, text: str) -> int:
        return sum(map(self.units.__getitem__, UNIT.findall(text)))

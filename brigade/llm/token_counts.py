"""Token counts of a byte-level BPE vocabulary by a finite-state transducer.

The transducer reads a pre-token byte by byte; every transition is annotated with the
change in the number of tokens, so a text's count is the sum along its path. Its states are
built when first reached. Between pre-tokens it is back in the start state.

A long text is read in chunks. A chunk's effect on any state it may be entered in is short
to state: the part before its first certain boundary is still open, everything after that
no longer depends on the entry. These maps are joined pairwise, in a tree.
"""

import json
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from brigade.llm.byte_pairs import SPLIT, byte_characters

CHUNK = 20_000
WORDS, MOVES = 400_000, 1_500_000  # stretches and transitions that a task remembers
# A visible character before white space: a pre-token always ends here.
BOUNDARY = regex.compile(r"(?<=[\p{L}\p{N}\p{P}])(?=[ \n\t])")


class Transducer:
    """Counts the tokens of single pre-tokens.

    Which token ends a prefix is settled by its neighbour alone: the last token of a prefix
    is the one that forms a stable pair with the last token of what precedes it. So a state
    needs the longest tail that may still grow into a token, with the last token and the
    count at each place inside that tail.
    """

    def __init__(self, model: dict):
        byte = byte_characters()
        raw = lambda s: bytes(byte[c] for c in s)
        self.tokens = {raw(token) for token in model["vocab"] if all(c in byte for c in token)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.order = {(raw(a), raw(b)): n for n, (a, b) in enumerate(pairs)}
        self.fronts = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.begin()

    def begin(self) -> None:
        start = (b"", ((None, 0),))
        self.states, self.number = [start], {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}
        self.stable: dict[tuple[bytes, bytes], bool] = {}

    def is_stable(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both in order of priority gives these two tokens again."""
        if (known := self.stable.get((left, right))) is None:
            parts = [bytes([b]) for b in left + right]
            while len(parts) > 1:
                rank, at = min((self.order.get(pair, len(self.order)), n) for n, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self.order):
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self.stable[left, right] = parts == [left, right]
        return known

    def move(self, state: int, byte: int) -> tuple[int, int]:
        """The next state, and by how much the number of tokens changes."""
        tail, past = self.states[state]
        tail += bytes([byte])
        for at in range(len(tail)):  # the token that now comes last begins here
            last, count = past[at]
            token = tail[at:]
            if token in self.tokens and (last is None or self.is_stable(last, token)):
                break
        else:
            raise ValueError(f"no token ends with {tail!r}")
        change, past = count + 1, (*past, (token, count + 1))
        while tail and tail not in self.fronts:
            tail, past = tail[1:], past[1:]
        new = (tail, tuple((t, n - change) for t, n in past))
        if new not in self.number:
            self.number[new] = len(self.states)
            self.states.append(new)
        self.moves[state << 8 | byte] = out = (self.number[new], change)
        return out

    def count(self, piece: bytes) -> int:
        if len(self.moves) > MOVES:
            self.begin()
        state = total = 0
        for byte in piece:
            state, change = self.moves.get(state << 8 | byte) or self.move(state, byte)
            total += change
        return total


@dataclass(frozen=True)
class Part:
    """What a chunk adds: text open to the left, the tokens between, text open to the right.

    Without a certain boundary the whole chunk is `left` and `right` is None.
    """

    left: str
    tokens: int = 0
    right: str | None = None


class Counter:
    def __init__(self, vocabulary: bytes, split: str = SPLIT):
        whole = json.loads(vocabulary)
        self.transducer, self.split = Transducer(whole["model"]), regex.compile(split)
        special = [regex.escape(t["content"]) for t in whole.get("added_tokens", [])]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}

    def closed(self, text: str) -> int:
        """Tokens of a text between two certain boundaries.

        A pre-token always ends where a space follows a visible character, so the stretches
        between such spaces are counted one by one and the first of them remembered.
        """
        first, *rest = text.split(" ")
        if first[-1:].isspace():
            return self.whole(text)
        counts = list(map(self.known.get, rest))
        new = [word for word, n in zip(rest, counts) if n is None]
        total = self.whole(first)
        for word in new:
            if not word or word[-1].isspace():
                return self.whole(text)
            n = self.whole(" " + word)
            if len(self.known) < WORDS:
                self.known[word] = n
            total += n
        return total + sum(n for n in counts if n is not None)

    def whole(self, text: str) -> int:
        """The same, by the transducer; the string of a special token counts as one."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self.transducer.count(piece.encode()) for part in parts for piece in self.split.findall(part))

    def part(self, text: str) -> Part:
        first = BOUNDARY.search(text)
        if not first:
            return Part(text)
        last = max(text.rfind(c) for c in " \n\t")
        while not BOUNDARY.match(text, last):  # ends at `first` at the latest
            last -= 1
        return Part(text[:first.start()], self.closed(text[first.start():last]), text[last:])

    def join(self, a: Part, b: Part) -> Part:
        if a.right is None:
            return Part(a.left + b.left, b.tokens, b.right)
        if b.right is None:
            return Part(a.left, a.tokens, a.right + b.left)
        return Part(a.left, a.tokens + self.closed(a.right + b.left) + b.tokens, b.right)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        if len(text) <= chunk:
            return self.closed(text)
        parts = [self.part(text[n:n + chunk]) for n in range(0, len(text), chunk)]
        while len(parts) > 1:
            joined = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[len(joined) * 2:]
        only = parts[0]
        return self.closed(only.left) + only.tokens + self.closed(only.right or "")


@lru_cache(maxsize=1)
def _counter(vocabulary: bytes) -> Counter:
    return Counter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_file: str, text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Add `n_tokens` (long) of every whole text, 0 for null and empty texts.

    The vocabulary file is read on the driver and travels with the tasks. An older column
    of that name is replaced; the others stay.
    """
    docs = docs.drop("n_tokens")
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_bytes())

    def each(batches):
        counter = _counter(vocabulary.value)
        for batch in batches:
            counts = [counter.count(t or "", chunk) for t in batch.column(text).to_pylist()]
            yield batch.append_column("n_tokens", pa.array(counts, pa.int64()))

    return docs.mapInArrow(each, T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())]))

"""Credentials in texts, found through a trigram index.

Each rule's regular expression is turned into a Boolean query over trigrams that every match
must contain. A segment of texts is indexed once (trigram to texts), the postings are
intersected, and only the remaining texts are searched with the expression. A rule without
mandatory trigrams searches every text. Segments are independent, so nothing is shuffled.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from brigade.llm.words import LOWER, word_blocks

ALTERNATIVES = 64  # strings tried for one stretch of an expression


@dataclass(frozen=True)
class Rule:
    """Matches of `pattern`, leftmost and non-overlapping; then those whose `group` is too short go."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]+", 16),
)
# Published formats of keys and tokens.
FURTHER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
RULES = BASE_RULES + FURTHER_RULES


def mandatory(pattern: str) -> list[set[str]]:
    """Clauses of strings: every match holds at least one string of each clause."""
    clauses: list[set[str]] = []

    def close(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            clauses.append(strings)

    def walk(nodes) -> set[str] | None:
        """All strings that the nodes match, or None if there are too many."""
        now, exact = {""}, True
        for op, of in nodes:
            name, strings = str(op), None
            if name == "LITERAL":
                strings = {chr(of)}
            elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in of):
                strings = {chr(code) for _, code in of}
            elif name == "SUBPATTERN":
                strings = walk(of[3])
            elif name == "BRANCH":
                kept = len(clauses)
                each = [walk(option) for option in of[1]]
                del clauses[kept:]  # what one option needs is not needed by all
                strings = None if None in each else set().union(*each)
            elif name == "MAX_REPEAT":
                kept = len(clauses)
                inner = walk(of[2])
                if of[0] == 0:
                    del clauses[kept:]
                strings = {""} | inner if inner is not None and of[:2] == (0, 1) else None
            if strings is None or len(now) * len(strings) > ALTERNATIVES:
                close(now)
                now, exact = {""}, False
            else:
                now = {a + b for a, b in product(now, strings)}
        if not exact:
            close(now)
        return now if exact else None

    whole = walk(_parser.parse(pattern))
    if whole is not None:
        close(whole)
    return clauses


def trigrams(string: str) -> set[int]:
    """Codes of the string's trigrams, letters A to Z lower-cased."""
    raw = LOWER[np.frombuffer(string.encode(), dtype=np.uint8)].tolist()
    return {a << 16 | b << 8 | c for a, b, c in zip(raw, raw[1:], raw[2:])}


class Index:
    """Postings of the trigrams that a set of rules asks for."""

    def __init__(self, rules: Iterable[Rule]):
        self.queries = {rule: [[trigrams(s) for s in clause] for clause in mandatory(rule.pattern)] for rule in rules}
        wanted = sorted({t for query in self.queries.values() for clause in query for option in clause for t in option})
        self.slot = np.zeros(1 << 24, dtype=np.uint16)
        self.slot[wanted] = np.arange(1, len(wanted) + 1)
        self.wanted = wanted

    def postings(self, data: np.ndarray, text_at: np.ndarray) -> dict[int, set[int]]:
        raw = LOWER[data].astype(np.uint32)
        slots = self.slot[raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]] if len(raw) > 2 else np.empty(0, np.uint16)
        at = np.flatnonzero(slots)
        text = np.searchsorted(text_at, at, side="right") - 1
        pairs = np.unique(slots[at].astype(np.int64) << 32 | text)
        found: dict[int, set[int]] = {t: set() for t in self.wanted}
        for slot, texts in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist()):
            found[self.wanted[slot - 1]].add(texts)
        return found

    def candidates(self, rule: Rule, postings: dict[int, set[int]], count: int) -> Iterable[int]:
        """Texts that hold all trigrams of one string of every clause; all texts without clauses."""
        left = None
        for clause in self.queries[rule]:
            here = set().union(*(set.intersection(*(postings[t] for t in option)) for option in clause))
            left = here if left is None else left & here
        return range(count) if left is None else sorted(left)


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("value", T.StringType())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add `secrets`: kind, start, end (code points, end exclusive) and value of every match.

    Sorted by start, then by the order of `rules`. Null and empty texts have none ([]).
    Matches of different rules may overlap. Other columns stay; an older `secrets` goes.
    """
    docs = docs.drop("secrets")

    def each(batches):
        index, compiled = Index(rules), [(n, rule, rule.compiled()) for n, rule in enumerate(rules)]
        for batch in batches:
            rows = [[] for _ in range(batch.num_rows)]
            texts = batch.column(text)
            for block in word_blocks(texts):
                own = texts.slice(block.row, len(block)).to_pylist()
                postings = index.postings(block.data, block.text_at)
                for n, rule, pattern in compiled:
                    for k in index.candidates(rule, postings, len(own)):
                        rows[block.row + k] += [
                            (m.start(), n, m.end(), m[0]) for m in pattern.finditer(own[k] or "")
                            if m.end(rule.group) - m.start(rule.group) >= rule.least]
            found = [[{"kind": rules[n].kind, "start": a, "end": b, "value": v} for a, n, b, v in sorted(row)] for row in rows]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
            yield batch.append_column("secrets", pa.array(found, kind))

    return docs.mapInArrow(each, T.StructType([*docs.schema.fields, T.StructField("secrets", SPANS)]))

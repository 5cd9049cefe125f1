"""Byte-level BPE: texts to token ids by a public rank file, and ids back to bytes.

A long text is cut into overlapping chunks. Each chunk is split into pre-tokens on its
own, starting wherever the chunk starts; a split depends only on what follows, so once two
neighbouring chunks share a pre-token boundary they agree from there on. The text is
stitched at that boundary and the pieces between stitches are encoded one by one, so no
encoder call grows with the text. A run without any boundary, such as a very long word,
stays in one piece.
"""

import base64
import json
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from brigade.llm.words import text_slices

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 20_000, 200


def boundaries(pattern, text: str, start: int, stop: int) -> list[int]:
    """Ends of the pre-tokens from `start` on, without those so near to `stop` that the cut may move them."""
    ends = [m.end() for m in pattern.finditer(text, start, stop)]
    return ends if stop >= len(text) else [p for p in ends if p < stop - 1]


def stitched(text: str, pattern, chunk: int = CHUNK, overlap: int = OVERLAP) -> list[str]:
    """The text in pieces that split into the same pre-tokens as the whole.

    They meet at pre-token boundaries after a visible character: white space at the end of
    a piece would be split as at the end of a text.
    """
    pieces, begin = [], 0
    while begin + chunk < len(text):
        middle, more = begin + chunk, overlap
        while True:
            stop = min(middle + more, len(text))
            left = {p for p in boundaries(pattern, text, begin, stop) if p > middle and not text[p - 1].isspace()}
            shared = next((p for p in boundaries(pattern, text, middle, stop) if p in left), None)
            if shared or stop == len(text):
                break
            more *= 4
        if not shared:
            break
        pieces.append(text[begin:shared])
        begin = shared
    return [*pieces, text[begin:]]


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if visible, else the next from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def read_vocabulary(data: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks of the tokens and ids of the special tokens, from a rank file or a JSON vocabulary.

    In a JSON vocabulary the merges must come in the order of their ids, as ids serve as ranks.
    """
    if not data.lstrip().startswith(b"{"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}, {}
    whole, byte = json.loads(data), byte_characters()
    ids = whole["model"]["vocab"]
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in whole["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of this vocabulary do not follow its ids")
    special = {t["content"]: t["id"] for t in whole.get("added_tokens", [])}
    return {bytes(byte[c] for c in token): n for token, n in ids.items() if token not in special}, special


@dataclass(frozen=True)
class Codec:
    """A vocabulary ready for use in a task."""

    encoder: tiktoken.Encoding
    tokens: pa.Array              # the bytes of every id
    pattern: regex.Pattern
    special: regex.Pattern | None

    @classmethod
    @lru_cache(maxsize=2)
    def of(cls, data: bytes, split: str = SPLIT) -> "Codec":
        ranks, special = read_vocabulary(data)
        known = {n: token for token, n in ranks.items()} | {n: text.encode() for text, n in special.items()}
        tokens = pa.array([known.get(n, b"") for n in range(max(known, default=-1) + 1)], pa.large_binary())
        found = regex.compile(f"({'|'.join(map(regex.escape, special))})") if special else None
        return cls(tiktoken.Encoding("vocabulary", pat_str=split, mergeable_ranks=ranks, special_tokens=special),
                   tokens, regex.compile(split), found)

    def encode(self, text: str, chunk: int = CHUNK) -> np.ndarray:
        """The token ids of a whole text; the string of a special token becomes its id."""
        parts = [text]
        if len(text) > chunk:
            parts = [piece for part in (self.special.split(text) if self.special else parts)
                     for piece in stitched(part, self.pattern, chunk)]
        return np.concatenate([self.encoder.encode_to_numpy(part, allowed_special="all") for part in parts]).astype(np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The joined bytes of each list of ids; a null stays null."""
        flat = self.tokens.take(ids.flatten())
        _, ends, data = flat.buffers()
        ends = np.frombuffer(ends, dtype=np.int64)[flat.offset:flat.offset + len(flat) + 1]
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        begins = ends[np.concatenate(([0], np.cumsum(sizes)))]
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(begins), data])
        return pa.compute.if_else(ids.is_valid(), joined.cast(pa.binary()), pa.scalar(None, pa.binary()))


def _token_lists(texts: pa.Array, codec: Codec, chunk: int) -> pa.ListArray:
    ids = [codec.encode(t or "", chunk) for t in texts.to_pylist()]
    ends = np.concatenate(([0], np.cumsum([len(own) for own in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def encode(docs: DataFrame, vocabulary_file: str, text: str = "text", split: str = SPLIT, chunk: int = CHUNK,
           check: str | None = None) -> DataFrame:
    """Add `token_ids` (array<int>) of every whole text; null and empty texts have none ([]).

    The vocabulary, a rank file or a JSON vocabulary, is read on the driver and travels with the
    tasks. Strings that look like special tokens are ordinary text unless the file names them.
    With `check`, a column of that name (binary) holds the bytes that the ids give back. Older columns of
    these names go; others are kept as they are.
    """
    docs = docs.drop("token_ids", *([check] if check else []))
    data = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_bytes())

    def each(batches):
        codec = Codec.of(data.value, split)
        for batch in batches:
            for part in text_slices(batch, text):
                ids = _token_lists(part.column(text), codec, chunk)
                part = part.append_column("token_ids", ids)
                yield part.append_column(check, codec.decode(ids)) if check else part

    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), *([T.StructField(check, T.BinaryType())] if check else [])]
    return docs.mapInArrow(each, T.StructType([*docs.schema.fields, *added]))


def decode(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add `decoded` (binary), the joined bytes of `token_ids`; null ids give null. An older column of that name goes."""
    tokens = tokens.drop("decoded")
    data = tokens.sparkSession.sparkContext.broadcast(Path(vocabulary_file).read_bytes())

    def each(batches):
        codec = Codec.of(data.value)
        for batch in batches:
            yield batch.append_column("decoded", codec.decode(batch.column("token_ids")))

    return tokens.mapInArrow(each, T.StructType([*tokens.schema.fields, T.StructField("decoded", T.BinaryType())]))

import base64
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from brigade.llm.byte_pairs import SPLIT, decode, encode
from brigade.llm.queries import vocabulary
from brigade.llm.token_counts import count_tokens
from tests.llm.conftest import ODD


def mixed(n):
    own = random.Random(3)
    return ["".join(own.choice("ab  'stré漢1.?!\n\t<|> 　 \x1ć😀lmdv") for _ in range(own.randint(0, 90))) for _ in range(n)]


TEXTS = ODD + mixed(400) + ["a<|endoftext|> b", "<|endoftext|>", "<|endoftext|>" * 5_000, "a <|endoftext|> " * 3_000, "it's  they'll\n\n go"]


@pytest.mark.parametrize("chunk", [7, 40, 20_000])
def test_counts_equal_the_library(documents, chunk):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    texts = [t for t in TEXTS if len(t or "") < 10_000 or chunk > 100]
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(documents(texts), vocabulary("byte_bpe_50k.json"), chunk=chunk).collect()}
    assert got == {n + 1: len(library.encode(t or "", add_special_tokens=False).ids) for n, t in enumerate(texts)}


@pytest.mark.parametrize("chunk", [7, 40, 20_000])
def test_ids_equal_the_library_and_give_the_text_back(documents, chunk):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [t for t in TEXTS if len(t or "") < 10_000 or chunk > 100]
    rows = decode(encode(documents(texts), path, chunk=chunk), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"] - 1] or ""
        assert row["token_ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_empty_table(documents):
    assert count_tokens(documents([]), vocabulary("byte_bpe_50k.json")).count() == 0
    assert encode(documents([]), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).count() == 0

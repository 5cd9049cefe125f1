import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from brigade.llm.packing import deal_steps, pack, pack_documents
from brigade.llm.queries import vocabulary
from tests.llm.conftest import ODD


@pytest.mark.parametrize("sizes", [[1], [1024], [1025], [700] * 3, [], [5000, 3, 1, 1], "many"])
def test_windows_are_full_and_hold_every_token_once(sizes):
    own = random.Random(4)
    sizes = [own.choice((1, 30, 200, 600, 1500, 9000)) + own.randrange(300) for _ in range(3000)] if sizes == "many" else sizes
    windows = pack(sizes)
    held = defaultdict(list)
    for length, pieces in windows:
        assert length <= 1024 and length & (length - 1) == 0 and sum(p[2] for p in pieces) == length
        for number, start, size in pieces:
            held[number].append((start, size))
    for number, size in enumerate(sizes):
        end = 0
        for start, piece in sorted(held[number]):
            assert start == end and piece > 0
            end += piece
        assert end == size
    if len(sizes) > 1000:
        short = [n for n, size in enumerate(sizes) if size <= 1024]
        assert sum(len(held[n]) > 1 for n in short) < 0.3 * len(short)


def test_steps_have_one_length_and_even_work():
    own = random.Random(5)
    windows = pack([own.randint(1, 1500) for _ in range(4000)])
    steps = defaultdict(list)
    for step, window in zip(deal_steps(windows), windows):
        steps[step].append(window)
    work = defaultdict(list)
    for own in steps.values():
        assert len({length for length, _ in own}) == 1 and sum(length for length, _ in own) <= 65_536
        work[own[0][0]].append(sum(p[2] ** 2 for _, pieces in own for p in pieces))
    assert sorted(steps) == list(range(len(steps)))
    assert max(work[1024]) < 1.1 * min(work[1024])


@pytest.mark.parametrize("pool", [500, 2_000_000])
def test_pieces_give_the_library_ids_again(documents, prose, pool):
    texts = ["a<|endoftext|> b", "<|endoftext|>" * 3, prose(1500, 1), prose(9000, 2), *(prose(n, n) for n in range(1, 200, 7)), *ODD]
    docs = documents(texts, [*range(1, len(texts)), None]).withColumnRenamed("source", "length")
    rows = pack_documents(docs.repartition(3), vocabulary("byte_bpe_50k.json"), pool=pool).collect()
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert len(ids) == r["length"]
        pieces[r["doc_id"]].append((r["start"], r["doc_tokens"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"], r["window"], r["step_id"]))
    for n, text in enumerate(texts, 1):
        own = sorted(pieces[n if n < len(texts) else None])
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [i for _, _, ids in own for i in ids] == expected and {total for _, total, _ in own} == {len(expected)}
        assert [start for start, _, _ in own] == np.cumsum([0, *(len(ids) for _, _, ids in own)]).tolist()[:-1]
    for own in sequences.values():
        offsets, lengths, window, step = zip(*sorted(own))
        assert list(offsets) == np.cumsum([0, *lengths]).tolist()[:-1] and set(window) == {sum(lengths)} and len(set(step)) == 1


def test_empty_table(documents):
    assert pack_documents(documents([]), vocabulary("byte_bpe_50k.json")).count() == 0

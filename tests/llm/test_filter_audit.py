"""Texts are made up for the test."""

import random
import re
from collections import Counter
from itertools import permutations

from brigade.llm import filter_audit
from brigade.llm.filter_audit import audit_filters, count_words
from brigade.llm.words import IS_SPACE
from tests.llm.conftest import ODD


def fails(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, bad in zip("ABCD", (
        len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search(r"[#$%&*|]", text))) if bad}


def expected(rows, labels):
    """Every order applied to every document, one after the other."""
    sets = []
    for n, text, lang in rows:
        later = any(n is not None and m is not None and m < n and (t or "") == (text or "") for m, t, _ in rows)
        sets.append((n, lang or "", fails(text) | ({"E"} if later else set())))
    out, shares = {}, Counter()
    for part in {p for _, p, _ in sets}:
        for order in permutations("ABCDE"):
            left = [(n, own) for n, p, own in sets if p == part]
            for step, name in enumerate(order, 1):
                gone = [(n, own) for n, own in left if name in own]
                left = [(n, own) for n, own in left if name not in own]
                failing = [own for _, p, own in sets if p == part and name in own]
                shares[part, name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(len(own) == 1 for own in failing),
                    sum(labels.get(n, (0, 0))[0] == 1 for n, _ in gone), sum(labels.get(n, (0, 0))[1] == 1 for n, _ in gone))
    return {key: (*values, shares[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def test_counts_equal_those_of_every_order_run_in_turn(spark, prose):
    own = random.Random(1)
    texts = [prose(own.choice((20, 99, 100, 130)), n) for n in range(40)]
    texts += [f"{t} # {t}" for t in texts[:9]] + [t.upper() for t in texts[5:15]] + texts[:12] + ["A" + "b" * 9, "A" + "b" * 8] + ODD
    rows = [(n, t, own.choice(("en", "de", "", None))) for n, t in enumerate(texts)] + [(None, texts[0], "en"), (3, texts[3], "en")]
    own.shuffle(rows)
    labels = {n: (own.choice((0, 1, None)), own.choice((0, 1, None))) for n in range(0, len(texts), 2)}
    docs = spark.createDataFrame([(*r, 1, "own") for r in rows], "doc_id long, text string, lang string, mask int, part string")
    known = spark.createDataFrame([(n, *v) for n, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = audit_filters(docs, known).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found} == expected(rows, labels)
    assert len(found) == 3 * 120 * 5


def test_empty_tables(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(documents([]), labels).count() == 0
    assert {r["good_lost"] for r in audit_filters(documents(["a"]), labels).collect()} == {0}


def test_words_of_a_long_text(monkeypatch):
    monkeypatch.setattr(filter_audit, "PIECE", 7)
    text = bytes(random.Random(2).choices(range(256), k=5000)) + b" end end\x0b"
    words = bytes(32 if IS_SPACE[b] else b for b in text).split(b" ")
    assert count_words(text) == (len([w for w in words if w]), len({w for w in words if w}))
    assert count_words(b"") == (0, 0)

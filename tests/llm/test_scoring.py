"""Classifiers and rules, judged on texts that they were not fitted on."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from brigade.llm import likelihood
from brigade.llm.likelihood import score_texts
from brigade.llm.rule_ensemble import score_quality
from brigade.llm.toxicity import score_toxicity, train
from tests.llm.conftest import ODD


def corpus(prose, mark, n=400):
    """Every fourth text is changed by `mark`; the first half carries labels."""
    texts = [mark(prose(60, s), s) if s % 4 == 0 else prose(60, s) for s in range(1, n + 1)]
    return texts, [(s, int(s % 4 == 0)) for s in range(1, n // 2 + 1)]


def test_toxic_texts_are_found_among_unseen_ones(spark, documents, prose):
    # "zzrude" and its like are made up for this test
    texts, known = corpus(prose, lambda t, s: t + " " + " ".join(random.Random(s).choices(["zzrude", "zzrudest", "zzfoul", "zzvile"], k=3)))
    docs, labels = documents(texts + ODD), spark.createDataFrame(known, "doc_id long, toxic int")
    rows = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, train(docs, labels)).collect()}
    assert len(rows) == len(texts) + len(ODD)
    right = [(rows[s] >= 0.5) == (s % 4 == 0) for s in range(201, 401)]
    assert np.mean(right) > 0.95
    assert all(0 <= score <= 1 for score in rows.values()) and all(rows[n] < 0.5 for n in range(401, 401 + len(ODD)))


def test_toxicity_without_rows_or_labels(spark, documents):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    docs = documents(["some words", None])
    assert all(r["toxicity"] < 0.5 for r in score_toxicity(docs, train(docs, labels)).collect())
    assert score_toxicity(documents([]), train(documents([]), labels)).count() == 0


def test_rules_tell_good_texts_from_junk(spark, documents, prose):
    texts, known = corpus(prose, lambda t, s: t.upper() if s % 8 else " ".join([t.split()[0]] * 60))
    labels = spark.createDataFrame([(s, 1 - bad) for s, bad in known], "doc_id long, label int")
    rows = {r["doc_id"]: r["quality"] for r in score_quality(documents(texts + ODD), labels).collect()}
    assert np.mean([(rows[s] >= 0.5) == (s % 4 != 0) for s in range(201, 401)]) > 0.95
    assert len(rows) == len(texts) + len(ODD)
    none = score_quality(documents(["a b", None]), labels.limit(0)).collect()
    assert [r["quality"] for r in none] == [0.5, 0.5]
    assert score_quality(documents([]), labels).count() == 0


def measured(text):
    words = [(m.start(), m[0]) for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")]
    only = [w for _, w in words]
    windows = [tuple(only[n:n + 3]) for n in range(len(only) - 2)]
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    covered = {n + k for n, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(windows) < 2000 else None
    return len(only), sum(map(len, only)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(only) if covered is None else len(covered)


def test_measures_and_likelihood(spark, documents, prose):
    texts, known = corpus(prose, lambda t, s: re.sub(" ", "%% ", t))
    odd = [*ODD, "a b c a b c\nx #1\nx #1\n \n", "a a a a", "é é é <&>"]
    good = spark.createDataFrame([(s,) for s, bad in known if not bad], "doc_id long")
    rows = {r["doc_id"]: r for r in score_texts(documents(texts + odd), good, least=-0.3).collect()}
    for n, text in enumerate(texts[:8] + odd, 1):
        row = rows[n if n <= 8 else len(texts) + n - 8]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == measured(text)
    bad, fine = ([rows[s]["likelihood_ratio"] for s in range(201, 401) if (s % 4 == 0) == kind] for kind in (True, False))
    assert np.mean(bad) < np.mean(fine)
    assert score_texts(documents([]), good).count() == 0
    assert all(r["likely"] for r in score_texts(documents(["a b", None]), good.where(F.lit(False))).collect())


def test_every_word_and_pair_has_a_ratio_of_its_own(spark, documents, prose):
    texts = [prose(80, s) + " " + " ".join(random.Random(s).choices(["one", "two", "three"], k=20)) for s in range(300)]
    good = spark.createDataFrame([(n,) for n in range(1, 301) if n % 3 == 0], "doc_id long")
    own = [Counter([*(words := t.split()), *zip(words, words[1:])]) for t in texts]
    whole, liked = sum(own, Counter()), sum((c for n, c in enumerate(own, 1) if n % 3 == 0), Counter())
    docs = documents([*texts, texts[0]], [*range(1, 301), 1])  # the first row stands twice
    whole.update(own[0])
    share = liked.total() / whole.total()
    plain = [sum(k * math.log((liked[g] + 5) / (whole[g] * share + 5)) for g, k in c.items()) / c.total() for c in own]
    for sizes in ({}, {"most_common": 100, "part_grams": 2_000}, {"most_common": 0}):
        rows = score_texts(docs, good, **sizes).collect()
        assert len(rows) == 301
        assert np.allclose([r["likelihood_ratio"] for r in rows], [plain[r["doc_id"] - 1] for r in rows], rtol=0, atol=1e-6)


def test_all_trusted_texts_count(spark):
    docs = spark.range(20_050).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    # with the whole corpus trusted, no word is more frequent in trusted texts
    assert score_texts(docs, docs).where("likelihood_ratio <> 0").count() == 0


def test_rare_words_are_counted_in_turns(documents, prose, monkeypatch):
    stored, store = [], likelihood.materialize
    monkeypatch.setattr(likelihood, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    docs = documents([prose(300, n) for n in range(20)])
    score_texts(docs, docs.where("doc_id < 4"))
    dealt = [df.agg(F.sum("rare_n")).first()[0] for df in stored if "rare_n" in df.columns]
    assert len(dealt) > 1 and max(dealt) < 0.6 * sum(dealt)

"""Phrases against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from statusflow.llm import phrases

DOCS = "lang string, text string, words int, n int, code string"


def expected(rows, top):
    totals, counts = Counter(), {}
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= 30}
        scored = []
        for p, a in candidates.items():
            around = [
                q for q in candidates
                if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            ]
            if any(100 * candidates[q] >= 80 * a for q in around):
                continue
            score, cut = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["new", "York", "é", "city", "of", "THE", "a", "中文", " x", "rare"]
    texts = []
    for _ in range(300):
        parts = [rng.choices(words, [9, 5, 5, 4, 9, 9, 3, 2, 2, 0.1])[0] + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "\v", "?! "]) for _ in range(40)]
        texts.append("".join(parts) + rng.choice(["new york city hall", "once upon a time", ""]))
    out = [(rng.choice(["en", "de", None, "und", ""]), text, 1, 2, "c") for text in texts]
    return [*out, ("en", None, 1, 2, "c"), ("xx", "", 1, 2, "c"), ("xx", "a b", 1, 2, "c"), ("en", "word " * 5000, 1, 2, "c"), out[0]]


@pytest.mark.parametrize("shard, top", [(8_000_000, 2000), (3000, 2000), (3000, 7)])
def test_phrases_equal_plain_counting(spark, rows, monkeypatch, shard, top):
    monkeypatch.setattr(phrases, "SHARD", shard)
    monkeypatch.setattr(phrases, "TOP", top)
    got = phrases.collocations(spark.createDataFrame(rows, DOCS).repartition(3))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, top)


def test_filter_holds_frequent_phrases(spark):
    codes = np.random.default_rng(1).integers(-(2**63), 2**63, (500, 2))
    table = spark.createDataFrame([(row.tolist(),) for row in codes[:250]], "words array<long>")
    bits = np.frombuffer(phrases.phrase_filter(table), np.uint8)
    found = phrases.passes(bits, list(codes.view(np.uint64).T))
    assert found[:250].all() and not found[250:].any()


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert phrases.collocations(spark.createDataFrame([("en", None, 1, 1, "")], DOCS)).collect() == []

"""Spelling variants against a plain search over all pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from statusflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(rows, share):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{doc_id}:{run}".encode())
            if share and code % share == 0:
                run = run[: code % len(run)] + run[code % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * counts[w]:
            forms[w] = best
    out = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        form = forms.get(w)
        out.add((w, form, root, n, len(near[w]), counts.get(form)))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abé×", k=rng.randint(6, 10))) for _ in range(150)]
    words += ["aaaaaaaa", "aaaaaaa", "aaaaaaaaa", "abababab", "babababa", "l" * 3000, "l" * 3001, "Wonderful", "wonderfull"]
    weights = [rng.choice([1, 1, 3, 40, 900]) for _ in words]
    texts = ["; ".join(rng.choices(words, weights, k=400)) for _ in range(30)]
    texts += [None, "", "short words only", "İstanbul KÉCOLIERS ÉCOLIERS 中wonderful中", texts[3]]
    return [(i, t, "clash", 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("share", [0, 31, 3])
def test_variants_equal_plain_search(spark, rows, share):
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int").repartition(3)
    got = [tuple(r) for r in spelling.spelling_variants(docs, share).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, share)


def test_large_groups_are_split(spark, rows, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 4)
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    assert {tuple(r) for r in spelling.spelling_variants(docs, 3).collect()} == expected(rows, 3)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(docs).collect() == []
    alone = spark.createDataFrame([(None, "different different")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.spelling_variants(alone).collect()] == [("different", None, "different", 2, 0, None)]

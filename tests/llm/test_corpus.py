"""Corpus operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from statusflow.llm import (
    lattice,
    line_crf,
    minhash,
    mixing,
    packing,
    passages,
    quality_rules,
    token_files,
    url_filters,
    warc,
)
from statusflow.llm.components import connected_components
from statusflow.llm.tokens import WordEncoder, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, size int, row string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeou", k=rng.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, a very long text, empty and NULL values and
    columns named like those the operators use."""
    rng = random.Random(3)
    base = [prose(rng, n) for n in (40, 80, 120, 300)]
    near = base[3].split(" ")
    near[5] = "changed"
    shared = prose(rng, 60)
    texts = [
        *base, base[1], base[1].upper(), " ".join(near), "", None, "  \n\t", "one", "a" * 700,
        f"x {shared} y", f"{base[0]}\n{shared}", prose(rng, 20_000), "é ß  z\n a", "one",
    ]
    texts += [prose(rng, rng.randint(1, 200)) for _ in range(40)]
    out = [(i, t, None, rng.choice(["a", "b", None]), 1, "r") for i, t in enumerate(texts)]
    return [*out, (None, "no id", None, "a", None, None), out[4]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_mix_reaches_its_targets(spark, docs):
    rows = docs.selectExpr("source", "1L as size", "doc_id as tie")
    for got in (mixing.with_copies(rows).collect(), mixing.with_copies(rows).collect()):
        taken = Counter()
        for r in got:
            taken[r.source] += r.copies
            assert 0 <= r.copies <= 3
        assert all(abs(taken[r.source] - r.target) <= 1 for r in got)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_rule_figures(spark, docs, rows):
    got = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    for doc_id, text, *_ in rows:
        words = WORDS.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_repeat_words, r.n_dup_lines) == (len(again), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall("[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_rules_reject_whatever_their_order(spark):
    """Made-up texts, each against one rule at most."""
    plain = "some plain words that say nothing at all but are long enough for the rules "
    numbered = " ".join(f"word{i}x" for i in range(30))
    texts = {
        plain + numbered: True,
        (plain + numbered).upper(): False,
        plain + numbered + " # * $ % & |": False,
        plain + " ".join(str(10**9 + i) for i in range(30)): False,
        "\n".join(["a b c", "d e f", plain, *["a b c", "d e f"] * 4]): False,
        "too short": False,
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rules in (quality_rules.standard_rules(), quality_rules.standard_rules()[::-1]):
        got = {r.doc_id: r.kept for r in quality_rules.judged(df, rules).collect()}
        assert [got[i] for i in range(len(texts))] == list(texts.values())
    assert all(r.kept == (not r.base_failed) for r in quality_rules.judged(df, rules[:1], sample=0).where("doc_id in (0, 1, 5)").collect())


def test_repeated_words_within_a_text(spark):
    text = " ".join(["a b c d e f g h i"] * 3 + ["x"])
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert quality_rules.text_figures(df).first().n_repeat_words == 27


def test_passages_are_removed_as_by_brute_force(spark, docs, rows):
    data = [(t or "").encode() for _, t, *_ in rows]
    often = Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    want = Counter()
    for (doc_id, *_), x in zip(rows, data):
        gone = np.zeros(len(x) + 1, bool)
        for i in range(len(x) - 199):
            if often[x[i : i + 200]] > 1:
                gone[i : i + 200] = True
        rest = bytes(b for b, g in zip(x, gone) if not g)
        runs = int(np.count_nonzero(np.diff(gone.astype(int)) == 1) + gone[0])
        want[doc_id, len(x), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest()] += 1
    names = ["row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    # with 1, every file is split to the end; with 700, all but short texts are in parts
    for most, part in ((passages.TOGETHER, passages.PART), (1, 700)):
        got = passages.without_repeats(docs, most, part)
        assert Counter(map(tuple, got.select(*names).collect())) == want


def test_a_long_passage_in_different_surroundings(spark):
    """Made-up texts with a passage of many segments, whole, cut short or twice in a row."""
    rng = random.Random(8)
    passage = prose(rng, 400)
    parts = [passage, passage, passage[:1200], passage[700:], passage * 2, passage[300:900] + passage[1000:]]
    texts = [f"{prose(rng, 50)}{part}{prose(rng, 50)}" for part in parts]
    texts += ["z" * 5000, "ab" * 3000]
    often = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = {}
    for doc_id, t in enumerate(texts):
        gone = sorted({j for i in range(len(t) - 199) if often[t[i : i + 200]] > 1 for j in range(i, i + 200)})
        want[doc_id] = (len(gone), sum(b - a > 1 for a, b in zip([-2, *gone], gone)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for part in (passages.PART, 333):
        got = passages.without_repeats(df, part=part).select("row.doc_id", "n_removed", "n_spans").collect()
        assert {r.doc_id: (r.n_removed, r.n_spans) for r in got} == want


def test_a_very_long_text_takes_little_memory():
    """Filing 30 million made-up bytes takes less than 15 bytes for each, the text included."""
    text = pa.array([np.random.default_rng(4).integers(97, 123, 30_000_000, np.uint8).tobytes().decode()])
    batch = pa.RecordBatch.from_arrays([text, pa.array([1])], ["text", "text_key"])
    tracemalloc.start()
    n = sum(len(x) for x in passages._file(iter([batch]), passages.PART))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n > 100_000 and peak < 15 * 30_000_000


def test_a_phrase_said_over_and_over_is_few_rows(spark):
    """Made-up texts of one phrase: the rows grow with the phrases, not with their repeats."""
    texts = ["so it goes " * 3000, f"{'so it goes ' * 400}{prose(random.Random(6), 100)}", "la" * 120]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([1, 2, 3])], ["text", "text_key"])
    assert sum(len(x) for x in passages._file(iter([batch]), passages.PART)) < 30
    often = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = {
        doc_id: len({j for i in range(len(t) - 199) if often[t[i : i + 200]] > 1 for j in range(i, i + 200)})
        for doc_id, t in enumerate(texts)
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = passages.without_repeats(df).select("row.doc_id", "n_removed").collect()
    assert {r.doc_id: r.n_removed for r in got} == want


def test_a_common_line_between_different_texts(spark):
    """Made-up texts that share a line of 120 or 190 bytes, and some of them more."""
    rng = random.Random(5)
    lines = [prose(rng, 60)[:n] for n in (120, 190)]
    sides = [prose(rng, 60) for _ in range(12)]
    texts = [f"{rng.choice(sides)}\n{rng.choice(lines)}\n{rng.choice(sides)}" for _ in range(60)]
    often = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    want = {}
    for doc_id, t in enumerate(texts):
        gone = {j for i in range(len(t) - 199) if often[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        want[doc_id] = len(gone)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for most in (passages.TOGETHER, 20, 2):
        got = passages.without_repeats(df, most).select("row.doc_id", "n_removed").collect()
        assert {r.doc_id: r.n_removed for r in got} == want
    assert passages.remove_passages(df).columns == df.columns
    assert passages.without_repeats(df.limit(0)).count() == 0


def test_near_duplicates_as_by_brute_force(spark, docs, rows):
    def shingles(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc_id, *_), g in zip(rows, group):
        if doc_id is not None:
            least[g] = min(doc_id, least.get(g, doc_id))
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect())
    assert got == Counter((d[0], len(s), least.get(g)) for d, s, g in zip(rows, sets, group))
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Made-up rows: copies, a repeated row, one id with two texts, and texts without words."""
    a, b = "one two three four five six", "other words stand in this text"
    rows = [(1, a), (1, a), (2, a.upper()), (1, b), (3, b), (4, None), (5, ""), (None, "x y"), (None, "x y")]
    df = spark.createDataFrame([(*r, "s", 0) for r in rows], "doc_id int, text string, id string, code int")
    got = minhash.drop_near_duplicates(df)
    assert got.schema == df.schema
    want = [(1, a), (1, b), (4, None), (5, ""), (None, "x y")]
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(want)


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 12, 9)) for _ in range(60)]
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    pairs = [(i, j) for i in range(60) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]

    def groups(edges):
        group = list(range(60))
        for i, j in edges:
            group = [group[i] if g == group[j] else g for g in group]
        return {frozenset(k for k in range(60) if group[k] == g) for g in group}

    assert groups(minhash.links(np.concatenate(sets), starts, 85)) == groups(pairs)


def test_links_are_fewer_than_sets():
    """Made-up sets of which each is like its neighbours and unlike those further away."""
    sets = [np.arange(i, i + 100) for i in range(200)]
    found = minhash.links(np.concatenate(sets), np.arange(200) * 100, 85)
    group = list(range(200))
    for i, j in found:
        group = [group[i] if g == group[j] else g for g in group]
    assert len(set(group)) == 1 and len(found) < 200


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (60, 61)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 60: 60, 61: 60}


def test_embedding_links_as_by_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = [(c + 0.2 * rng.normal(size=16)).tolist() for c in centres for _ in range(8)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 8, vectors[0]]
    data = list(enumerate([*vectors, *odd]))
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in data if i < 160 or i == 166}
    links = {i: sum(float(a @ b) >= 0.9 for j, b in unit.items() if j != i) for i, a in unit.items()}
    got = {r.vec_id: r for r in lattice.linked_vectors(df).collect()}
    assert len(got) == len(data)
    found, all_ = sum(r.n_links for r in got.values()), sum(links.values())
    assert 0.9 * all_ <= found <= all_
    assert all(got[i].n_links == 0 and got[i].kept for i in range(160, 166))


def test_token_ids_and_files(spark, docs, rows, tmp_path):
    encoder = WordEncoder(tokenizer_file())
    ids = {}
    for doc_id, text, *_ in rows:
        plain = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain
        ids[doc_id] = np.array([*plain, 2], "<u4").tobytes()
    files = token_files.write_token_files(docs, str(tmp_path), tokenizer_file())
    got = token_files.read_token_files(files).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    start = 0
    for r in got:
        assert (r.start, r.ids_crc32) == (start, zlib.crc32(ids[r.doc_id]))
        start += r.n_tokens


def test_a_word_is_encoded_once_whatever_stands_beside_it(monkeypatch):
    """Made-up texts of odd pieces have the ids of plain encoding; words come before marks,
    line breaks and spaces, and go to the tokenizer once."""
    encoder = WordEncoder(tokenizer_file())
    encode = encoder._encode
    rng = random.Random(9)
    pieces = ["a", "é", "'s", "'", ".", ",", "**", "1", " ", " ", " word", "  ", "\n", "\n\n", "\t", "<|endoftext|>", "日本"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(5000)]
    assert encoder.encode([*texts, None]) == encode([*texts, ""])
    words = ["".join(rng.choices("bcdfg", k=12)) for _ in range(200)]
    texts = [" ".join(f"{w}{rng.choice(['', '.', ',', '?'])}" for w in rng.sample(words, 200)) for _ in range(20)]
    want, sent = encode(texts), []
    monkeypatch.setattr(encoder, "_encode", lambda x: sent.extend(x) or encode(x))
    assert encoder.encode(texts) == want
    assert sum(map(len, sent)) < 20 * 13 + 200 * 15


def test_white_space_of_any_kind_leaves_words_to_be_kept(monkeypatch):
    """Made-up texts with runs of white space have the ids of plain encoding, also after
    words had to go, and their words go to the tokenizer once for each kind of white space."""
    encoder = WordEncoder(tokenizer_file())
    encode = encoder._encode
    rng = random.Random(3)
    spaces = [" ", "  ", "\t", " \n", "\n\n "]
    words = ["".join(rng.choices("bcdfgé", k=12)) for _ in range(100)]
    texts = ["".join(rng.choice(words) + rng.choice(spaces) for _ in range(500)) for _ in range(40)]
    want, sent = encode(texts), []
    monkeypatch.setattr(encoder, "_encode", lambda x: sent.extend(x) or encode(x))
    assert encoder.encode(texts) == want
    assert sum(map(len, sent)) < len(texts) * 13 + len(words) * len(spaces) * 16
    monkeypatch.setattr("statusflow.llm.tokens.KEPT", 50)
    odd = ["\xa0", "\u3000", "\u2003", "\x85", "\x1c", "\r\n", "\n", " ", "é", "a", "1", "'s", ".", "日"]
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 12))) for _ in range(5000)]
    for at in range(0, len(texts), 500):
        assert encoder.encode(texts[at : at + 500]) == encode(texts[at : at + 500])


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packed_ids_unpack(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype("<u4")
    assert (token_files.unpack(token_files.pack(ids, bits), bits, 1000) == ids).all()


def test_packing_places_every_piece_once(spark, docs):
    got = packing.packed_documents(docs, tokenizer_file()).collect()
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / packing.SEQUENCE + 1
    assert packing.packed_documents(docs.limit(0), tokenizer_file()).count() == 0


@pytest.mark.parametrize("unit", [1, 7])
def test_evolution_saves_sequences_over_best_fit(unit):
    """Three pieces fill a sequence; with lengths of a multiple of 7, none is exactly full."""
    rng = random.Random(60)
    capacity = 1024 // unit
    lengths = []
    for _ in range(20):
        a, b = (rng.randint(capacity // 4 + 1, capacity * 3 // 8) for _ in range(2))
        lengths += [unit * a, unit * b, unit * (capacity - a - b)]
    start = packing.best_fit(lengths, list(range(60)), packing.Bins(), 1024)
    for seed in range(5):
        bins = packing.evolved(lengths, [], seed, 1024).members
        assert sorted(i for x in bins for i in x) == list(range(60))
        assert all(sum(lengths[i] for i in x) <= 1024 for x in bins)
        assert len(bins) < len(start)


def test_archives_give_pages_back(spark, tmp_path):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "u", None), (4, "u", ""), (None, "u", "x"), (5, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, str(tmp_path))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if i in (1, 2, 5)} == {
        1: ("revisit", 5), 2: ("revisit", 5), 5: ("response", None)
    }
    assert got[1].payload_bytes == len(page.encode()) and bytes(got[5].payload).decode() == page
    for page_id, _, html in rows:
        r, payload = got[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert warc.read_records(index.where("page_id = 3")).count() == 1
    assert warc.read_records(index.limit(0)).count() == 0


def test_many_tasks_read_many_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 2000)
    pages = spark.range(200).selectExpr("id as page_id", "'u' as url", "sha2(string(id), 512) as html")
    index = warc.write_archives(pages, str(tmp_path))
    records = warc.read_records(index)
    tasks = records.rdd.getNumPartitions()
    assert tasks >= index.agg({"length": "sum"}).first()[0] // 2000
    assert records.where("payload_digest = sha1(payload)").count() == 200


def test_lists_in_force_at_the_fetch(spark):
    day = lambda n: datetime(2025, 1, n)
    entries = [("ads", "b.com", True, day(2)), ("ads", "b.com", False, day(4)), ("spam", "A.b.com", True, day(3)), (None, "b.com", True, day(1))]
    captures = [(i, u, day(n)) for i, (u, n) in enumerate([("http://a.b.com/x", 1), ("http://a.b.com", 2), ("http://A.B.com:80/", 3), ("http://a.b.com", 4), ("http://xb.com", 3), ("no url", 3)])]
    captures += [(6, None, day(3)), (7, "http://b.com", None)]
    got = url_filters.filtered_captures(
        spark.createDataFrame(captures, "id int, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, domain string, listed boolean, at timestamp"),
    )
    want = {0: [], 1: ["ads"], 2: ["ads", "spam"], 3: ["spam"], 4: [], 5: [], 6: [], 7: []}
    assert {r.id: r.lists for r in got.collect()} == want


def test_hosts_of_irregular_urls_are_listed(spark):
    """Made-up addresses of listed hosts, many of them against the rules for URLs."""
    urls = {
        "http://my_site.example.com/x": "my_site.example.com",
        "http://ads.example.com/a|b": "ads.example.com",
        "http://ads.example.com/a b": "ads.example.com",
        " http://ads.example.com ": "ads.example.com",
        "http://ads.example.com/100%": "ads.example.com",
        "http://ads.example.com?a[]={x}": "ads.example.com",
        "http://ads.example.com#a@b.org": "ads.example.com",
        "HTTPS://me:p@ss@Ads.Example.com.:8080/@x": "ads.example.com",
        "//ads.example.com\\x": "ads.example.com",
        "http://münchen.de/": "münchen.de",
        "http://[2001:DB8::1]:80/|": "[2001:db8::1]",
        "http:///x": None,
        "ads.example.com/x": None,
    }
    at = datetime(2025, 1, 1)
    domains = ["example.com", "münchen.de", "[2001:db8::1]"]
    got = url_filters.filtered_captures(
        spark.createDataFrame([(u, at) for u in urls], "url string, fetched_at timestamp"),
        spark.createDataFrame([("ads", d, True, at) for d in domains], "list string, domain string, listed boolean, at timestamp"),
    ).collect()
    assert {r.url: r.host for r in got} == urls
    assert all(r.blocked == (r.host is not None) for r in got)


def test_very_long_hosts_are_listed(spark):
    """Made-up hosts longer than any valid name, under a listed domain, listed themselves or not listed."""
    at = datetime(2025, 1, 1)
    hosts = {"a" * 300 + ".b.com": ["ads"], "a." * 100_000 + "b.com": ["ads"], "c" * 300: ["spam"], "a." * 200 + "xb.com": [], "com": []}
    got = url_filters.filtered_captures(
        spark.createDataFrame([(f"http://{h}/", at) for h in hosts], "url string, fetched_at timestamp"),
        spark.createDataFrame([("ads", "b.com", True, at), ("spam", "c" * 300, True, at)], "list string, domain string, listed boolean, at timestamp"),
    )
    assert {r.host: r.lists for r in got.collect()} == hosts


def test_quality_on_documents_held_out(spark, sf01):
    scores = line_crf.score_quality(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    held = scores.where("held_out").join(labels, "doc_id").collect()
    for label, least in ((0, 0.8), (1, 0.95)):
        own = [r.predicted == label for r in held if r.quality == label]
        assert sum(own) >= least * len(own)


def test_marginals_as_by_enumeration():
    """The probability of each line to be good, summed over all labellings of short chains."""
    rng = np.random.default_rng(4)
    field = line_crf.Field(3)
    field.pairs = rng.normal(size=(2, 2))
    lengths = np.array([1, 3, 5])
    evidence = rng.normal(size=(3, 5))
    got, _ = field.marginals(evidence, lengths)
    for row, n in enumerate(lengths):
        total, good = 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=int(n)):
            steps = sum(field.pairs[a, b] for a, b in zip(labels, labels[1:]))
            weight = np.exp(evidence[row, :n] @ labels + steps)
            total, good = total + weight, good + weight * np.array(labels)
        assert np.allclose(got[row, :n], good / total)


def test_training_takes_one_row_of_an_id_and_a_bounded_stretch(spark, monkeypatch):
    """Made-up documents: one with very many lines, one whose rows repeat."""
    seen = []
    monkeypatch.setattr(line_crf, "trained", seen.extend)
    texts = [(1, "line\n" * 5000), (2, "a\nb"), (2, "a\nb"), (3, "no label"), (None, "x")]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 1), (4, 1), (None, 1)], "doc_id int, quality int")
    line_crf.fit(docs, labels)
    assert [(len(lines), quality) for lines, quality in seen] == [(line_crf.LONGEST, 0), (2, 1)]


def test_quality_of_odd_texts(docs):
    field = line_crf.trained([(line_crf.line_features([t])[0], q) for t, q in (("good text", 1), ("### $$$", 0), ("", 0))])
    got = line_crf.scored(docs, field).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    assert line_crf.good_documents(docs, field).columns == docs.columns

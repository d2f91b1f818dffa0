"""Corpus operators against brute force, exact round trips and held-out labels."""

import collections
import hashlib
import io
import os
import random
import re
import textwrap
import time
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cobasket.llm import jobs
from cobasket.llm.byte_bpe import SLICE_CHARS, SPLIT_PATTERN, ByteBpe, encode_documents, encoded_digests, encoded_slices, read_ranks, sentencepiece_model
from cobasket.llm.decontamination import contamination, drop_contaminated
from cobasket.llm.jaccard_join import BINS, drop_near_copies, link_group, may_have_partner, near_copies, sketch
from cobasket.llm.licenses import SENTENCES, TEXTS, find_licenses, scan_licenses
from cobasket.llm.personal_data import Span, find_spans, fit_span_model, format_features, mark_spans, redact, strict_spans, untouched, without_overlap
from cobasket.llm.boosting import CalibratedTrees
from cobasket.llm.quality_rules import judge_documents, keep_good_documents, robust_distances, text_counts
from cobasket.llm.shingles import shingle_sets
from cobasket.llm.toxicity import fit_toxicity
from cobasket.llm.url_rules import SECTION_RULES, Rule, build_trie, judge_urls, longest_match
from cobasket.llm.warc_archives import Member, directory, local_entry, read_archives, read_directory, write_archives

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NEVER = CalibratedTrees()  # a model that adds no span


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, small):
    """The small documents with columns whose names the operators use themselves."""
    table = spark.read.parquet(f"{small}/documents.parquet")
    return table.withColumns({c: F.lit(1) for c in ("key", "n_words", "spans", "distance", "start", "component_id")})


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def test_contamination_equals_brute_force(spark, docs, texts):
    item = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    benchmark = spark.createDataFrame([(1, item), (2, "short Item"), (3, None), (4, "")], "item_id long, text string")
    # Made-up documents around the items.
    more = {-1: item.upper(), -2: "x " + item[4:] + " y", -3: "a short item, a short item", -4: None, -5: "short", -6: "One two " * 30}
    extra = spark.createDataFrame(list(more.items()), "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(extra)
    windows = {}
    for r in benchmark.collect():
        words = PLAIN.findall((r["text"] or "").translate(LOWER))
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(r["item_id"]))
    want = {}
    for doc_id, text in (texts | more).items():
        words = PLAIN.findall((text or "").translate(LOWER))
        hit, items = set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        want[doc_id] = (len(words), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(words))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in contamination(rows, benchmark).collect()}
    assert got == want and got[-3][1] == 4


def test_texts_of_one_word_are_compared_in_time(spark):
    item = spark.createDataFrame([("i", "la " * 20_000)], "item_id string, text string")
    docs = spark.createDataFrame([(1, "la " * 20_000), (2, "la " * 12), (3, "x " + "la " * 13)], "doc_id long, text string")
    start = time.monotonic()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"]) for r in contamination(docs, item).collect()}
    assert got == {1: (20_000, 20_000), 2: (12, 0), 3: (14, 13)} and time.monotonic() - start < 60


def brute_components(texts, width, percent):
    sets = {}
    for doc_id, text in texts.items():
        words = SPACED.findall((text or "").translate(LOWER))
        n = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
    holders = collections.defaultdict(list)
    for doc_id, own in sets.items():
        for s in own:
            holders[s].append(doc_id)
    parent = {d: d for d in sets}

    def top(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a, own in sets.items():
        for b, common in collections.Counter(d for s in own for d in holders[s] if d > a).items():
            if common * 100 >= percent * (len(own) + len(sets[b]) - common):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {d: (len(s), top(d)) for d, s in sets.items()}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, docs, texts, width, percent):
    # Made-up texts whose sizes lie at the threshold, in long chains.
    r = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    more = {}
    for i in range(80):
        more[10_000 + i] = " ".join(words[: r.randint(8, 40)])
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(rows, width, percent).collect()}
    assert got == brute_components(texts | more, width, percent)


def test_near_copies_write_far_less_than_the_texts(spark, monkeypatch):
    from cobasket.llm import jaccard_join

    written, saved = [], jaccard_join.saved
    monkeypatch.setattr(jaccard_join, "saved", lambda df, name: written.append(saved(df, name)) or written[-1])
    r = random.Random(5)
    texts = [" ".join(f"w{r.randrange(10**6)}" for _ in range(600)) for _ in range(300)]  # made-up words
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING").coalesce(1)
    assert near_copies(docs).where("component_id = doc_id").count() == len(texts)
    size = sum(os.path.getsize(f.removeprefix("file://")) for df in written for f in df.inputFiles())
    assert 0 < size < sum(map(len, texts)) / 5


def test_tiles_of_a_large_group_lose_no_link(spark, monkeypatch):
    from cobasket.llm import jaccard_join

    whole = jaccard_join.similar_links
    monkeypatch.setattr(jaccard_join, "similar_links", lambda *a: whole(*a, tile=4))
    base = [f"w{i}" for i in range(80)]
    rows = {i: " ".join(base[:i] + [f"x{i}"] + base[i + 1 :]) for i in range(40)}
    found = near_copies(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), 3, 90)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == brute_components(rows, 3, 90)


def test_link_group_connects_all_similar_sets():
    sets = list(shingle_sets(["a b c d e f g h i j k", "a b c d e f g h i j k l", "z y x", "z y x"], 1))
    assert sorted(link_group([5, 6, 7, 8], sets, 90)) == [(5, 6), (7, 8)]


def test_text_counts_equal_brute_force(docs, texts):
    got = {r["doc_id"]: r for r in text_counts(docs.select("doc_id", "text")).collect()}
    for doc_id, text in texts.items():
        text = text or ""
        words = SPACED.findall(text)
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        hit = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(hit))
        assert (r["n_symbols"], r["n_dup_lines"]) == (sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)))


def plain_robust_distances(x, floors):
    """Minimum covariance determinant of one group in NumPy, from many starts."""
    best = (np.inf, None, None)
    r = np.random.default_rng(1)
    for _ in range(60):
        near = r.choice(len(x), 8, replace=False)
        for _ in range(30):
            centre, spread = x[near].mean(axis=0), np.cov(x[near].T, bias=True)
            d2 = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread + np.diag(floors) * 1e-6), x - centre)
            near = np.argsort(d2)[: (len(x) + 1) // 2]
        determinant = np.linalg.det(np.cov(x[near].T, bias=True))
        best = min(best, (determinant, centre, d2), key=lambda b: b[0])
    median_of_normal = x.shape[1] * (1 - 2 / (9 * x.shape[1])) ** 3
    return np.sqrt(best[2] / max(1.0, np.median(best[2]) / median_of_normal))


def test_robust_distances_equal_a_plain_search(spark):
    r = np.random.default_rng(7)
    # Made-up numbers that depend on each other; a third of them lies together far away.
    x = r.normal(size=(600, 3)) @ np.array([[2.0, 1.0, 0.0], [0.0, 1.0, 0.5], [0.0, 0.0, 0.7]])
    x[:200] = r.normal(size=(200, 3)) * 0.5 + [9, -6, 5]
    names = ["a", "b", "c"]
    rows = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)], "doc_id long, a double, b double, c double")
    found = robust_distances(rows.withColumn("lang", F.lit("en")), ("lang",), dict.fromkeys(names, 1e-6)).select("doc_id", "distance").collect()
    got = np.array([r["distance"] for r in sorted(found, key=lambda r: r["doc_id"])])
    want = plain_robust_distances(x, np.full(3, 1e-6))
    assert got[:200].min() > 2 * np.median(got) and want[:200].min() > 2 * np.median(want)
    assert np.corrcoef(got, want)[0, 1] > 0.995 and np.median(np.abs(got / want - 1)) < 0.1


def test_quality_rules_part_good_from_bad(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    judged = judge_documents(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")).where("not base_failed").join(labels, "doc_id").collect()
    rejected = {q: [not r["kept"] for r in judged if r["quality"] == q] for q in (0, 1)}
    assert sum(rejected[0]) > 0.9 * len(rejected[0]) and sum(rejected[1]) < 0.01 * len(rejected[1])


def test_quality_rules_judge_small_groups(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = judge_documents(docs).where("not base_failed").join(labels, "doc_id", "left").collect()
    sizes = collections.Counter((r["lang"], r["source"]) for r in judged)
    small = [r for r in judged if sizes[r["lang"], r["source"]] < 20]
    rejected = {q: [not r["kept"] for r in small if r["quality"] == q] for q in (0, 1)}
    assert all(r["distance"] is not None for r in small)
    assert sum(rejected[0]) > 0.8 * len(rejected[0]) > 0 and sum(rejected[1]) < 0.01 * len(rejected[1])


def test_strict_spans_equal_the_plain_patterns():
    r = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(r.choices("a.@-+1234 (0", k=r.randint(1, 30)))
        want = [("email", *m.span()) for m in email.finditer(text)]
        want += [("ip", *m.span()) for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in strict_spans(text) if s.kind in ("email", "ip")] == want
    # A published test card number and made-up contacts.
    assert [s.kind for s in strict_spans("4111 1111 1111 1111, +1 (555) 010-9999, 4111 1111 1111 1112")] == ["card", "phone"]


def test_long_secrets_look_as_random_as_short_ones():
    # A made-up secret: sixteen characters, each equally often, are four bits.
    for n in (2, 40):
        secret = "0123456789abcdef" * n
        assert format_features(secret, Span("token", 0, len(secret)))[6] == pytest.approx(4)


def test_private_data_that_strict_patterns_miss_is_found(spark):
    # Made-up cards, phone numbers and secrets; each text has what should be found and nothing else that is private.
    planted = {
        "pay 4111 1111 1111 1111 5500 0000 0000 0004 now": ["4111 1111 1111 1111", "5500 0000 0000 0004"],
        "word 4111111111111111 5500000000000004 word": ["4111111111111111", "5500000000000004"],
        "call 555-123-4567 555-765-4321": ["555-123-4567", "555-765-4321"],
        "aws_secret_access_key = wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY": ["wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"],
        'token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"': ["b44e15e09fd311c3cf3163b66d5a9875b883d8ce"],
        "see www.example.com/articles/2020/05/some-long-title-here-2020": [],
        "numbers 12 33 4021 553 12 90 221 4410 22 91 4 100 2200 13 24": [],
        "built on 2020-05-17 10 as version 1.2.2020": [],
    }
    texts = dict(enumerate(planted))
    spans = find_spans(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), fit_span_model(spark))
    got = {texts[r["doc_id"]]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["added"]] for r in spans.collect()}
    assert got == planted


def test_span_choice_equals_comparing_all_spans():
    r = random.Random(5)
    for _ in range(200):
        spans = [Span("number", a, a + r.randint(1, 9)) for a in r.choices(range(60), k=r.randint(0, 12))]
        taken = [Span("card", a, a + r.randint(1, 9)) for a in r.choices(range(60), k=r.randint(0, 4))]
        apart = lambda a, b: a.end <= b.start or b.end <= a.start
        assert untouched(spans, taken) == [s for s in spans if all(apart(s, t) for t in taken)]
        chosen = []
        for s in spans:
            if all(apart(s, c) for c in chosen):
                chosen.append(s)
        assert without_overlap(spans) == sorted(chosen, key=lambda s: s.start)


def test_scored_spans_are_added_and_marked(spark):
    # Made-up numbers; a model that is always sure adds every proposal that touches no strict span.
    text = "call 555-010-9999 or +1 (555) 010-9998, é 127.0.0.1 " + "x" * 50_000 + " 5550109997"
    frame = spark.createDataFrame([(1, text), (2, None), (3, "plain")], "doc_id long, text string")
    found = find_spans(frame, CalibratedTrees(constant=1.0))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [s["kind"] for s in rows[1]["strict"]] == ["ip", "phone"]
    assert [text[s["start"] : s["end"]] for s in rows[1]["added"]] == ["555-010-9999", "5550109997"]
    assert rows[2]["added"] == rows[3]["added"] == []
    got = {r["doc_id"]: r["text"] for r in redact(frame, CalibratedTrees(constant=1.0)).collect()}
    assert got == {1: "call [NUMBER] or [PHONE], é [IP] " + "x" * 50_000 + " [NUMBER]", 2: None, 3: "plain"}
    assert mark_spans("abcdef", [Span("card", 1, 4), Span("phone", 2, 5)]) == "a[CARD]f"


def test_redaction_leaves_other_text_alone(spark):
    rows = [(1, "é mail a.b@example.org now", None), (2, None, None), (3, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = {r["doc_id"]: r["text"] for r in redact(frame, NEVER).collect()}
    assert got == {1: "é mail [EMAIL] now", 2: None, 3: ""}


def test_tokens_equal_the_reference_library(docs, texts):
    import tiktoken

    tokens = read_ranks(jobs.rank_file())
    library = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for r in encode_documents(docs, tokens).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


def test_a_task_holds_the_tokens_of_few_texts():
    tokens = read_ranks(jobs.rank_file())
    texts = [None, *(f"{i} é word " * (SLICE_CHARS // 40) for i in range(12)), ""]
    batch = pa.record_batch({"doc_id": pa.array([None, *range(2**60, 2**60 + 13)]), "text": texts})
    describe = lambda ids, decoded: [pa.array(decoded, pa.binary())]
    found = list(encoded_slices(ByteBpe(tokens, sentencepiece_model(tokens)), [batch], ["decoded"], describe))
    assert len(found) > 2 and max(b["decoded"].nbytes for b in found) < 2 * SLICE_CHARS
    rows = [r for b in found for r in b.to_pylist()]
    assert [r["doc_id"] for r in rows] == batch["doc_id"].to_pylist()
    assert [r["decoded"].decode() for r in rows] == [t or "" for t in texts]


def test_archives_round_trip(spark, scratch):
    long = "é" * 600
    pages = [(1, "http://a.org/x y", long), (2, None, long), (3, "http://a.org", None), (4, "http://b.org", "ab"), (5, "", "ab")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    got = {r["page_id"]: r for r in read_archives(spark, f"{scratch}/archives").collect()}
    for page_id, _, html in pages:
        raw = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
    assert {i: r["refers_to"] for i, r in got.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None}
    for name in os.listdir(f"{scratch}/archives"):
        if name.endswith(".txt") and os.path.getsize(f"{scratch}/archives/{name}"):
            assert zipfile.ZipFile(f"{scratch}/archives/{name}").testzip() is None


def test_archives_keep_rows_without_ids_and_repeated_ones(spark, scratch):
    page = "<p>" + "x" * 2000
    rows = [(None, None, page), (3, "a", page), (3, "a", page), (2, "b", page), (2**60 + 1, "c", "short"), (None, "d", None)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archives")
    back = read_archives(spark, f"{scratch}/archives")
    got = collections.Counter((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in back.collect())
    size = len(page)
    assert got == {
        (None, "revisit", 3, size): 1,
        (3, "response", None, size): 2,
        (2, "revisit", 3, size): 1,
        (2**60 + 1, "response", None, 5): 1,
        (None, "response", None, 0): 1,
    }
    # The index rows are few, but the records behind them are read by many tasks.
    assert back.rdd.getNumPartitions() >= 2 * spark.sparkContext.defaultParallelism
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_zip64_directory():
    members = [Member(f"m{i}", i * 50, 3, 0) for i in range(70_000)] + [Member("far", 5 << 32, 6 << 32, 0)]
    raw = b"xxxx" + directory(members, 4)
    assert read_directory(io.BytesIO(raw), len(raw)) == members
    assert zipfile.ZipFile(io.BytesIO(local_entry("a", b"bc") + directory([Member("a", 0, 2, 0x7C2A57D4)], 33))).namelist() == ["a"]


def test_licences_by_sentence_order():
    bsd = [SENTENCES[k].capitalize() for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    names = lambda text: [n for n, _, _ in find_licenses(text)]
    assert names(". ".join(bsd)) == ["BSD-3-Clause"]
    assert names(". ".join(bsd[:3]) + ".") == ["BSD-2-Clause"]
    assert names("Text\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]
    assert names("a license for nothing") == names("") == []


@pytest.mark.parametrize(
    "text,want",
    [
        (
            " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General "
            "Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n * (at your "
            "option) any later version.",
            ["GPL-2-or-later"],
        ),
        ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except', ["Apache-2.0"]),
        ("This project is licensed under the MIT License. BSD systems are supported.", ["MIT"]),
        ("It is not licensed under the MIT License.", []),
        ("Licensed under either of\n * Apache License, Version 2.0 (LICENSE-APACHE)\n * MIT license (LICENSE-MIT)", ["Apache-2.0", "MIT"]),
        ("released under CC0 1.0", ["CC0-1.0"]),
        (
            "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
            "following conditions\nare met:\n1. Redistributions of source code must retain the above copyright\n   notice, this "
            "list of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above "
            "copyright notice,\n   this list of conditions and the following disclaimer in the\n   documentation and/or other "
            "materials provided with the distribution.\n3. Neither the name of the University nor the names of its contributors"
            "\n   may be used to endorse or promote products derived from this software\n   without specific prior written "
            "permission.",
            ["BSD-3-Clause"],
        ),
    ],
)
def test_published_notices(text, want):
    assert [n for n, _, _ in find_licenses(text)] == want


def test_full_texts_are_found_wrapped_anew_and_cut():
    for path in TEXTS.glob("*.txt"):
        text = path.read_text(encoding="utf-8")
        wrapped = "\n".join(f"// {line}" for line in textwrap.wrap(text, 60))
        for own in (text, "Some words before.\n" + wrapped, text[: len(text) * 2 // 3]):
            assert path.stem in [n for n, _, _ in find_licenses(own)]
        assert [n for n, _, _ in find_licenses(text)] == [path.stem]


def test_longest_rule_decides(spark):
    urls = {
        "https://WWW.Example.net/en/1": ("example.net/en/", "allow"),
        "https://example.net/en": ("net/", "block"),
        "http://a.net?x": (None, "allow"),
        "http://example.com/de/?q": ("example.com/de/", "block"),
        "http://notexample.com/de/": (None, "allow"),
        "nowhere": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, SECTION_RULES).collect()}
    assert list(got[i] for i in range(len(urls))) == list(urls.values())
    trie = build_trie([Rule("block", "org"), Rule("allow", "a.org", "/x/"), Rule("block", "a.org", "/x/y/")])
    assert longest_match(trie, "b.a.org", "/x/y/z")[1] == "block" and longest_match(trie, "b.a.org", "/x/z")[1] == "allow"


def test_url_rules_equal_trying_every_rule(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url")
    # Made-up addresses around the rules.
    hosts = ["net", "a.net", "example.net", "x.EXAMPLE.net", "notexample.net", "example.com", "de.org", "org.", ""]
    tails = ["", "/", "/en", "/en/", "/en/x", "/de/y?z", "/fr/#a", "?/en/", "//fr/"]
    extra = [(-1 - i, f"https://{h}{t}") for i, (h, t) in enumerate((h, t) for h in hosts for t in tails)]
    rows = pages.unionByName(spark.createDataFrame([*extra, (None, None)], "page_id long, url string"))

    def tried(url):
        after = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", after)[0]
        path = re.match(r"[^?#]*", after[len(host) :])[0]
        host = host.translate(LOWER)
        fits = [r for r in SECTION_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: (len(r.host), len(r.path)), default=None)
        return host, path, best and best.host + best.path, best.verdict if best else "allow"

    expected = sorted(((r["page_id"], *tried(r["url"])) for r in rows.collect()), key=repr)
    assert sorted(map(tuple, judge_urls(rows, SECTION_RULES).collect()), key=repr) == expected


def test_toxicity_on_labels_not_learned_from(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    rows = fit_toxicity(docs, labels, ~held_out).score(docs).join(labels.where(held_out), "doc_id").collect()
    toxic, clean = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    better = sum((a > b) + (a == b) / 2 for a in toxic for b in clean)
    assert better > 0.95 * len(toxic) * len(clean)


def test_empty_tables_give_no_rows(spark, small, docs):
    none = docs.limit(0)
    benchmark = spark.read.parquet(f"{small}/benchmark.parquet")
    results = [
        contamination(none, benchmark),
        near_copies(none),
        judge_documents(none),
        find_spans(none, NEVER),
        encoded_digests(none, read_ranks(jobs.rank_file())),
        scan_licenses(none),
        fit_toxicity(none, spark.read.parquet(f"{small}/labels.parquet")).score(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_filters_keep_columns(spark, small, docs):
    benchmark = spark.read.parquet(f"{small}/benchmark.parquet")
    for kept in (keep_good_documents(docs), drop_near_copies(docs), drop_contaminated(docs, benchmark)):
        assert kept.columns == docs.columns and 500 < kept.count() < docs.count()


def test_address_parts_may_have_thousands_of_leading_zeros():
    zeros = "0" * 5000
    assert strict_spans(f"{zeros}.{zeros}7.0.255")[0] == ("ip", 0, 10008)
    assert not [s for s in strict_spans(f"{zeros}256.1.1.1") if s.kind == "ip"]


@pytest.mark.parametrize("percent", [80, 90])
def test_sketches_keep_every_set_with_a_similar_one(percent):
    r = np.random.default_rng(5)
    sets = []
    for size in [1, 9, 10, 40, 300, 3000, 90_000]:
        own = np.unique(r.integers(0, 2**64, size, dtype=np.uint64))
        sets += [own, own[: -(-len(own) * percent // 100)], r.integers(0, 2**64, size, dtype=np.uint64)]
    bins = np.array([np.frombuffer(sketch(s), dtype=np.uint8) for s in sets], dtype=np.int16)
    found = may_have_partner(np.array([len(s) for s in sets]), bins, percent)
    assert bins.shape == (21, BINS)
    assert all(found[i] and found[i + 1] for i in range(0, 21, 3))
    assert not found[14]  # 300 elements of its own

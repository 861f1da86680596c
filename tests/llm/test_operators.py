"""Every corpus operator against a brute-force version, an exact round trip or known labels, on small
rows made up here: null, empty, short and very long texts, copies, repeated rows and extra columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shoplens.llm import (benchmark_leaks, byte_bpe, exact_copies, license_scan, near_copies, quality, repeats,
                          site_lines, token_files, url_filter)
from shoplens.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, row int"


def made_up_texts() -> list[str | None]:
    """Invented wording; some texts are edited copies of others."""
    draw = random.Random(5)
    words = [f"w{n}" for n in range(3000)] + ["Élan", "ÉLAN", "naïve,", "a b", "x|y", "漢字"]
    base = [" ".join(draw.choices(words, k=n)) for n in (1, 3, 9, 10, 13, 14, 40, 200, 400, 400, 9000)]
    edited = []
    for text in base[6:10]:
        for changes in (1, 4, 12):
            own = text.split(" ")
            for at in draw.sample(range(len(own)), changes):
                own[at] = draw.choice(words)
            edited.append(" ".join(own))
    passage = " ".join(base[8].split(" ")[50:90])
    return [None, "", " \n\t", *base, *edited, base[7], base[7].upper(), f"{base[5]} {passage}\n{base[6]}",
            f"new start {passage}", "same " * 60, "same " * 61]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"site{i % 7}", 1, "clash", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_near_copies_equal_all_pairs(docs, texts, no_docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:  # settle the smallest reachable id
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_copies.near_copies(docs, size=4))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert near_copies.near_copies(no_docs).count() == 0


def test_rows_loaded_twice_stay_once(spark):
    rows = [(1, "one two three four five six"), (2, "one two three four five six"), (3, "seven"), (4, None), (None, "no id")]
    docs = spark.createDataFrame([*rows, *rows[:4], rows[4]], "doc_id long, text string")
    left = near_copies.without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], *rows[2:], rows[4]], key=str)


def test_many_versions_of_one_text(spark):
    """1,500 versions of one text, some too far from each other but linked by others, equal comparing all pairs."""
    draw = random.Random(9)
    words = [f"w{n}" for n in range(60)]
    texts = []
    for version in range(1500):
        own = list(words)
        for at in draw.sample(range(60), draw.choice([0, 1, 1, 2, 3, 4])):
            own[at] = f"v{draw.randint(0, 40)}"
        texts.append(" ".join(own))
    sets = np.zeros((len(texts), 1 << 16), np.float32)
    known: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        own = text.split()
        for at in range(57):
            sets[i, known.setdefault(tuple(own[at:at + 4]), len(known))] = 1
    both, sizes = sets @ sets.T, sets.sum(axis=1)
    linked = 100 * both >= 80 * (sizes[:, None] + sizes - both)
    group = np.arange(len(texts))
    while True:
        least = np.where(linked, group, len(texts)).min(axis=1)
        if np.array_equal(least, group):
            break
        group = least
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    found = by_id(near_copies.near_copies(docs, size=4))
    assert len(set(group.tolist())) > 50
    assert [found[i]["component_id"] for i in range(len(texts))] == group.tolist()


def test_near_copies_broadcast_no_table_that_grows_with_the_corpus(docs):
    plan = near_copies.near_copies(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_copies_seldom_miss_each_other():
    same = (near_copies.LEAST_PERCENT / 100) ** near_copies.MINIMA  # the chance that two of them share a hash
    assert 1 - (1 - (1 - same) ** near_copies.HASHES) ** 2 < 1e-5


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    assert dict(map(tuple, components(links).collect())) == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("words_per_range", [repeats.WORDS_PER_RANGE, 2_000])
def test_repeats_equal_brute_force(docs, texts, no_docs, monkeypatch, words_per_range):
    monkeypatch.setattr(repeats, "WORDS_PER_RANGE", words_per_range)
    seen: dict[tuple, int] = {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        for at in range(len(words) - 12):
            seen.setdefault(tuple(words[at:at + 13]), i)
    found = by_id(repeats.without_repeats(docs))
    assert len(found) == len(texts)
    for i, text in texts.items():
        words = (text or "").encode().split()
        gone = {k for at in range(len(words) - 12) if seen[tuple(words[at:at + 13])] < i for k in range(at, at + 13)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        row = found[i]
        assert (row["n_words"], row["n_removed"]) == (len(words), len(gone))
        if row["kept_text"] is None:
            assert not gone and row["words_sha256"] == hashlib.sha256(left).hexdigest()
        else:
            assert row["kept_text"].encode() == left
    assert repeats.without_repeats(no_docs).count() == 0


def test_exact_copies_equal_a_dictionary(docs, texts, no_docs):
    same: dict[str, list[int]] = {}
    for i, text in texts.items():
        same.setdefault(text or "", []).append(i)
    found = by_id(exact_copies.exact_copies(docs))
    assert {i: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for i, r in found.items()} == {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in same.items() for i in ids}
    assert exact_copies.exact_copies(no_docs).count() == 0


def test_chunks_join_up_and_survive_an_insertion():
    text = np.random.default_rng(1).integers(97, 123, 60_000, dtype=np.uint8).tobytes()
    def chunks(whole):
        ends = exact_copies.cut_points(whole)
        return [whole[a:b] for a, b in zip([0, *ends], ends)]
    assert b"".join(chunks(text)) == text
    assert len(set(chunks(text)) & set(chunks(b"inserted" + text))) >= len(chunks(text)) - 2


def test_benchmark_leaks_equal_brute_force(spark, docs, texts, no_docs):
    long = texts[11].split(" ")
    items = {1: " ".join(long[20:45]), 2: texts[4], 3: " ".join(long[100:109]), 4: "", 5: None, 10: " ".join(long[30:41]).upper()}
    benchmark = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    def words(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    windows: dict[tuple, set[str]] = {}
    for item, text in items.items():
        own = words(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(str(item))
    found = by_id(benchmark_leaks.contamination(docs, benchmark))
    for i, text in texts.items():
        own, hit, names = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if match := windows.get(tuple(own[at:at + size])):
                    hit.update(range(at + 1, at + size + 1))
                    names |= match
        assert (found[i]["n_words"], found[i]["hit_words"], found[i]["item_ids"]) == (len(own), sorted(hit), sorted(names))
    clean = benchmark_leaks.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, r in found.items() if not r["hit_words"]}
    assert benchmark_leaks.contamination(no_docs, benchmark).count() == 0
    assert benchmark_leaks.clean_documents(docs, benchmark.limit(0)).count() == len(texts)


def test_benchmark_in_several_parts(spark, docs, texts, monkeypatch):
    benchmark = spark.createDataFrame([(i, texts[i]) for i in (5, 8, 11)], "item_id long, text string")
    whole = by_id(benchmark_leaks.contamination(docs, benchmark))
    monkeypatch.setattr(benchmark_leaks, "BROADCAST_WINDOWS", 150)
    assert by_id(benchmark_leaks.contamination(docs, benchmark)) == whole
    assert sum(bool(row["hit_words"]) for row in whole.values()) > 3


def test_byte_bpe_splits_newer_letters_as_tiktoken_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE), "rb") as file:
        ours = byte_bpe.ByteBpe(file.read())
    theirs = tiktoken.Encoding("test", pat_str=byte_bpe.PIECES.pattern, mergeable_ranks=ours.ranks, special_tokens={})
    for code in [*byte_bpe.newer_characters(), *range(0x500, 0xD800, 7)]:
        text = f"a{chr(code)}'s {chr(code)}b1{chr(code)}\u2019s  \u00e9"
        assert ours.encode(text).tolist() == theirs.encode_ordinary(text), hex(code)


def test_byte_bpe_equals_tiktoken_and_decodes(docs, texts, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    with open(path, "rb") as file:
        ours = byte_bpe.ByteBpe(file.read())
    theirs = tiktoken.Encoding("test", pat_str=byte_bpe.PIECES.pattern, mergeable_ranks=ours.ranks, special_tokens={})
    tokens = byte_bpe.encode_documents(docs, path)
    assert {i: r["token_ids"] for i, r in by_id(tokens).items()} == {i: theirs.encode_ordinary(t or "") for i, t in texts.items()}
    assert {i: bytes(r["decoded"]) for i, r in by_id(byte_bpe.decode_documents(tokens, path)).items()} == {
        i: (t or "").encode() for i, t in texts.items()}
    for text in ("a" * 30_000, "abcab" * 5_000, "퟿\U0001f600 <|endoftext|> don't  \n "):
        assert ours.encode(text).tolist() == theirs.encode_ordinary(text)
    assert byte_bpe.encode_documents(no_docs, path).count() == 0


def test_token_files_round_trip(spark, docs, texts, no_docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer, start = Tokenizer.from_file(path), 0
    token_files.write_token_files(docs, path, f"{tmp_path}/ids")
    found = by_id(token_files.read_token_files(spark, f"{tmp_path}/ids"))
    for i, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_DOCUMENT]
        assert (found[i]["start"], found[i]["token_ids"]) == (start, ids)
        start += len(ids)
    token_files.write_token_files(no_docs, path, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_token_files_are_summed_where_they_are_read(spark, docs, tmp_path):
    """One Python worker for each task reads a segment and sums its ids; segments are small enough for it."""
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    job = token_files.token_files_job(spark, str(tmp_path))
    assert job._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1

    long = spark.range(6).selectExpr("id AS doc_id", "repeat('word ', 200000) AS text").coalesce(1)
    token_files.write_token_files(long, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), f"{tmp_path}/long")
    segments = spark.read.parquet(f"{tmp_path}/long").selectExpr("aggregate(doc_tokens, 0L, (a, b) -> a + b) AS n").collect()
    assert sum(row["n"] for row in segments) == 6 * 200_001
    assert max(row["n"] for row in segments) <= 2 * 200_001


def test_words_with_signs_have_the_tokenizers_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        tokens = token_files.WordTokens(file.read())
    tails = ["", ".", ",", "'", "''", "'s", "')", ".%%%", "_", "_x", "?!", "<|endoftext|>", "|>", "'t,", "\u0301.", "-\u0301"]
    for word in (stem + tail for stem in ("", "Word", "don", "\u00c9t\u00e9", "\u0130x", "a1", "<|endoftext") for tail in tails):
        ids = tokens.tokenizer.encode(word, add_special_tokens=False).ids
        assert np.frombuffer(tokens[word.encode()], "<u4").tolist() == ids, word


@pytest.mark.parametrize("most", [1, 2, 300, 70_000, 2**31 - 1])
def test_blocks_unpack_to_the_same_ids(most):
    ids = np.random.default_rng(most).integers(0, most, 1000)
    ids[::97] = most - 1  # outliers
    for some in (ids, ids[:256], ids[:1], ids[:0]):
        assert np.array_equal(token_files.unpack_blocks(**token_files.pack_blocks(some))[:len(some)], some)
    assert zlib.crc32(b"") == 0


def test_cascade_is_exact_for_all_known_keys():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 30_000, dtype=np.uint64)
    for listed in (0, 1, 500, 29_999, 30_000):
        levels = url_filter.build_levels(keys[:listed], keys[listed:])
        assert np.array_equal(url_filter.is_listed(levels, keys), np.arange(len(keys)) < listed)


@pytest.mark.parametrize("shard_keys", [300, 500_000])
def test_url_list_equals_a_set(spark, monkeypatch, shard_keys):
    """Also with several shards and parts, and with keys that have the same number."""
    monkeypatch.setattr(url_filter, "SHARD_KEYS", shard_keys)
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", 100)
    numbers = url_filter._key_numbers
    monkeypatch.setattr(url_filter, "_key_numbers", lambda keys: numbers(keys.str.replace("twin", "b1", regex=False)))
    urls = {i: f"http://b{i % 900}.net/p" for i in range(1000)} | {1000: "http://twin.net/p", 1001: None}
    listed = {f"b{i}.net/p" for i in range(1, 900, 7)} | {"outside.net/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string").repartition(3)
    found = url_filter.url_verdicts(pages, spark.createDataFrame([(key,) for key in listed], "key string")).collect()
    assert {row["page_id"]: row["listed"] for row in found} == {i: (url or "")[7:] in listed for i, url in urls.items()}


def test_url_rules_and_list(spark):
    urls = {1: "http://A.Example.ORG/es/1?x", 2: "https://example.org/en/12#top", 3: "https://b.org/", 4: "https://b.org", 5: None,
            6: "no address", 7: "http://x.com/de/1", 8: "http://x.com/fr/1", 9: "http://bad.net/p?q=1", 10: "http://ok.net/p"}
    pages = spark.createDataFrame([(i, u, "") for i, u in urls.items()], "page_id long, url string, html string")
    listed = spark.createDataFrame([("bad.net/p",), (None,), ("bad.net/p",)], "key string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.url_verdicts(pages, listed).collect()}
    assert found == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("b.org", "/", "org/", "allow"), 4: ("b.org", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("x.com", "/de/1", "com/de/", "block"), 8: ("x.com", "/fr/1", "com/fr/", "allow"),
        9: ("bad.net", "/p", None, "block"), 10: ("ok.net", "/p", None, "allow")}
    assert url_filter.url_verdicts(pages.limit(0), listed.limit(0)).count() == 0


def test_site_lines_go_from_all_but_the_first_document(spark, no_docs):
    rows = [(i, f"text {i}\n All rights reserved. \n\nseen on {i % 2}", f"site{i % 6}") for i in range(12)]
    rows += [(20, None, "site1"), (21, "", "site2"), (22, "All rights reserved.", None)]
    found = by_id(site_lines.without_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[0]["text"] == rows[0][1] and found[7]["text"] == "text 7\n\nseen on 1"
    assert (found[20]["text"], found[21]["text"], found[22]["text"], found[22]["lines_removed"]) == (None, "", "", 1)
    assert site_lines.cleaned_documents(no_docs).columns == no_docs.columns
    assert site_lines.cleaned_documents(no_docs).count() == 0


def test_site_lines_equal_brute_force(spark):
    draw = random.Random(8)
    lines = [f"line {n}" for n in range(30)] + ["", " ", "\r", "\t\r"]
    texts = {i: "\n".join(draw.choice(["", " ", "\t"]) + draw.choice(lines[:1 + i % 34]) + draw.choice(["", "\r", " \r"])
                          for _ in range(draw.randint(0, 12))) for i in range(200)}
    texts |= {300: None, 301: "", 302: "\r\n\r\n"}
    sources = {i: None if i % 11 == 0 else f"site{i % 9}" for i in texts}
    sites, first = {}, {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if line.strip():
                sites.setdefault(line.strip(), set()).update({sources[i]} - {None})
                first.setdefault(line.strip(), i)
    rows = [(i, text, sources[i], 99, "clash") for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[7], (None, "line 0", "site1", 1, "")],
                                 "doc_id long, text string, source string, lines_removed int, line_keys string").repartition(4)
    found = site_lines.without_site_lines(docs).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        if row["doc_id"] is None:
            assert row["text"] == "line 0"
            continue
        text = texts[row["doc_id"]]
        left = [line for line in (text or "").split("\n") if not line.strip() or len(sites[line.strip()]) < site_lines.LEAST_SITES
                or first[line.strip()] == row["doc_id"]]
        assert row["text"] == (None if text is None else "\n".join(left))
        assert row["lines_removed"] == len((text or "").split("\n")) - len(left)


def test_license_notices(spark, no_docs):
    rows = [(1, "intro\nReleased under the MIT licence."), (2, "Licensed under CC BY-SA 4.0."), (3, None), (4, "All rights reserved"),
            (5, "The licence of a pub is a matter for the town council and its many members.")]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line_no"], r["license"]) for r in found} == {
        (1, 2, "MIT"), (2, 1, "CC-BY-SA-4.0"), (4, 1, "All-Rights-Reserved")}
    assert license_scan.license_notices(no_docs).count() == 0


def licenses_in(text: str) -> list[str]:
    return [notice[2] for notice in license_scan.notices_in(text, license_scan.LicenseMatcher())]


def test_license_notices_in_capitals():
    assert licenses_in("ALL RIGHTS RESERVED.") == ["All-Rights-Reserved"]
    assert licenses_in("RELEASED UNDER THE MIT LICENSE.") == ["MIT"]


MIT_TEXT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use it.")


@pytest.mark.parametrize("text, licenses", [
    ("Copyright 2024 Example Corp. All rights reserved.", ["All-Rights-Reserved"]),
    ("This file is part of Foo. Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("SPDX-License-Identifier: MIT", ["MIT"]), ("# SPDX-License-Identifier: BSD-3-Clause-Clear\nimport os", ["BSD-3-Clause-Clear"]),
    ("MIT License", ["MIT"]), ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", ["GPL-3.0"]),
    (MIT_TEXT, ["MIT"]), ("# " + "\n# ".join(textwrap.wrap(MIT_TEXT, 77)), ["MIT"]),
    ("Released under the ISC License.", ["ISC"]), ("Licensed under either of Apache-2.0 or the MIT license.", ["Apache-2.0", "MIT"]),
    ("Released under the Modified MIT License.", []), ("The MIT license is short.", []), ("Mit.", []), ("Some rights reserved.", [])])
def test_license_notices_among_other_words(text, licenses):
    assert licenses_in(text) == licenses
    assert licenses_in(f"Some words\n{text}\nand more") == licenses
    assert not licenses or re.search(license_scan.MARKS, text)


@pytest.mark.parametrize("text, wrong", [
    ("Released under the BSD License.", "MIT"), ("Released under the Town License.", "MIT"),
    ("Released under the ISC License.", "MIT"), ("Released under the GPL License.", "MIT"),
    ("Licensed under the Apache License, Version 1.1.", "Apache-2.0"), ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-SA-4.0"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "GPL-3.0")])
def test_similar_licenses_are_not_confused(spark, text, wrong):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert wrong not in {row["license"] for row in license_scan.license_notices(docs).collect()}


def test_quality_on_labelled_documents(spark, sf001, no_docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scores = quality.quality_scores(spark.read.parquet(f"{sf001}/documents.parquet"), labels.where("doc_id % 3 <> 0"))
    held_out = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    bad = [r for r in held_out if r["quality"] == 0 or r["toxic"] == 1]
    good = [r for r in held_out if r["quality"] == 1 and r["toxic"] == 0]
    assert sum(not r["kept"] for r in bad) >= 0.8 * len(bad) and sum(r["kept"] for r in good) >= 0.98 * len(good)
    assert quality.quality_scores(no_docs, labels.limit(0)).count() == 0


def test_training_documents_are_drawn_from_any_number(spark):
    class Many:
        def count(self):
            return 20_000_000_000

    drawn = spark.range(50_000_000).withColumnRenamed("id", "doc_id").where(quality._share_of(Many(), 12_000)).count()
    assert 5 <= drawn <= 80  # 30 on average

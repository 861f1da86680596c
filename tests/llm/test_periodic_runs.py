"""Periodic runs against comparing a text with itself at every distance."""

from __future__ import annotations

import hashlib
import random

from shoplens.llm import periodic_runs


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            inside = any((at, length) == (start, size) for start, size, _ in found)  # by a smaller period
            if end > at and length >= max(least, 2 * period) and not inside:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(draw: random.Random) -> list[str]:
    """Few different words, and often a periodic stretch in the middle."""
    words = [draw.choice("abcde"[:draw.randint(1, 5)]) for _ in range(draw.randint(0, 50))]
    period = [draw.choice("abxyz") for _ in range(draw.randint(1, 9))]
    return words + period * draw.randint(0, 5) + words[:draw.randint(0, 20)]


def test_runs_equal_brute_force():
    draw = random.Random(3)
    for _ in range(1500):
        words = made_up_words(draw)
        runs = periodic_runs.runs_of(words)
        assert sorted(runs, key=lambda run: (run[0], run[2])) == all_runs(words, 2)


def test_documents(spark):
    draw = random.Random(4)
    texts = {i: " ".join(made_up_words(draw)) for i in range(300)}
    line = " ".join(f"w{n}" for n in range(5000))
    texts |= {900: None, 901: "", 902: " \n ", 903: "same", 904: "ha " * 30_000, 905: f"{line}\n{line}\t{line} end", 906: "  x" * 20}
    rows = [(i, text, "clash") for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], (None, "a " * 40, "")], "doc_id long, text string, runs string").repartition(5)
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(texts) + 1
    longest = {row["doc_id"]: row for row in periodic_runs.longest_runs(docs).collect()}
    for row in found:
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = {904: [(0, 30_000, 1)], 905: [(0, 15_000, 5000)]}.get(row["doc_id"]) or all_runs(words, 12)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        left = b" ".join(word for at, word in enumerate(words) if at not in gone)
        assert [tuple(run) for run in row["runs"]] == runs
        assert row["collapsed_text"].encode() == left
        best = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=None)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert tuple(longest[row["doc_id"]]) == (
            row["doc_id"], len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left).hexdigest())
    assert periodic_runs.longest_runs(docs.limit(0)).count() == 0

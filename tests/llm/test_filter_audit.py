"""The audit of filters against removing documents one filter after another, in every order."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from shoplens.llm import filter_audit

WORDS = " ".join(f"w{n}" for n in range(120))
# Made up for the test: each row fails another set of filters; labels are repeated and incomplete.
DOCS = [(1, WORDS, "en"), (2, WORDS, "en"), (3, WORDS + " #", "de"), (4, "WORD " * 130, "en"), (5, None, None), (6, "", ""),
        (7, "a b", "de"), (8, WORDS, None), (9, WORDS.upper(), "en"), (9, WORDS.upper(), "en"), (None, "no id", "en"),
        (10, " ".join(["x"] * 200), "en"), (11, "tab\tand\x0bline\n" * 40, "de")]
LABELS = [(1, 1, 0), (2, 1, 1), (2, 1, 1), (4, 0, 1), (7, None, 1), (9, 1, None), (99, 1, 1), (None, 1, 1)]


def fails(text: str, is_copy: bool) -> str:
    words = text.encode().split()
    found = [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
             100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), bool(set("#$%&*|") & set(text)), is_copy]
    return "".join(name for name, failed in zip("ABCDE", found) if failed)


def expected(orders: list[str]) -> dict:
    rows, good, toxic = [], {i for i, q, _ in LABELS if q}, {i for i, _, t in LABELS if t}
    for i, text, lang in DOCS:
        if i is not None:
            copy = any(other is not None and other < i and (wording or "") == (text or "") for other, wording, _ in DOCS)
            rows.append((i, lang or "", fails(text or "", copy)))
    found = {}
    for part in {row[1] for row in rows}:
        shapley = Counter()
        for order in orders:
            left = [row for row in rows if row[1] == part]
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[2]]
                left = [row for row in left if name not in row[2]]
                failing = [row for row in rows if row[1] == part and name in row[2]]
                shapley[name] += len(gone)
                found[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(row[2] == name for row in failing),
                    sum(row[0] in good for row in gone), sum(row[0] in toxic for row in gone)]
        for order in orders:
            for step, name in enumerate(order, 1):
                found[part, order, step].append(shapley[name])
    return found


@pytest.mark.parametrize("needs", [{}, {"E": "AB", "C": "E"}])
def test_audit_equals_running_every_order(spark, needs):
    docs = spark.createDataFrame([(*row, "clash") for row in DOCS], "doc_id long, text string, lang string, fails string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    orders = ["".join(order) for order in itertools.permutations("ABCDE")
              if all(order.index(first) < order.index(then) for then, before in needs.items() for first in before)]
    rows = filter_audit.filter_audit(filter_audit.text_failures(docs, labels), "ABCDE", needs).collect()
    assert {tuple(row)[:3]: list(row)[3:] for row in rows} == expected(orders)
    assert len(rows) == 5 * len(orders) * 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_audit(filter_audit.text_failures(docs, labels), "ABCDE").count() == 0
    one = spark.createDataFrame(DOCS[:1], docs.schema)
    assert filter_audit.filter_audit(filter_audit.text_failures(one, labels), "ABCDE").count() == 600

"""Licence scan: find which licence a notice in a document states, although its wording may vary.

Every notice ends in words that decide: the name of a licence, or a phrase that only one licence's text has.
Where they stand, anywhere in a text and across its lines, is a candidate block. It is compressed with zstandard
once for each template, with the template as a raw dictionary, and the templates are ranked by the bytes they save.
The first one whose wording is confirmed, by its deciding words and by few other differences, explains the notice.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import Recent, read_table, text_batches
from shoplens.llm.license_names import Name, Words, names_in

#: What stands before the name of a licence in a notice.
LEADS = tuple(lead.split() for lead in (
    "license", "license the", "license is", "license is the", "licensed", "licensed as", "spdx license identifier",
    "under", "under the", "under a", "under an", "under either the", "under either of", "under the terms of", "under the terms of the",
    "under the terms and conditions of the", "subject to the", "subject to the terms of the", "governed by", "governed by the",
    "governed by a", "covered by the", "uses the", "licensed under", "licensed under the", "released under the", "distributed under the",
    "this work is licensed under the", "use of this source code is governed by a",
    "this source code form is subject to the terms of the", "this work is dedicated to the public domain under",
    "you can redistribute it and or modify it under the terms of the"))
#: Licence texts that needn't name the licence: its SPDX id (or plain name), the words before and those that decide.
TEXTS = tuple((name, before.split(), re.compile(r"(?<![^\s|])" + deciding.replace(" ", r"[\s|]") + r"(?![^\s|])"))
              for name, before, deciding in (
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software", "to deal in the software without restriction"),
    ("ISC", "permission to use copy modify and or distribute this software for any purpose",
     "with or without fee is hereby granted provided"),
    # All BSD licences start like this; how many clauses there are shows later, if at all.
    ("BSD", "redistribution and use in source and binary forms with or without modification are permitted",
     "provided that the following conditions are met"),
    ("BSD-3-Clause", "neither the name of the copyright holder nor the names of its contributors may",
     "be used to endorse or promote products derived from this software"),
    ("Unlicense", "this is", "free and unencumbered software released into the public domain"),
    ("Public-Domain", "", "(?:in|into|to) the public domain"),
    ("All-Rights-Reserved", "", "all (?:other )?rights (?:are )?(?:hereby )?reserved"),
))
#: Every notice has one of these, so a text without any has no notice.
MARKS = (r"(?i)licen[sc]|rights\W+(are\W+)?(hereby\W+)?reserved|public\W+domain|deal\W+in\W+the|without\W+fee|conditions\W+are\W+met|to\W+endorse"
         r"|creative\W+commons|\bcc\W*(by|0|zero)|gpl|\b[em]pl\b|\bbsl\b|apache|bsd|zlib|\b(under|the|a|an|of|by|either)\W+(mit|isc)\b")
#: A template is confirmed if at most this share of the words of both differs.
MOST_DIFFERENT = 0.25

#: Words before a name that make it another one, as names do that start with a capital letter.
_CHANGED = {"modified", "non", "not", "from"}
#: A lead needs one of these, as other words say nothing about a licence.
_TELLING = {"license", "licensed", "under", "subject", "governed", "covered", "uses", "released", "distributed"}
_JOINING = {"or", "and", "the", "a", "either", "both"}
#: What a heading may have beside the name of a licence.
_HEADING = re.compile(r"the|mit|isc|c|copyright|\d+|january|february|march|april|may|june|july|august|september|october|november|december")
_TAG = re.compile(r"(?i)SPDX-License-Identifier:\s*\(?((?:[a-z0-9]+[.+-])*[a-z0-9]+)")
#: Words before the deciding ones that are looked at, and characters by which a notice is extended to the next blanks.
_REACH = 40


#: (number of the licence text, or -1 for a name, and the words before those that decide)
_TEMPLATES = [*((-1, lead) for lead in LEADS), *((n, before) for n, (_, before, _) in enumerate(TEXTS))]


def _stretch(wording: list[str], before: list[str]) -> int:
    """How many of the last words before a notice's deciding words fit the wording best."""
    before = before[-(4 * len(wording) // 3 + 2):]
    row = list(range(len(before) + 1))
    for n, word in enumerate(reversed(wording), 1):
        last, row = row, [n]
        for at, other in enumerate(reversed(before)):
            row.append(last[at] if word == other else 1 + min(last[at + 1], row[at]))
    return row.index(min(row))


class LicenseMatcher(Recent):
    """Compares notices with templates, remembering those met lately; notices repeat a lot.

    A key is the number of a licence text (-1 for a name), the words before the deciding words, and these.
    """

    LIMIT = 20_000

    def __init__(self) -> None:
        super().__init__()
        self.alone = zstandard.ZstdCompressor(level=3, write_content_size=False)

    def saved(self, template: str, notice: str) -> float:
        """The share of a notice's compressed bytes that the template saves."""
        template_first = zstandard.ZstdCompressor(level=3, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
            template.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) if template else self.alone
        return 1 - len(template_first.compress(notice.encode())) / len(self.alone.compress(notice.encode()))

    def make(self, key: tuple[int, str, str]) -> tuple:
        """(number of words before, share of bytes saved, number of differing words, the differences), or ()."""
        text, before, deciding = key[0], key[1].split(), key[2].split()
        block = " ".join([*before, *deciding])
        ranked = sorted(((self.saved(" ".join([*wording, *deciding] if n == text else wording), block), n, wording)
                         for n, wording in _TEMPLATES), key=lambda one: -one[0])
        for _, n, wording in ranked:
            if n != text:
                continue  # the words that decide for this template aren't there
            size = _stretch(wording, before)
            words = before[len(before) - size:]
            changes = [(wording[a:b], words[c:d]) for kind, a, b, c, d in
                       difflib.SequenceMatcher(None, wording, words, autojunk=False).get_opcodes() if kind != "equal"]
            different = sum(len(old) + len(new) for old, new in changes)
            if different <= MOST_DIFFERENT * (len(wording) + len(words) + 2 * len(deciding)) and (
                    text >= 0 or _TELLING.intersection(wording, words)):
                return (size, self.saved(" ".join([*wording, *deciding]), " ".join([*words, *deciding])), different,
                        "; ".join(f"{' '.join(old)} > {' '.join(new)}" for old, new in changes))
        return ()


def _is_heading(words: Words, name: Name) -> bool:
    """Whether the name has its lines for itself."""
    first = words.after(words.text.rfind("\n", 0, words.spans[name.start][0]) + 1)
    end = words.text.find("\n", words.spans[name.end - 1][1])
    last = words.after(end) if end >= 0 else len(words.words)
    return 1 < name.end - name.start and last - first < _REACH and all(
        map(_HEADING.fullmatch, words.words[first:name.start] + words.words[name.end:last]))


def notices_in(text: str, matcher: LicenseMatcher) -> list[tuple]:
    """(line_no, notice, license, saved, n_differences, differences) for each notice in a text."""
    words = Words(text)
    names = {name.start: name for name in names_in(words)}
    for tag in _TAG.finditer(text):  # a tag may name any licence
        start, name = words.after(tag.start(1)), re.sub("(?i)-(only|or-later)$", "", tag[1])
        if start not in names or names[start].license.lower() != name.lower():
            names[start] = Name(start, words.after(tag.end(1)), name)
    places = [(name, -1) for name in names.values()]
    places += [(Name(words.at(match.start()), words.at(match.end()), name), n)
               for n, (name, _, deciding) in enumerate(TEXTS) for match in deciding.finditer(words.joined)]
    found, stated = [], -1
    for name, n in sorted(places, key=lambda x: (x[0].start, x[1])):
        before, deciding = words.words[max(0, name.start - _REACH):name.start], words.words[name.start:name.end]
        match = matcher[n, " ".join(before), " ".join(deciding)]
        if n < 0:
            between = words.words[stated:name.start] if 0 <= stated < name.start < stated + 5 else []
            last = text[slice(*words.spans[name.start - 1])] if before else ""
            if match and not any(lead[-1] == before[-1] for lead in LEADS) and (last[:1].isupper() or before[-1] in _CHANGED):
                match = ()
            if not match and (deciding[-1] == "licensed" and before[-1:] != ["not"] or between and _JOINING.issuperset(between)
                              or _is_heading(words, name)):
                match = (0, matcher.saved(" ".join(deciding), " ".join(deciding)), 0, "")
        if match:
            found.append((name.start - match[0], name.end, name.license, *match[1:]))
            stated = name.end if n < 0 else stated
    notices, reached = [], 0
    for start, end, *rest in sorted(found, key=lambda x: (x[0], -x[1])):
        if start < reached:
            continue
        reached, (a, b) = end, (words.spans[start][0], words.spans[end - 1][1])
        a -= len(re.search(r"\S*\Z", text[max(0, a - _REACH):a])[0])
        b += len(re.match(r"\S*", text[b:b + _REACH])[0])
        notices.append((text.count("\n", 0, a) + 1, text[a:b], *rest))
    return notices


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matcher = LicenseMatcher()
    for batch, texts in text_batches(batches):
        rows = [(doc_id, *notice) for doc_id, text in zip(batch.column(0).to_pylist(), texts)
                for notice in notices_in(text.decode(), matcher)]
        kinds = (("doc_id", pa.int64()), ("line_no", pa.int64()), ("notice", pa.string()), ("license", pa.string()),
                 ("saved", pa.float64()), ("n_differences", pa.int64()), ("differences", pa.string()))
        yield pa.RecordBatch.from_arrays([pa.array([row[at] for row in rows], kind) for at, (_, kind) in enumerate(kinds)],
                                         [name for name, _ in kinds])


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices in documents, one row for each.

    Returns doc_id, line_no (where it starts, from 1), notice, license, saved (share of compressed bytes that the
    template saves), n_differences and differences (words as "template > notice"). A notice may share its lines
    with other text or run over several. Null and empty texts, and documents without a notice, give no rows;
    repeated rows repeat theirs; an empty table gives none.
    """
    marked = docs.where("doc_id IS NOT NULL").where(F.col("text").rlike(MARKS)).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return marked.mapInArrow(_scan, "doc_id long, line_no long, notice string, license string, saved double, "
                                    "n_differences long, differences string")


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents carry a licence notice, and which licence does it name?"""
    return license_notices(read_table(spark, folder, "documents"))

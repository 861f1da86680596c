"""Periodic runs: stretches in which a text goes on repeating the same words.

A suffix automaton reads the words one by one. Its suffix links form a tree, in which the path from the
newest prefix to the root holds all endings of the text so far. Each node knows where its strings were last
seen; a link-cut tree keeps nodes of one path that share this place together, so a new word recolours a few
segments of the path instead of every node. If the previous place lies d words back and the segment holds
strings of d words, the text ends with a square: d words, twice. A square is extended to its whole run.

Only words in windows that the document repeats can belong to a run, so the others are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.corpus import WordKeys, text_batches, texts_of, window_keys

#: A run has at least this many words, and twice its period.
LEAST_WORDS = 12


class LastSeen:
    """The suffix automaton of the words so far, with the place where each state's strings last ended.

    State 1 is the empty text and state 0 none. ``length`` is that of a state's longest string. ``up``, ``left``,
    ``right`` and ``place`` are the link-cut tree: splay trees ordered by length, one for each segment of a path.
    The top node of a splay tree holds the segment's place, and its ``up`` is the state above the segment.
    """

    def __init__(self) -> None:
        self.next: list[dict] = [{}, {}]
        self.link, self.length = [0, 0], [0, 0]
        self.up, self.left, self.right, self.place = [0, 0], [0, 0], [0, 0], [0, 0]
        self.newest, self.at = 1, 0

    def _state(self, following: dict, length: int) -> int:
        for column in (self.link, self.up, self.left, self.right, self.place):
            column.append(0)
        self.next.append(following)
        self.length.append(length)
        return len(self.length) - 1

    def _splay(self, node: int) -> None:
        """Make the node the top of its splay tree."""
        up, left, right = self.up, self.left, self.right
        top = node
        while (above := up[top]) and (left[above] == top or right[above] == top):
            top = above
        if top == node:
            return
        self.place[node] = self.place[top]
        over = up[top]
        while (parent := up[node]) != over:
            higher = up[parent]
            if higher != over:  # two levels at once: first the parent if both lean to one side, else the node twice
                self._rotate(parent if (left[parent] == node) == (left[higher] == parent) else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        up, left, right = self.up, self.left, self.right
        parent = up[node]
        higher = up[parent]
        if left[parent] == node:
            left[parent] = inner = right[node]
            right[node] = parent
        else:
            right[parent] = inner = left[node]
            left[node] = parent
        if inner:
            up[inner] = parent
        up[parent], up[node] = node, higher
        if higher:
            if left[higher] == parent:
                left[higher] = node
            elif right[higher] == parent:
                right[higher] = node

    def append(self, word) -> Iterator[int]:
        """Read one more word, and name the distance d of each square that it completes."""
        following, link, length = self.next, self.link, self.length
        new = self._state({}, self.at + 1)
        state = self.newest
        while state and word not in following[state]:
            following[state][word] = new
            state = link[state]
        link[new] = self._above(state, word) if state else 1
        self.newest = new
        self.at += 1
        return self._recolour(new)

    def _above(self, state: int, word) -> int:
        """The state of the longest ending seen before, split off from a longer one if need be."""
        following, link, length = self.next, self.link, self.length
        old = following[state][word]
        if length[old] == length[state] + 1:
            return old
        split = self._state(dict(following[old]), length[state] + 1)
        link[split], link[old] = link[old], split
        self._splay(old)  # the shorter strings were last seen where the longer ones were: same segment, just above
        if below := self.left[old]:
            self.left[split], self.up[below] = below, split
        self.left[old], self.up[split] = split, old
        while state and following[state].get(word) == old:
            following[state][word] = split
            state = link[state]
        return split

    def _recolour(self, new: int) -> list[int]:
        up, right, place, length, at = self.up, self.right, self.place, self.length, self.at
        distances, below, state = [], new, self.link[new]
        up[new] = state if state != 1 else 0
        while state > 1:
            self._splay(state)
            above, back = up[state], at - place[state]
            if length[above] < back <= length[state]:
                distances.append(back)
            if cut := right[state]:
                place[cut] = place[state]
            right[state] = below
            below, state = state, above
        place[below] = at
        self._splay(new)
        return distances


def runs_of(words: Sequence) -> list[tuple[int, int, int]]:
    """(start, length, period) of every stretch of at least two periods that can't be extended, by the time
    its first square is complete."""
    seen, runs, ends = LastSeen(), [], {}
    for at, word in enumerate(words):
        for period in seen.append(word):
            if at < ends.get(period, 0):
                continue  # inside a run found before
            end = at + 1
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            ends[period] = end
            start = at + 1 - 2 * period
            runs.append((start, end - start, period))
    return runs


def stretches(keys: np.ndarray, least: int) -> list[tuple[int, int]]:
    """(start, end) of the stretches covered by windows of half of ``least`` words that occur more than once.
    They hold every run whole: a run's words lie in such windows, one period apart."""
    size = -(-least // 2)
    windows = window_keys(keys, size)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return []
    change = np.zeros(len(keys) + 1, np.int64)
    repeated = np.union1d(order[1:][same], order[:-1][same])
    change[repeated] += 1
    change[repeated + size] -= 1
    covered = np.flatnonzero(np.diff(np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))))
    return list(zip(covered[::2].tolist(), covered[1::2].tolist()))


def _find(least: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = WordKeys()
        for batch, texts in text_batches(batches):
            found, left = [], []
            for text in texts:
                words = text.split()
                runs = [(start + first, length, period) for first, end in stretches(keys.of(words), least)
                        for start, length, period in runs_of(words[first:end]) if length >= least]
                if runs:
                    gone = np.zeros(len(words), bool)
                    for start, length, period in runs:
                        gone[start + period:start + length] = True
                    words = [words[at] for at in np.flatnonzero(~gone).tolist()]
                found.append([dict(zip(("start", "length", "period"), run)) for run in sorted(runs, key=lambda r: (r[0], r[2]))])
                left.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(found, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed_text"])
    return find


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed_text): the runs (start, length, period) of each document, in words from 0, by
    start and period, and its words joined by blanks, less the repetitions that follow a run's first period.

    Words are cut at ASCII blanks and compared as they are. A run is at least ``least`` words and two periods long
    and has no smaller period. Null and empty texts have no runs and an empty collapsed text. Repeated rows
    are judged alike, rows without doc_id are left out, and an empty table gives no rows.
    """
    return texts_of(docs).mapInArrow(
        _find(least), "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")


def longest_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """How repetitive each document is: its number of runs, the longest one (ties: the first, then that of the
    smallest period; null without runs), and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        run.length.alias("length"), (-run.start).alias("start"), (-run.period).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return (periodic_runs(docs, least).select("*", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length"),
        (-F.col("best.period")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256")))

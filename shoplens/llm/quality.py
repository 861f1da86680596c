"""Quality classifier from weak labels: which documents are junk or abusive?

Simple rules, which overlap and err, vote on every document. Expectation-maximisation over the counts
of all vote patterns estimates how often each rule is right, and so how likely a document with given
votes is bad; documents that people have labelled, if any, anchor the estimates. Those probabilities
are the labels that train a linear scorer over hashed words and coarse statistics, which then judges
every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import Recent, matching, read_table, stored, text_batches, texts_of, without_rows

#: Words of abuse, each half a rule of its own.
INSULTS = ("idiot moron loser scum clown bastard imbecile jerk crybaby halfwit dimwit fool".split(),
           "stupid pathetic worthless disgusting trash dumb filthy ugly braindead garbage".split())
#: About as many documents with weak labels train the scorer; they are drawn by a hash of doc_id.
TRAINING_DOCS = 12_000
#: About as many documents labelled as abusive or not show which word beginnings mark abuse.
LABELLED_DOCS = 20_000
#: A beginning of this many bytes marks abuse if at least this share of the abusive documents has it,
#: The scorer gets at most so many word beginnings that mark abuse, the most frequent ones first.
MOST_MARKS = 1000
#: and this many times the share of the others.
START_BYTES, LEAST_SHARE, LEAST_RATIO = 4, 0.01, 50
#: The scorer ignores hashed features that fewer training documents have.
LEAST_DOCS = 12
FEATURES = 1 << 22
#: Pull of the scorer's weights towards zero, in documents.
PENALTY = 2
#: A document is rejected if the scorer finds it junk or abusive with at least this probability.
REJECT_AT = 0.5

KINDS = ("junk", "abusive")
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32 for b in range(256))
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?/@_")
_CAPITALS = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_RUN = re.compile(rb"([!-/:-@\[-`{-~])\1+")


@dataclass(frozen=True)
class Look:
    """What the rules and the scorer see of a text."""

    words: frozenset[bytes]
    votes: dict[str, tuple[int, ...]]
    shape: tuple[bytes, ...]


def look_at(text: bytes, marks: frozenset[bytes] = frozenset()) -> Look:
    """Words (A-Z in lower case, no ASCII punctuation), the votes for each kind (1 for, 0 against) and coarse
    statistics. ``marks`` are beginnings of words that mark abuse."""
    parts, spoken = text.split(), text.translate(_LETTERS).split()
    words, count = frozenset(spoken), max(1, len(parts))
    without = lambda some: len(text) - len(text.translate(None, some))
    symbols = without(_SYMBOLS) / max(1, len(text))
    capitals = without(_CAPITALS) / max(1, without(_CAPITALS) + without(_LOWER))
    repeats = sum(map(bytes.__eq__, spoken, spoken[1:])) / count
    runs = len(_RUN.findall(text)) / count
    bare = sum(len(part) == 1 and part in _SYMBOLS for part in parts) / count
    variety = len(words) / max(1, len(spoken))
    junk = (symbols > 0.04, runs > 0.2, bare > 0.2, capitals > 0.4, repeats > 0.2, len(spoken) > 30 and variety < 0.2)
    insults = [len(words.intersection(part)) for part in _INSULTS]
    marked = sum(word[:START_BYTES] in marks for word in words)
    abusive = (insults[0] > 0, insults[1] > 0, sum(insults) > 1, marked > 0, marked > 1)
    shape = tuple(b"\0%s %d" % (name, min(9, int(10 * value))) for name, value in (
        (b"symbols", 5 * symbols), (b"capitals", capitals), (b"repeats", repeats), (b"runs", runs), (b"bare", bare), (b"insults", sum(insults) / 10), (b"marks", marked / 10)))
    return Look(words, {"junk": tuple(map(int, junk)), "abusive": tuple(map(int, abusive))}, shape)


_INSULTS = [frozenset(word.encode() for word in part) for part in INSULTS]


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document is bad, for each pattern of votes (a row of 0 and 1).

    ``counts`` has the number of documents with each pattern in three columns: unlabelled, labelled good
    and labelled bad. Expectation-maximisation starts from "any vote means bad".
    """
    bad = np.where(patterns.any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        weight, other = counts[:, 0] * bad + counts[:, 2], counts[:, 0] * (1 - bad) + counts[:, 1]
        share = (weight.sum() + 1) / (counts.sum() + 2)
        hit = (weight @ patterns + 1) / (weight.sum() + 2)  # how often a rule fires on bad documents ...
        false = (other @ patterns + 0.01) / (other.sum() + 2)  # ... and on good ones
        odds = np.log(share / (1 - share)) + patterns @ np.log(hit / false) + (1 - patterns) @ np.log((1 - hit) / (1 - false))
        bad = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return bad


def _feature(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) % FEATURES


def fit_scorer(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 150) -> dict[int, float]:
    """Logistic regression on binary features, by full-batch gradient steps with per-weight scaling. Returns
    the weight of each feature that is frequent enough; -1 is the intercept."""
    found, where = np.unique(np.concatenate([*rows, np.zeros(0, np.int64)]), return_inverse=True)
    frequent = np.bincount(where, minlength=len(found)) >= LEAST_DOCS
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])[frequent[where]]
    column = (np.cumsum(frequent) - 1)[where[frequent[where]]]
    size = np.bincount(column, minlength=frequent.sum()) if len(column) else np.zeros(0)
    weights, intercept = np.zeros(len(size)), 0.0
    speed, push = np.zeros(len(size)), 0.0
    for _ in range(rounds if len(rows) else 0):
        score = intercept + np.bincount(doc, weights[column], len(rows))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = (np.bincount(column, error[doc], len(weights)) + PENALTY * weights) / (size + PENALTY)
        speed, push = 0.9 * speed - 0.05 * slope, 0.9 * push - 0.05 * error.mean()
        weights, intercept = weights + speed, intercept + push
    return {-1: intercept} | dict(zip(found[frequent].tolist(), weights.tolist()))


_VOTES = ", ".join(f"{kind} array<int>" for kind in KINDS)


def _vote_columns(looks: list[Look]) -> list[pa.Array]:
    return [pa.array([look.votes[kind] for look in looks], pa.list_(pa.int32())) for kind in KINDS]


def _word_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        starts = [sorted({word[:START_BYTES] for word in text.translate(_LETTERS).split()}) for text in texts]
        yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(starts, pa.list_(pa.binary()))], ["toxic", "starts"])


def _share_of(ids: DataFrame, wanted: int) -> Column:
    """A condition that holds for about ``wanted`` rows, drawn by a hash of doc_id."""
    count = ids.count()
    return F.xxhash64("doc_id") < (wanted << 64) // count - (1 << 63) if wanted < count else F.lit(True)


def abuse_marks(texts: DataFrame, labels: DataFrame) -> frozenset[bytes]:
    """Beginnings of words that labelled documents show to mark abuse, in whatever language."""
    labelled = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    starts = stored(matching(texts, labelled.where(_share_of(labelled, LABELLED_DOCS)))
                    .mapInArrow(_word_starts, "toxic int, starts array<binary>"), "word-starts")
    sizes = {row["toxic"]: row["count"] for row in starts.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return frozenset()
    found = (starts.select("toxic", F.explode("starts").alias("start")).groupBy("start")
             .agg((F.sum("toxic") / sizes[1]).alias("bad"), (F.sum(1 - F.col("toxic")) / sizes[0]).alias("good"))
             .where((F.col("bad") >= LEAST_SHARE) & (F.col("bad") >= LEAST_RATIO * F.col("good"))))
    return frozenset(bytes(row["start"]) for row in found.orderBy(F.desc("bad"), "start").limit(MOST_MARKS).collect())


def fit_scorers(docs: DataFrame, labels: DataFrame, marks: frozenset[bytes],
                training_docs: int = TRAINING_DOCS) -> dict[str, dict[int, float]]:
    """A scorer for each kind of bad document. The label model uses the votes on all documents."""
    def votes_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *_vote_columns([look_at(text, marks) for text in texts])], ["doc_id", *KINDS])

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches):
            looks = [look_at(text, marks) for text in texts]
            rows = [sorted({_feature(word) for word in [*look.words, *look.shape]}) for look in looks]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), *_vote_columns(looks)], ["features", *KINDS])

    texts = texts_of(docs)
    votes = stored(texts.mapInArrow(votes_on, f"doc_id long, {_VOTES}"), "votes")
    known = labels.select("doc_id", (F.col("quality") == 0).alias("known_junk"),
                          (F.col("toxic") == 1).alias("known_abusive")).dropDuplicates(["doc_id"])
    voted = votes.join(known, "doc_id", "left")
    chance = {}
    for kind in KINDS:
        label = F.col(f"known_{kind}")
        seen = voted.groupBy(kind).agg(F.count_if(label.isNull()), F.count_if(~label), F.count_if(label)).collect()  # 64 rows at most
        patterns = np.array([row[0] for row in seen], float)
        bad = label_model(patterns, np.array([row[1:] for row in seen], float)) if seen else []
        chance[kind] = {tuple(row[0]): p for row, p in zip(seen, bad)}
    sample = texts.where(_share_of(votes, training_docs)).mapInArrow(features_of, f"features array<int>, {_VOTES}").toArrow()
    rows = [row.values.to_numpy() for row in sample["features"]]
    if not rows and any(chance.values()):
        raise ValueError("no document was drawn to train the scorer")
    return {kind: fit_scorer(rows, np.array([chance[kind][tuple(v)] for v in sample[kind].to_pylist()])) for kind in KINDS}


class WordWeights(Recent):
    """Weights of words under a scorer, by hashed feature."""

    def __init__(self, scorer: dict[int, float]) -> None:
        super().__init__()
        self.scorer = scorer

    def make(self, word: bytes) -> float:
        return self.scorer.get(_feature(word), 0.0)


def quality_scores(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """(doc_id, junk, abusive, kept): each document's probabilities of being bad, and whether it stays.

    ``labels`` has doc_id, quality (0 is junk) and toxic (1 is abusive) for some documents, and may be empty.
    Null and empty texts have no words and are scored as such. Repeated rows are scored alike, rows without
    doc_id are left out, and an empty table gives no rows.
    """
    marks = abuse_marks(texts_of(docs), labels)
    scorers = fit_scorers(docs, labels, marks, training_docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = {kind: WordWeights(scorer) for kind, scorer in scorers.items()}
        for batch, texts in text_batches(batches):
            seen = [[*look.words, *look.shape] for look in (look_at(text, marks) for text in texts)]
            columns = []
            for kind in KINDS:
                total = np.array([sum(map(weights[kind].__getitem__, words)) for words in seen]) + scorers[kind][-1]
                columns.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            kept = np.max(columns, axis=0) < REJECT_AT
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), pa.array(kept)], ["doc_id", *KINDS, "kept"])

    return texts_of(docs).mapInArrow(score, "doc_id long, junk double, abusive double, kept boolean")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that the classifier keeps."""
    rejected = stored(quality_scores(docs, labels).where("NOT kept").select("doc_id").distinct(), "rejected")
    return without_rows(docs, rejected)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document junk or abusive, and which documents stay?"""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

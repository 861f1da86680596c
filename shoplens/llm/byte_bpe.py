"""Byte-level BPE: encode documents to token ids and back, by a published rank file.

Pairs wait in a queue made of bitmaps: each merge rank has a bucket of places in the text, and two
levels of bitmaps tell which ranks have one. Finding the first set bit gives the next merge in
constant time, so a very long run without blanks takes time in proportion to its length. Entries
that a later merge has outdated are skipped when they come up.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.corpus import Recent, read_table, text_batches, texts_of

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The vocabulary's published split pattern; each match is encoded on its own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: In UTF-8, Latin, Greek and Cyrillic letters begin with lower bytes than this. Unicode has had them all for long.
LATER_SCRIPTS = 0xD5


@functools.lru_cache(maxsize=1)
def newer_characters() -> dict[int, int]:
    """Characters that this module's patterns take for letters or numbers, but the tiktoken library's don't, as it
    knows an older Unicode. Each has a stand-in that is neither for both."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    either = r"[\p{L}\p{N}]"
    single = tiktoken.Encoding("characters", pat_str=either, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    known = set(bytes(single.encode_ordinary(every)).decode())
    return {ord(one): 0xE000 for one in regex.findall(either, every) if one not in known}


def pieces_of(text: str) -> list[str]:
    """The matches of the split pattern, as the tiktoken library finds them."""
    if not text.isascii() and np.frombuffer(text.encode(), np.uint8).max() >= LATER_SCRIPTS:
        newer = newer_characters()
        if any(ord(one) in newer for one in set(text)):
            return [text[match.start():match.end()] for match in PIECES.finditer(text.translate(newer))]
    return PIECES.findall(text)


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the adjacent pair of lowest rank merges first, the leftmost of equals."""
    size, rank_of = len(piece), ranks.get
    after = list(range(1, size + 2))  # start of the next token, by a token's start
    before = list(range(-1, size))
    pair_rank = [rank_of(piece[i:i + 2]) for i in range(size - 1)] + [None]

    # The queue: a heap of places for each rank that has any; in ``leaves``, a bit for each such rank,
    # 64 ranks to a leaf; in ``leaf_map``, a bit for each leaf that is not zero.
    places: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    leaf_map = 0
    new = [(rank, place) for place, rank in enumerate(pair_rank) if rank is not None]
    while True:
        for rank, place in new:
            if rank in places:
                heapq.heappush(places[rank], place)
            else:
                places[rank] = [place]
                leaf = rank >> 6
                leaves[leaf] = leaves.get(leaf, 0) | 1 << (rank & 63)
                leaf_map |= 1 << leaf
        if not leaf_map:
            break
        leaf = (leaf_map & -leaf_map).bit_length() - 1  # the first bit set in either level gives the lowest rank
        bits = leaves[leaf]
        rank = leaf << 6 | (bits & -bits).bit_length() - 1
        waiting = places[rank]
        left = heapq.heappop(waiting)
        if not waiting:
            del places[rank]
            leaves[leaf] = bits = bits & (bits - 1)
            if not bits:
                leaf_map &= leaf_map - 1
        new = []
        if pair_rank[left] != rank:
            continue  # a merge next to it has outdated this entry
        middle = after[left]
        right = after[left] = after[middle]
        pair_rank[middle] = pair_rank[left] = None
        if right < size:
            before[right] = left
            pair_rank[left] = rank = rank_of(piece[left:after[right]])
            if rank is not None:
                new.append((rank, left))
        if left:
            start = before[left]
            pair_rank[start] = rank = rank_of(piece[start:right])
            if rank is not None:
                new.append((rank, start))
    ids, place = [], 0
    while place < size:
        ids.append(ranks[piece[place:after[place]]])
        place = after[place]
    return ids


class ByteBpe(Recent):
    """An encoder that remembers the ids (little-endian, 32 bits) of the pieces it met lately."""

    def __init__(self, rank_file: bytes) -> None:
        super().__init__()
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}

    def make(self, piece: str) -> bytes:
        raw = piece.encode()
        ids = [self.ranks[raw]] if raw in self.ranks else merge_piece(raw, self.ranks)
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, pieces_of(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def _load(rank_file: bytes) -> ByteBpe:
    """The encoder, made once in each Python worker."""
    return ByteBpe(rank_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*arrays, np.zeros(0, np.uint32)]).astype(np.int32)))


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, token_ids) of each document's whole text, without special tokens.

    A null or empty text gives an empty list, a repeated row repeats its result, a row without doc_id is
    left out, and an empty table gives no rows. The rank file is read here and sent along with the tasks.
    """
    rank_file = _read(rank_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(rank_file)
        for batch, texts in text_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists([bpe.encode(text.decode()) for text in texts])], ["doc_id", "token_ids"])

    return texts_of(docs).mapInArrow(encode, "doc_id long, token_ids array<int>")


def _ids_of(batch: pa.RecordBatch) -> list[np.ndarray]:
    lists = batch.column(batch.schema.get_field_index("token_ids"))
    ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
    return [ids[start:end] for start, end in zip(ends[:-1], ends[1:])]


def decode_documents(tokens: DataFrame, rank_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded) of (doc_id, token_ids) rows: the bytes that the ids stand for,
    and a digest of the ids as little-endian unsigned 32-bit integers."""
    rank_file = _read(rank_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _load(rank_file)
        for batch in batches:
            rows = _ids_of(batch)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(map(len, rows), pa.int64()),
                pa.array([hashlib.sha256(ids.tobytes()).hexdigest() for ids in rows], pa.string()),
                pa.array([bpe.decode(ids) for ids in rows], pa.binary())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded"])

    return tokens.mapInArrow(decode, "doc_id long, n_tokens long, ids_sha256 string, decoded binary")


def byte_bpe_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    tokens = encode_documents(read_table(spark, folder, "documents"), path)
    return decode_documents(tokens, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))

"""Token-id files for training: patched frame-of-reference blocks, in ascending document order.

A file is a Parquet file of segments. A segment holds the token ids of consecutive whole documents, cut
into blocks of 256 ids. A block stores its smallest id, then every id's distance from it in as many
bits as 90 % of the distances need; the others are patched in from the segment's exception list. Each
segment indexes the byte where each block starts, so a reader can fetch any range of ids on its own.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.corpus import Recent, read_table, text_batches, texts_of
from shoplens.session import scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BLOCK_IDS = 256
#: Share of a block's ids that its bit width must hold.
FITTING = 0.9

#: A segment holds the ids of about so many bytes of text, which bounds the memory that packing and unpacking take.
SEGMENT_BYTES = 2 << 20

#: Signs at the end of a word are a unit of their own.
SIGNS = string.punctuation.encode()
#: Letters below this character are treated alike by all versions of Unicode.
LATIN_END = "\u0250"
#: Byte-level tokenizers write printable bytes as themselves and the others as characters from U+0100 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + at for at, byte in enumerate(_HIDDEN)}

SEGMENTS = ("file_no int, first_id long, doc_ids array<long>, doc_tokens array<long>, bases array<int>, "
            "widths array<int>, block_starts array<long>, packed binary, patch_places array<int>, patches array<int>")


def pack_blocks(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Pack ids (below 2 ** 31) into blocks; the last block is padded with its last id."""
    count = -(-len(ids) // BLOCK_IDS)
    rows = np.concatenate([ids, np.repeat(ids[-1:], count * BLOCK_IDS - len(ids))]).astype(np.int64).reshape(count, BLOCK_IDS)
    bases = rows.min(axis=1, initial=1 << 31) if count else np.zeros(0, np.int64)
    rows = rows - bases[:, None]
    fitting = int(FITTING * (BLOCK_IDS - 1))
    ranked = np.partition(rows, fitting, axis=1)[:, fitting] if count else bases
    widths = np.ceil(np.log2(ranked + 1)).astype(np.int64)  # bits that hold the percentile
    patched = rows >> widths[:, None] > 0
    starts = np.concatenate([[0], np.cumsum(widths * BLOCK_IDS // 8)])
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        whole = "<u2" if width <= 16 else "<u4"
        bits = np.unpackbits(rows[at].astype(whole).view(np.uint8), axis=1, bitorder="little")
        bits = bits.reshape(len(at), BLOCK_IDS, -1)[:, :, :width].reshape(len(at), -1)
        packed[starts[at][:, None] + np.arange(width * BLOCK_IDS // 8)] = np.packbits(bits, axis=1, bitorder="little")
    places = np.flatnonzero(patched.ravel())
    return {"bases": bases, "widths": widths, "block_starts": starts[:-1], "packed": packed,
            "patch_places": places, "patches": rows.ravel()[places]}


def unpack_blocks(bases: np.ndarray, widths: np.ndarray, block_starts: np.ndarray, packed: np.ndarray,
                  patch_places: np.ndarray, patches: np.ndarray) -> np.ndarray:
    """The ids of packed blocks, padding included."""
    rows = np.zeros((len(bases), BLOCK_IDS), np.int64)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        own = packed[block_starts[at][:, None] + np.arange(width * BLOCK_IDS // 8)]
        whole = "<u2" if width <= 16 else "<u4"
        bits = np.zeros((len(at), BLOCK_IDS, 8 * np.dtype(whole).itemsize), np.uint8)
        bits[:, :, :width] = np.unpackbits(own, axis=1, bitorder="little").reshape(len(at), BLOCK_IDS, width)
        rows[at] = np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little").view(whole)
    rows.ravel()[patch_places] = patches
    return (rows + bases[:, None]).ravel()


class WordTokens(Recent):
    """Ids (little-endian, 32 bits) of blank-separated words. The tokenizer drops white space and merges
    within words only, so a text's ids are those of its words in a row."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def make(self, word: bytes) -> bytes:
        stem = word.rstrip(SIGNS)
        text = stem.decode().lower()
        if text.isalpha() and (text.isascii() or max(text) < LATIN_END):
            # Latin letters alone are one unit, so the model can have them without normalising and splitting.
            if not text.isascii():
                text = text.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = array("I", [token.id for token in self.model.tokenize(text)]).tobytes()
            return ids + self[word[len(stem):]] if len(stem) < len(word) else ids
        return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()


@functools.lru_cache(maxsize=1)
def _load(definition: str) -> WordTokens:
    """The encoder, made once in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
    return WordTokens(definition)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Tokenise whole documents, end each with ``end_id`` and write them in ascending doc_id order.

    Files are ranges of doc_id, in the order of file_no. A null or empty text is its end id alone; a
    repeated row is written again; rows without doc_id are left out; an empty table gives no segments.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, first = _load(definition), 0
        for batch, texts in text_batches(batches, SEGMENT_BYTES):
            encoded = [b"".join([*map(tokens.__getitem__, text.split()), end]) for text in texts]
            counts = [len(x) // 4 for x in encoded]
            blocks = pack_blocks(np.frombuffer(b"".join(encoded), "<u4"))
            row = {"file_no": TaskContext.get().partitionId(), "first_id": first,
                   "doc_ids": batch.column(0).to_pylist(), "doc_tokens": counts,
                   **{name: x.tobytes() if name == "packed" else x for name, x in blocks.items()}}
            yield pa.RecordBatch.from_pylist([row], schema=_ARROW)
            first += sum(counts)

    (texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENTS).write.parquet(path))


_ARROW = pa.schema([
    ("file_no", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())), ("bases", pa.list_(pa.int32())), ("widths", pa.list_(pa.int32())),
    ("block_starts", pa.list_(pa.int64())), ("packed", pa.binary()), ("patch_places", pa.list_(pa.int32())),
    ("patches", pa.list_(pa.int32()))])


Batches = Iterator[pa.RecordBatch]
DOCUMENTS = "doc_id long, start long, token_ids array<int>"


def read_token_files(spark: SparkSession, path: str, then: Callable[[Batches], Batches] | None = None,
                     schema: str = DOCUMENTS) -> DataFrame:
    """(doc_id, start, token_ids): each document's ids, its end id included, and how many ids come before it.

    ``then`` makes rows of ``schema`` from these in the same Python worker, so that the ids needn't be sent to another."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = (segments.select("file_no", F.explode("doc_tokens").alias("n"))
             .groupBy("file_no").agg(F.sum("n").alias("n")).orderBy("file_no").collect())  # one row for each file
    before, total = {}, 0
    for row in sizes:
        before[row["file_no"]] = total
        total += row["n"]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: batch.column(name)[row] for name in batch.schema.names}
                arrays = [own[x].values.to_numpy() for x in ("bases", "widths", "block_starts")]
                ids = unpack_blocks(*arrays, np.frombuffer(own["packed"].as_buffer(), np.uint8),
                                    own["patch_places"].values.to_numpy(), own["patches"].values.to_numpy())
                ends = np.cumsum([0, *own["doc_tokens"].as_py()])
                starts = ends[:-1] + before[own["file_no"].as_py()] + own["first_id"].as_py()
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[:ends[-1]], pa.int32()))
                yield pa.RecordBatch.from_arrays([own["doc_ids"].values, pa.array(starts), lists], ["doc_id", "start", "token_ids"])

    return segments.mapInArrow(lambda batches: then(documents(batches)) if then else documents(batches), schema)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()),
                                          pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files, read them back, and give each document's place and checksum.

    ``tokenizer_dir`` holds the tokenizer's definition; it defaults to the environment variable TOKENIZER_DIR.
    """
    definition = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = scratch_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), definition, path)
    return read_token_files(spark, path, _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")

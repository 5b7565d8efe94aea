"""Token ids of a corpus as length-delimited binary records, with an index of offsets.

Documents are encoded in ascending order of their id and written to one file per partition.  A record is

    8 bytes  length of the data           4 bytes  masked CRC-32C of those 8 bytes
    n bytes  ids, 16 or 32 bits unsigned  4 bytes  masked CRC-32C of the data

all little-endian.  Ids take 16 bits if the vocabulary allows it; the ending of a file's name (``u2``, ``u4``) says how many
bytes they have.  The index is a Parquet table with a row per document: ``doc_id``, the file, the record's
offset and the position of its first token in the corpus; any selection and order of its rows can be read back.
A task that runs again writes a new file, and the index names only files of tasks that were committed.

Defined results: null and empty texts hold only the end id; null document ids come first; documents with
equal ids are ordered by text; other columns are left out.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from strata.llm.arrow_text import distinct, pieces, ragged
from strata.llm.crc32c import crc32c, masked
from strata.llm.vocabulary import NOTHING, Vocabulary, special_hash, vocabulary_words

#: Words whose ids a worker remembers, and the most bytes read from a file at once.
REMEMBERED_WORDS = 600_000
READ_BYTES = 8_000_000

_LENGTH, _SUM = 8, 4  # bytes of a record's length and of a checksum


class WordEncoder:
    """Ids of texts from the tokenizer, which is asked once for each word as long as it is remembered."""

    def __init__(self, vocabulary_json: str) -> None:
        self.specials = Vocabulary.parse(vocabulary_json).specials
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.forget()

    def forget(self) -> None:
        hashes = np.array([NOTHING, *map(special_hash, self.specials.values())], np.uint64)
        self.slots = np.argsort(hashes)  # the place of each known word in ``lengths``
        self.known = hashes[self.slots]
        self.lengths = np.array([0] + [1] * len(self.specials), np.int64)
        self.ids = np.array(list(self.specials.values()), np.uint32)

    def split(self, texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        """The joined texts, where each word that is encoded alone begins, its hash, and the number of words before each text."""
        return vocabulary_words(texts, self.specials)

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word and all ids, from the tokenizer."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.uint32)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text and all ids, with ``end`` after each text."""
        joined, edges, hashes, ends = self.split(texts)
        codes, unique, where = distinct(hashes)
        if len(self.slots) > REMEMBERED_WORDS:
            self.forget()
        order = np.argsort(unique)
        at = np.searchsorted(self.known, unique[order])
        is_new = self.known[np.minimum(at, len(self.known) - 1)] != unique[order]
        new = order[is_new]
        lengths, ids = self.word_ids([joined[a:b] for a, b in zip(edges[where[new]].tolist(), edges[where[new] + 1].tolist(), strict=True)])
        slots = np.empty(len(unique), np.int64)
        slots[order[~is_new]] = self.slots[at[~is_new]]
        slots[new] = np.arange(len(self.lengths), len(self.lengths) + len(new))
        self.known = np.insert(self.known, at[is_new], unique[new])
        self.slots = np.insert(self.slots, at[is_new], slots[new])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        words = slots[codes]
        before = np.concatenate([[0], np.cumsum(self.lengths[words])])[ends]
        return np.diff(before) + 1, np.insert(self.ids[ragged(self.lengths, words)], before[1:], np.uint32(end))


@lru_cache(maxsize=1)
def word_encoder(vocabulary_json: str) -> WordEncoder:
    """This worker's WordEncoder; Spark runs a task on each core, so the tokenizer starts no threads."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(vocabulary_json)


def _parts(values: np.ndarray, width: int) -> np.ndarray:
    """Numbers cut into parts of ``width`` bytes, a row for each."""
    return values.view(f"<u{width}").reshape(len(values), -1)


def framed(lengths: np.ndarray, ids: np.ndarray, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the records of consecutive id lists, and the size of each record."""
    head, foot = (_LENGTH + _SUM) // width, _SUM // width  # in ids
    ends = np.cumsum(lengths + head + foot)
    starts = ends - (lengths + head + foot)
    heads, data = (lengths * width).astype("<u8"), ids.astype(f"<u{width}", copy=False)
    out = np.empty(ends[-1] if len(ends) else 0, f"<u{width}")
    out[starts[:, None] + np.arange(_LENGTH // width)] = _parts(heads, width)
    out[(starts + _LENGTH // width)[:, None] + np.arange(foot)] = _parts(masked(crc32c(heads.view(np.uint8), np.full(len(heads), _LENGTH))), width)
    out[np.repeat(starts + head - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(data))] = data
    out[(ends - foot)[:, None] + np.arange(foot)] = _parts(masked(crc32c(data.view(np.uint8), lengths * width)), width)
    return out.view(np.uint8), (ends - starts) * width


def unframed(data: np.ndarray, sizes: np.ndarray, width: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids in each of consecutive records, and all ids as 32-bit numbers; a damaged record is an error."""
    head, foot = (_LENGTH + _SUM) // width, _SUM // width
    values, ends = data.view(f"<u{width}"), np.cumsum(sizes // width)
    starts = ends - sizes // width

    def stored(at: np.ndarray, size: int) -> np.ndarray:
        return np.ascontiguousarray(values[at[:, None] + np.arange(size // width)]).view(f"<u{size}").ravel()

    heads = stored(starts, _LENGTH)
    if (heads != sizes - _LENGTH - 2 * _SUM).any() or (masked(crc32c(heads.view(np.uint8), np.full(len(heads), _LENGTH))) != stored(starts + _LENGTH // width, _SUM)).any():
        raise ValueError("a record's length is damaged")
    lengths = heads.astype(np.int64) // width
    ids = values[np.repeat(starts + head - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())]
    if (masked(crc32c(ids.view(np.uint8), lengths * width)) != stored(ends - foot, _SUM)).any():
        raise ValueError("a record's data are damaged")
    return lengths, ids.astype("<u4", copy=False)


def write_records(documents: DataFrame, vocabulary_json: str, folder: str, end: int = 0, text: str = "text") -> DataFrame:
    """Write all documents beneath ``folder`` (shared storage, not yet used) and return the index."""
    spark = documents.sparkSession
    vocabulary = spark.sparkContext.broadcast(vocabulary_json)
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(f"{path}/records")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_encoder(vocabulary.value), TaskContext.get().partitionId()
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else 4
        name = f"records/{uuid.uuid4().hex}.u{width}"
        store, at = fs.FileSystem.from_uri(folder)
        offset = first = 0
        with store.open_output_stream(f"{at}/{name}") as out:
            for piece in pieces(batches, "text"):
                lengths, ids = encoder.encode(piece["text"], end)
                data, sizes = framed(lengths, ids, width)
                out.write(data)
                n = len(sizes)
                yield pa.record_batch([piece["doc_id"], pa.array([shard] * n, pa.int32()), pa.array([name] * n), pa.array(offset + np.cumsum(sizes) - sizes),
                                       pa.array(sizes), pa.array(first + np.cumsum(lengths) - lengths), pa.array(lengths)], ["doc_id", "shard", "file", "offset", "size", "first", "n_tokens"])
                offset, first = offset + len(data), first + len(ids)

    (documents.select("doc_id", F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, shard int, file string, offset bigint, size bigint, first bigint, n_tokens bigint")
     .write.parquet(f"{folder}/shards"))
    shards = spark.read.parquet(f"{folder}/shards")
    # One row for each file: small enough for a single window.
    before = shards.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return shards.join(F.broadcast(before), "shard").select("doc_id", "file", "offset", "size", (F.col("before") + F.col("first")).alias("start"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, in its order: ``doc_id``, ``start``, ``n_tokens``, ``ids`` (32-bit binary)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            files, offsets, sizes = batch["file"].to_pylist(), batch["offset"].to_numpy(), batch["size"].to_numpy()
            i = 0
            while i < batch.num_rows:
                if files[i] != name:
                    name = files[i]
                    file = store.open_input_file(f"{at}/{name}")
                j = i + 1  # records that follow each other are read at once
                while j < batch.num_rows and files[j] == name and offsets[j] == offsets[j - 1] + sizes[j - 1] and offsets[j] + sizes[j] - offsets[i] <= READ_BYTES:
                    j += 1
                data = np.frombuffer(file.read_at(int(sizes[i:j].sum()), int(offsets[i])), np.uint8)
                lengths, ids = unframed(data, sizes[i:j], int(name[-1]))
                bounds = pa.array(np.concatenate([[0], np.cumsum(lengths * 4)]), pa.int32())
                packed = pa.Array.from_buffers(pa.binary(), j - i, [None, bounds.buffers()[1], pa.py_buffer(ids)])
                yield pa.record_batch([batch["doc_id"][i:j], batch["start"][i:j], pa.array(lengths), packed], ["doc_id", "start", "n_tokens", "ids"])
                i = j

    return index.mapInArrow(run, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, start bigint, n_tokens bigint, ids binary")

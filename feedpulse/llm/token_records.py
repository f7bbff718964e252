"""Token ids of documents as checksummed binary records with an offset index.

Each shard is two files. In the record file a record is: payload length (8 bytes), masked
checksum of these 8 bytes (4), payload, masked checksum of the payload (4); a payload is
the document id (8, signed) followed by its token ids (2 each if the vocabulary has at
most 65,536 entries, else 4; the shard table says which). All numbers are little-endian. The index file has 24 bytes per record: document id, offset of the record
and number of tokens, so a shuffled reader can seek to any record. Checksums are CRC-32,
rotated right by 15 bits plus a constant, so that checksummed data can itself hold
checksums.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.pieces import encode_pieces, load_tokenizer, read_tokenizer
from feedpulse.llm.text import KEPT, in_clean_worker

#: Words that a worker remembers before it sorts out those not met again (about 60 MB).
REMEMBERED = 250_000
INDEX = np.dtype([("id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])
SHARDS = "name string, id_bytes int, first_id bigint, last_id bigint, n_records bigint, n_tokens bigint"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_checksum(size)), payload, struct.pack("<I", masked_checksum(payload))))


def read_record(file) -> bytes | None:
    """The next record's payload, or None at the end of the file; raises if it is damaged."""
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_checksum(head[:8]):
        raise ValueError("damaged record length")
    (size,) = struct.unpack("<Q", head[:8])
    payload, check = file.read(size), file.read(4)
    if len(payload) < size or len(check) < 4 or struct.unpack("<I", check)[0] != masked_checksum(payload):
        raise ValueError("damaged record")
    return payload


class TextEncoder:
    """Encodes texts whose tokenizer drops white space, so that words are independent."""

    def __init__(self, content: str):
        self._tokenizer = load_tokenizer(content)
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._ids: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of each text in ``id_type``, equal to encoding it whole."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self._ids) > REMEMBERED:
            # words that recur come back from here; the others go with the next change
            self._before, self._ids = self._ids, {}
        known, before = self._ids, self._before
        new = set().union(*cut).difference(known)
        known.update((word, before[word]) for word in new.intersection(before))
        new = list(new.difference(known))
        known.update(zip(new, (array(self.id_type.char, ids).tobytes() for ids in encode_pieces(self._tokenizer, new, lower=True)), strict=True))
        return [b"".join(map(known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=1)
def _encoder(content: str) -> TextEncoder:
    return TextEncoder(content)


KEPT.append(_encoder.cache_clear)


def write_token_records(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id: str = "doc_id", text: str = "text", shards: int | None = None
) -> DataFrame:
    """Write all documents in ascending id order and return the table of shards.

    ``path`` is a new folder on storage that all executors share. ``tokenizer_file`` is a
    tokenizer that drops white space. Each text (null: empty) is encoded whole and ends
    with ``end_id``. A repeated task writes files of its own; only those named in the
    shard table, which is stored last at ``path``/shards, belong to the data set. Rows
    with a null id are written first, under the smallest 64-bit number.
    """
    content = read_tokenizer(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content)
        end, width = np.array([end_id], encoder.id_type).tobytes(), encoder.id_type.itemsize
        store, folder = fs.FileSystem.from_uri(path)
        name, index, at = f"{folder}/{uuid.uuid4().hex}", [], 0
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{name}.records") as out:
            for batch in batches:
                for i in range(0, batch.num_rows, 200):
                    part = batch.slice(i, 200)
                    keys = part.column(0).fill_null(-(1 << 63)).to_pylist()
                    for key, ids in zip(keys, encoder.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                        record = frame(struct.pack("<q", key) + ids + end)
                        out.write(record)
                        index.append((key, at, len(ids) // width + 1))
                        at += len(record)
        pa.default_memory_pool().release_unused()
        rows = np.array(index, INDEX)
        with store.open_output_stream(f"{name}.index") as out:
            out.write(rows.tobytes())
        if index:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([name.rpartition("/")[2]]),
                    pa.array([width], pa.int32()),
                    *(pa.array([x], pa.int64()) for x in (index[0][0], index[-1][0], len(index), int(rows["n_tokens"].sum()))),
                ],
                ["name", "id_bytes", "first_id", "last_id", "n_records", "n_tokens"],
            )

    keyed = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    ranged = keyed.repartitionByRange(shards, "id") if shards else keyed.repartitionByRange("id")
    written = ranged.sortWithinPartitions("id").mapInArrow(run, SHARDS)
    written.write.parquet(f"{path}/shards")
    return read_shards(docs.sparkSession, path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a written folder with ``start``: the tokens in all shards before."""
    before = Window.orderBy("first_id", "last_id", "name").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{path}/shards").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a written folder back: id, start (tokens of all documents before), n_tokens, ids.

    ``ids`` is the binary sequence of little-endian unsigned 32-bit ids. Lengths and checksums of every record
    are verified, and the index must agree with the records.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name, width, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with store.open_input_stream(f"{folder}/{name}.index") as file:
                    index = np.frombuffer(file.read(), INDEX)
                starts = start + np.cumsum(index["n_tokens"]) - index["n_tokens"]
                with store.open_input_stream(f"{folder}/{name}.records", buffer_size=1 << 20) as file:
                    for i in range(0, len(index), 500):
                        part = index[i : i + 500]
                        payloads = [read_record(file) or b"" for _ in part]
                        if [struct.unpack("<q", p[:8])[0] for p in payloads] != part["id"].tolist():
                            raise ValueError(f"the index of {name} does not match its records")
                        ids = [np.frombuffer(p, f"<u{width}", offset=8).astype("<u4") for p in payloads]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(part["id"]),
                                pa.array(starts[i : i + 500]),
                                pa.array([len(x) for x in ids], pa.int64()),
                                pa.array([x.tobytes() for x in ids], pa.binary()),
                            ],
                            ["id", "start", "n_tokens", "ids"],
                        )

    shards = read_shards(spark, path).select("name", "id_bytes", "start")
    return shards.repartition(max(1, shards.count()), "name").mapInArrow(in_clean_worker(run), "id bigint, start bigint, n_tokens bigint, ids binary")

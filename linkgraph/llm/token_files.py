"""Token ids as Arrow files of equal-length sequences.

A file holds the documents of one range of doc_id as one stream of ids, cut into
sequences of equal length:

* ``ids``: fixed-size list, the sequence, as uint16 if the vocabulary allows it and
  else as uint32;
* ``mask``: fixed-size list of uint8, eight positions to a byte with the first in the
  lowest bit; 1 for an id and 0 for the padding that fills up the file's last sequence;
* ``documents``: the documents that begin in the sequence, with their position.

Fixed-size lists lie end to end in an Arrow file, so a reader maps the file into
memory and takes any sequence without copying or parsing (`SequenceFile`).

Tasks write under names of their own and hand them on with what the files hold.
Only files of attempts that Spark accepted are in the returned table, so a lost
executor or a repeated task leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.shipping import ship_by_value
from linkgraph.llm.tokens import read_vocabulary, text_encoder
from linkgraph.llm.workers import joined_batches, small_batches
from linkgraph.session import materialize

ship_by_value(__name__)

#: Sequences of a record batch; every batch of a file but its last has as many.
BATCH_SEQUENCES = 256
#: Bytes of text encoded at a time: the more there are, the more often a word is looked up once for many places.
ENCODED_AT_ONCE = 4 << 20
DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("begin", pa.int32())]))


def _schema(length: int, wide: bool) -> pa.Schema:
    ids = pa.uint32() if wide else pa.uint16()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.uint8(), length // 8)), ("documents", DOCUMENTS)])


class _SequenceWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, path: str, length: int, wide: bool):
        filesystem, name = pafs.FileSystem.from_uri(path)
        self.length, self.schema, self.sink = length, _schema(length, wide), filesystem.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.parts: list[bytes] = []
        self.begins: list[tuple[int, int]] = []
        self.waiting = 0  # ids not yet written

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.begins.append((doc_id, self.waiting))
        self.parts.append(ids)
        self.waiting += len(ids) // 4
        full = BATCH_SEQUENCES * self.length
        if self.waiting >= full:
            stream = np.frombuffer(b"".join(self.parts), "<u4")
            whole = self.waiting // full * full
            for i in range(0, whole, full):
                self._write(stream[i:i + full], i)
            self.begins = [(d, at - whole) for d, at in self.begins if at >= whole]
            self.parts, self.waiting = [stream[whole:].tobytes()], self.waiting - whole

    def _write(self, ids: np.ndarray, start: int) -> None:
        rows = -(-len(ids) // self.length)
        mask = np.zeros(rows * self.length, np.uint8)
        mask[:len(ids)] = 1
        padded = np.zeros(rows * self.length, self.schema.field("ids").type.value_type.to_pandas_dtype())
        padded[:len(ids)] = ids
        documents: list[list[dict]] = [[] for _ in range(rows)]
        for doc_id, at in self.begins:
            if start <= at < start + len(ids):
                documents[(at - start) // self.length].append({"doc_id": doc_id, "begin": (at - start) % self.length})
        lists = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(mask, bitorder="little")), self.length // 8),
        ]
        self.writer.write_batch(pa.record_batch([*lists, pa.array(documents, DOCUMENTS)], schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(np.frombuffer(b"".join(self.parts), "<u4"), 0)
        self.writer.close()
        self.sink.close()


class SequenceFile:
    """Random access to the equal-length sequences of one file."""

    def __init__(self, path: str):
        filesystem, name = pafs.FileSystem.from_uri(path)
        local = isinstance(filesystem, pafs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(name) if local else filesystem.open_input_file(name))
        self.length = self.reader.schema.field("ids").type.list_size

    def batch(self, i: int) -> tuple[np.ndarray, np.ndarray, list]:
        """Ids and masks of batch i as matrices over the mapped file, and its documents."""
        batch = self.reader.get_batch(i)
        matrix = lambda name: batch.column(name).flatten().to_numpy(zero_copy_only=True).reshape(batch.num_rows, -1)
        return matrix("ids"), matrix("mask"), batch.column("documents").to_pylist()

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence i, without a copy."""
        ids, mask, _ = self.batch(i // BATCH_SEQUENCES)
        return ids[i % BATCH_SEQUENCES], mask[i % BATCH_SEQUENCES]

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """(doc_id, ids) in the order of the file."""
        doc_id, parts, begun = None, [], False
        for i in range(self.reader.num_record_batches):
            ids, mask, begins = self.batch(i)
            stream, done = ids.reshape(-1)[np.unpackbits(mask.reshape(-1), bitorder="little") == 1], 0
            for row, documents in enumerate(begins):
                for d in documents:
                    at = row * self.length + d["begin"]
                    parts.append(stream[done:at])
                    if begun:
                        yield doc_id, np.concatenate(parts)
                    doc_id, parts, done, begun = d["doc_id"], [], at, True
            parts.append(stream[done:])
        if begun:
            yield doc_id, np.concatenate(parts)


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """Encode every document and write the ids to `folder` in ascending order of doc_id.

    Each document ends with `end_id`; a null text counts as empty.  Null doc_ids
    come first, repeated ones side by side.  Returns the files, one row each:
    (path, first_doc, part, n_documents, n_tokens), with `part` in the order of
    the stream.  `folder` must be open to all executors; `length` is a multiple of 8.
    """
    if length % 8:
        raise ValueError("length must be a multiple of 8")
    spark = docs.sparkSession
    small_batches(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, writer, count, tokens = text_encoder(vocabulary.value), None, 0, 0
        path = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}.arrow"
        for batch in joined_batches(batches, ENCODED_AT_ONCE):
            ids = encoder.encode(batch.column(1))
            writer = writer or _SequenceWriter(path, length, max(encoder.highest, end_id) >= 1 << 16)
            for doc_id, raw in zip(batch.column(0).to_pylist(), ids):
                writer.add(doc_id, raw + end)
                tokens += len(raw) // 4 + 1
            count += batch.num_rows
        if writer:
            writer.close()
            yield pa.record_batch([[path], [TaskContext.get().partitionId()], [count], [tokens]],
                                  pa.schema([("path", pa.string()), ("part", pa.int64()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))

    return materialize(
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write, "path string, part long, n_documents long, n_tokens long")
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files from `write_token_files`.

    (doc_id, start, n_tokens, ids_crc32): `start` counts the ids of all documents
    before it, `ids_crc32` is the checksum of its ids as little-endian unsigned
    32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one small row per file
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows: list[tuple] = []
                for doc_id, ids in SequenceFile(path).documents():
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield _rows(rows)
                        rows = []
                yield _rows(rows)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # else Spark merges the few small rows into one
    return placed.repartition(tasks, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

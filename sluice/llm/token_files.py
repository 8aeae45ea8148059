"""Token files: compressed frames of whole documents with a seek table at the end.

A file holds ids of documents in ascending order of their number:

    frame ...            each an independent zstandard frame of little-endian ids
    document table       a zstandard frame: per document id, first token in the file, tokens, frame
    seek table           per frame: compressed bytes, tokens, crc32 of its ids (3 x 32 bit)
    trailer              bytes of the document table, frames, id width, magic (4 x 32 bit)

A reader takes the trailer and tables from the end, then decompresses only the
frames that hold the documents asked for and checks each against its checksum.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import text_split_count
from .token_ids import word_tokenizer

_MAGIC = 0x544F4B46
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("start", "<u8"), ("length", "<u8"), ("frame", "<u4")])
_FILE = "shard int, path string, n_docs long, n_tokens long"
_READ = "doc_id long, start long, n_tokens long, ids_crc32 long"

#: Texts handed to the tokenizer at once.
_TEXTS_AT_ONCE = 1000


class TokenFileWriter:
    """Appends documents' ids to an open binary stream; ``close`` adds the tables."""

    def __init__(self, out: io.RawIOBase, width: int = 4, frame_tokens: int = 1 << 16, level: int = 1):
        import zstandard

        self._out, self._width, self._frame_tokens = out, width, frame_tokens
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._documents: list[tuple[int, int, int, int]] = []
        self._frames: list[tuple[int, int, int]] = []
        self._pending: list[np.ndarray] = []
        self._held = self.n_tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Add one document; a frame is closed once it holds enough tokens."""
        self._documents.append((doc_id, self.n_tokens, len(ids), len(self._frames)))
        self._pending.append(ids)
        self._held += len(ids)
        self.n_tokens += len(ids)
        if self._held >= self._frame_tokens:
            self._close_frame()

    def _close_frame(self) -> None:
        raw = np.concatenate(self._pending).astype(f"<u{self._width}").tobytes()
        packed = self._compress(raw)
        self._out.write(packed)
        self._frames.append((len(packed), self._held, zlib.crc32(raw)))
        self._pending, self._held = [], 0

    def close(self) -> int:
        """Write what is left and the tables; returns the number of documents."""
        if self._pending:
            self._close_frame()
        table = self._compress(np.array(self._documents, dtype=_DOCUMENT).tobytes())
        self._out.write(table)
        self._out.write(np.array(self._frames, dtype="<u4").tobytes())
        self._out.write(np.array([len(table), len(self._frames), self._width, _MAGIC], dtype="<u4").tobytes())
        return len(self._documents)


class TokenFileReader:
    """Reads documents of a token file from a seekable stream of ``size`` bytes."""

    def __init__(self, stream: io.RawIOBase, size: int):
        import zstandard

        self._stream, self._decompress = stream, zstandard.ZstdDecompressor().decompress
        table, frames, self._width, magic = self._at(size - 16, 16, "<u4").tolist()
        if magic != _MAGIC:
            raise ValueError("not a token file, or cut short")
        seek = size - 16 - 12 * frames
        self._frames = self._at(seek, 12 * frames, "<u4").reshape(-1, 3)
        packed = self._at(seek - table, table, "u1").tobytes()
        self.documents = np.frombuffer(self._decompress(packed), dtype=_DOCUMENT)
        self._places = np.cumsum([0, *self._frames[:, 0].tolist()])
        self._first = np.cumsum([0, *self._frames[:, 1].tolist()])

    def _at(self, place: int, size: int, kind: str) -> np.ndarray:
        self._stream.seek(place)
        return np.frombuffer(self._stream.read(size), dtype=kind)

    def frame(self, number: int) -> np.ndarray:
        """The ids of one frame, checked against its checksum."""
        packed = self._at(int(self._places[number]), int(self._frames[number, 0]), "u1").tobytes()
        raw = self._decompress(packed)
        if zlib.crc32(raw) != self._frames[number, 2]:
            raise ValueError(f"frame {number} does not match its checksum")
        return np.frombuffer(raw, dtype=f"<u{self._width}")

    def read(self, doc_ids: Sequence[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
        """``doc_id, start, ids`` of the documents asked for, or of all; start counts from the file's start."""
        rows = self.documents if doc_ids is None else self.documents[np.isin(self.documents["doc_id"], doc_ids)]
        held, ids = -1, np.empty(0, dtype=np.uint32)
        for doc_id, start, length, number in rows.tolist():
            if number != held:
                held, ids = number, self.frame(number)
            at = start - int(self._first[number])
            yield doc_id, start, ids[at:at + length]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write all documents (doc_id, text) in ascending doc_id order; returns the list of files.

    ``folder`` is a path or URI that every executor reaches, ``tokenizer`` the
    path of a ``tokenizers`` file. Each document is the ids of its whole text and
    ``end_id``; a null or empty text is ``end_id`` alone. Rows with equal doc_id
    are written next to each other, rows without doc_id are left out. A file is
    complete once it is in the returned list (shard, path, n_docs, n_tokens):
    every attempt of a task writes a file of its own, so a lost or repeated task
    leaves the others as they are.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, encoder = TaskContext.get().partitionId(), word_tokenizer(tokenizer)
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        writer = None
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                if writer is None:
                    store.create_dir(root, recursive=True)
                    name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.bin"
                    stream = store.open_output_stream(f"{root}/{name}", compression=None)
                    writer = TokenFileWriter(stream)
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    writer.add(doc, np.append(np.frombuffer(ids, dtype="<u4"), np.uint32(end_id)))
        if writer is not None:
            n_docs = writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [f"{folder.rstrip('/')}/{name}"],
                                              "n_docs": [n_docs], "n_tokens": [writer.n_tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
               .repartitionByRange(text_split_count(docs), "doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(write, _FILE)


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Per document of the listed files its place in all of them, length and checksum of its ids.

    Files are read side by side. ``start`` counts the ids of all documents before it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, place = fs.FileSystem.from_uri(path if ":" in path.split("/")[0] else f"file://{path}")
                with store.open_input_file(place) as stream:
                    rows = [(doc, before + start, len(ids), zlib.crc32(ids.astype("<u4")))
                            for doc, start, ids in TokenFileReader(stream, stream.size()).read()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    # The list has one row per file, so its running sum is small.
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (files.select("path", before.cast("long").alias("before"))
            .repartition(text_split_count(files)).mapInArrow(read, _READ))

"""Packing of tokenised documents into training sequences of a fixed length.

Every task keeps a fixed number of open windows. A document goes into the open window that it
fills best. When none has room, the fullest window takes as much of the document as it can hold
and leaves; a rest shorter than ``min_piece`` is left as padding instead of cutting off a few
tokens. Documents longer than a window fill whole windows first. What is still open when a task
ends is packed again by fewer tasks, until one task has merged the last leftovers; every round
handles at most ``open_windows`` windows per task of the round before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmart.config import shared_dir
from scanmart.llm.bpe import PIECES, SharedEncoder, default_tokenizer

FAN_IN = 64  # tasks whose leftovers are merged by one task of the next round

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
    "sequence_id bigint, offset bigint, source int, open boolean"
)
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("source", pa.int32()), ("open", pa.bool_()),
])


class Packer:
    """Windows of one task. A piece is (doc_id, start, doc_tokens, ids)."""

    def __init__(self, length: int, open_windows: int, min_piece: int):
        self.length, self.open_windows, self.min_piece = length, open_windows, min_piece
        self.windows: list[list[tuple]] = []
        self.room: list[int] = []

    def add(self, piece: tuple) -> Iterator[list[tuple]]:
        """Place a piece; yield the windows that leave."""
        doc_id, start, total, ids = piece
        while len(ids):
            if len(ids) >= self.length:
                yield [(doc_id, start, total, ids[: self.length])]
                start, ids = start + self.length, ids[self.length:]
                continue
            fits = [(room, i) for i, room in enumerate(self.room) if room >= len(ids)]
            if fits:
                at = min(fits)[1]
            elif len(self.windows) < self.open_windows:
                at = len(self.windows)
                self.windows.append([])
                self.room.append(self.length)
            else:
                at = self.room.index(min(self.room))
                if (room := self.room[at]) >= self.min_piece and len(ids) - room >= self.min_piece:
                    self.windows[at].append((doc_id, start, total, ids[:room]))
                    start, ids = start + room, ids[room:]
                yield self._take(at)
                continue
            self.windows[at].append((doc_id, start, total, ids))
            self.room[at] -= len(ids)
            if not self.room[at]:
                yield self._take(at)
            return

    def _take(self, at: int) -> list[tuple]:
        self.room.pop(at)
        return self.windows.pop(at)


def _rows(windows: list[tuple[list[tuple], bool]], first: int, source: int) -> pa.RecordBatch:
    rows = []
    for number, (window, is_open) in enumerate(windows):
        offset = 0
        for doc_id, start, total, ids in window:
            rows.append((doc_id, start, len(ids), total, ids.astype("<u4").tobytes(), first + number, offset, source, is_open))
            offset += len(ids)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _pack(pieces: Iterator[tuple], packer: Packer, round_number: int) -> Iterator[pa.RecordBatch]:
    """Pack the pieces of one task; sequence ids name the round, the task and the window."""
    task = TaskContext.get().partitionId()
    number, ready = round_number << 58 | task << 32, []
    for piece in pieces:
        ready += [(window, False) for window in packer.add(piece)]
        if len(ready) >= 500:
            yield _rows(ready, number, task)
            number, ready = number + len(ready), []
    ready += [(window, True) for window in packer.windows]
    if ready:
        yield _rows(ready, number, task)


def library_encoder(shared: SharedEncoder) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer file as an encoder of the tiktoken library, and its ids by rank."""
    encoder = shared.get()
    order = encoder.byte_ids + [merge & 0xFFFFFFFF for merge in sorted(encoder.merges.values())]
    ranks = {encoder.token(i): rank for rank, i in enumerate(order)}
    special = {text: len(order) + k for k, text in enumerate(encoder.added)}
    library = tiktoken.Encoding("packing", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=special)
    return library, np.array(order + list(encoder.added.values()), dtype=np.uint32)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048, open_windows: int = 16, min_piece: int = 16,
) -> DataFrame:
    """Pack the texts of (doc_id, text) into sequences of at most ``length`` tokens.

    Each document is its token ids and then ``end_id``; a null text counts as empty, so it is
    the end id alone. Returns one row per piece: doc_id, start (ids of the document before the
    piece), length, doc_tokens, ids (little-endian unsigned 32-bit), sequence_id and offset (the
    place in the sequence). Rounds are written to the shared folder, so a lost executor repeats
    only its own tasks.
    """
    spark = docs.sparkSession
    shared = SharedEncoder(spark, tokenizer_path)
    folder = f"{shared_dir(spark).rstrip('/')}/packing-{uuid.uuid4().hex}"

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder, ids_of = library_encoder(shared)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "")):
                ids = np.append(ids_of[encoder.encode_to_numpy(text.as_py(), allowed_special="all")], np.uint32(end_id))
                yield doc_id, 0, len(ids), ids

    def leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                yield row["doc_id"], row["start"], row["doc_tokens"], np.frombuffer(row["ids"], dtype="<u4")

    def first_round(batches):
        yield from _pack(tokenised(batches), Packer(length, open_windows, min_piece), 0)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    rows.mapInArrow(first_round, PIECE_SCHEMA).write.parquet(f"{folder}/0")
    closed, round_number = [], 0
    while True:
        written = spark.read.schema(PIECE_SCHEMA).parquet(f"{folder}/{round_number}")
        tasks = written.where("open").agg(F.count_distinct("source")).first()[0]
        if tasks <= 1:
            closed.append(written)
            break
        closed.append(written.where("not open"))
        round_number += 1

        def next_round(batches, number=round_number):
            yield from _pack(leftovers(batches), Packer(length, open_windows, min_piece), number)

        groups = -(-tasks // FAN_IN)
        left = written.where("open").withColumn("group", F.expr(f"source % {groups}"))
        left = left.repartition(groups, "group").sortWithinPartitions("sequence_id", "offset").drop("group")
        left.mapInArrow(next_round, PIECE_SCHEMA).write.parquet(f"{folder}/{round_number}")
    packed = closed[0]
    for more in closed[1:]:
        packed = packed.unionAll(more)
    return packed.drop("source", "open")


def run_document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row per piece."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return packed_pieces(docs)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The pieces of packed documents with a checksum in place of their ids."""
    packed = pack_documents(docs, default_tokenizer(), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )

"""Packing examples into training sequences as vector bin packing.

Every sequence has three capacities: tokens, segments and loss-bearing
tokens.  An example is a vector of what it needs of each.  A task keeps a
window of waiting examples and fills one sequence at a time: among the
examples that fit whole, the one whose vector has the largest dot product with
the remaining capacities goes in.  When none fits, an example is cut to fill
the sequence, and its rest waits on.  A sequence that no example can fill up
(the end of a partition, or a spent segment or loss capacity) is cut into
sequences whose lengths are powers of two, which need no padding.

Partitions are packed on their own, so nothing is shuffled and the work grows
with the text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickroute.catalog import read_table
from tickroute.llm.batches import as_bytes, column
from tickroute.llm.encoding import ID_BYTES, encoder

PIECE = "start long, length long, loss_tokens long, ids binary, doc_tokens long, sequence_id long, offset long"
PIECES_PER_BATCH = 2000


class Packer:
    """Fills sequences from a window of waiting examples.

    An example is (key, ids as bytes, tokens at its front without loss).
    :meth:`add` and :meth:`finish` yield finished sequences: lists of
    (key, start, length, loss tokens, ids, tokens of the example).
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss_tokens: int, window: int):
        self.capacity = np.array([max_tokens, max_segments, max_loss_tokens], float)
        self.need = np.zeros((window, 3))
        self.waiting: list = [None] * window
        self.free = list(range(window))
        self._open()

    def _open(self) -> None:
        self.left, self.pieces = self.capacity.copy(), []

    def _take(self, slot: int, length: int) -> None:
        """Move ``length`` tokens of a waiting example into the open sequence."""
        key, ids, quiet, start = self.waiting[slot]
        end, total = start + length, len(ids) // ID_BYTES
        loss = max(0, end - max(start, quiet))
        self.pieces.append((key, start, length, loss, ids[start * ID_BYTES : end * ID_BYTES], total))
        self.left -= (length, 1, loss)
        if end == total:
            self.waiting[slot] = None
            self.need[slot] = 0
            self.free.append(slot)
        else:
            self.waiting[slot] = (key, ids, quiet, end)
            self.need[slot] = (total - end, 1, total - max(end, quiet))

    def _fill(self) -> bool:
        """Put one more piece into the open sequence; False if none can go in."""
        fits = (self.need <= self.left).all(axis=1) & (self.need[:, 1] > 0)
        if fits.any():
            worth = np.where(fits, (self.need / self.capacity) @ (self.left / self.capacity), -1.0)
            slot = int(worth.argmax())
            self._take(slot, int(self.need[slot, 0]))
            return True
        if self.left[1] < 1:
            return False
        quiet = self.need[:, 0] - self.need[:, 2]
        room = np.where(self.need[:, 1] > 0, np.minimum(self.left[0], quiet + self.left[2]), 0)
        slot = int(room.argmax())
        if room[slot] < 1:
            return False
        self._take(slot, int(room[slot]))
        return True

    def _close(self) -> Iterator[list]:
        """The open sequence, cut at powers of two unless it is full."""
        size = int(self.capacity[0])
        pieces, length = self.pieces[::-1], sum(p[2] for p in self.pieces)
        while length:
            room = size if length >= size else 1 << (length.bit_length() - 1)
            length -= room
            sequence = []
            while room:
                key, start, n, loss, ids, total = pieces.pop()
                if n > room:
                    quiet = n - loss
                    rest = n - room
                    rest_loss = min(loss, rest) if quiet <= room else n - quiet
                    pieces.append((key, start + room, rest, rest_loss, ids[room * ID_BYTES :], total))
                    n, loss, ids = room, loss - rest_loss, ids[: room * ID_BYTES]
                sequence.append((key, start, n, loss, ids, total))
                room -= n
            yield sequence
        self._open()

    def add(self, key, ids: bytes, quiet: int = 0) -> Iterator[list]:
        while not self.free:
            if self.left[0] < 1 or not self._fill():
                yield from self._close()
        slot, total = self.free.pop(), len(ids) // ID_BYTES
        self.waiting[slot] = (key, ids, quiet, 0)
        self.need[slot] = (total, 1, total - quiet)

    def finish(self) -> Iterator[list]:
        while len(self.free) < len(self.waiting):
            if self.left[0] < 1 or not self._fill():
                yield from self._close()
        yield from self._close()


def pack(
    df: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    end_id: int = 2,
    max_tokens: int = 4096,
    max_segments: int = 512,
    max_loss_tokens: int | None = None,
    window: int = 128,
) -> DataFrame:
    """One row per piece of an example, with its place in a training sequence.

    An example's ids are those of its prompt (if ``prompt_col`` is given; they
    bear no loss), of its text, and ``end_id``.  Each id lies in exactly one
    piece.  Columns: the id column, start (ids of the example before the
    piece), length, loss_tokens, ids (little-endian 32-bit), doc_tokens (ids
    of the example), sequence_id, offset (within the sequence, without gaps).

    A null text or prompt is empty, so its example is ``end_id`` alone.  Rows
    that repeat an id, and rows without one, are examples of their own.  An
    empty table gives no pieces.  Other columns are ignored.  ``max_tokens``
    must be a power of two for sequences to need no padding at all.
    """
    made = encoder(df.sparkSession, tokenizer_path)
    schema = StructType([df.schema[id_col], *(f for f in StructType.fromDDL(PIECE) if f.name != id_col)])
    arrow = to_arrow_schema(schema)
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = made()
        packer = Packer(max_tokens, max_segments, max_loss_tokens or max_tokens, window)
        number = TaskContext.get().partitionId() << 40
        rows: list = []

        def place(sequences: Iterator[list]) -> None:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for key, start, length, loss, ids, total in sequence:
                    rows.append((key, start, length, loss, ids, total, number, offset))
                    offset += length
                number += 1

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
            rows.clear()
            return batch

        for batch in batches:
            prompts = as_bytes(batch.column(2)) if prompt_col else [b""] * batch.num_rows
            for key, text, prompt in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), prompts):
                quiet = encode(prompt)
                place(packer.add(key, quiet + encode(text) + end, len(quiet) // ID_BYTES))
                if len(rows) >= PIECES_PER_BATCH:
                    yield out()
        place(packer.finish())
        if rows:
            yield out()

    columns = [column(id_col), column(text_col).alias("__text")]
    if prompt_col:
        columns.append(column(prompt_col).alias("__prompt"))
    return df.select(*columns).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    pieces = pack(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )

"""Exact removal of passages that repeat across or within documents.

A passage repeats if ``width`` consecutive words do.  Comparing every window of
that width would shuffle the whole corpus many times over, so the length grows
by doubling: short windows are counted first, and only where they repeat are
windows of twice the length looked at, until none is left or the width is
reached.

Below the full width a task sends only the smallest hash of the short windows
inside each full window.  Equal passages choose equal hashes, so no repeat is
lost, and about one window in six travels.  A window goes out once per
document, by its hash alone: what comes back to a document is the list of
hashes that survived.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.llm.batches import as_bytes, column
from tickroute.llm.storage import written

FACTOR, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
MAX_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * SPREAD
    return x ^ (x >> np.uint64(31))


def window_hashes(words: np.ndarray, start: int, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` words: ``start`` words, doubled."""
    n = len(words)
    if n < size:
        return words[:0]
    out = np.zeros(n - start + 1, np.uint64)
    for i in range(start):
        out = out * FACTOR + words[i : n - start + 1 + i]
    out = mixed(out)
    while start < size:
        out = mixed(out[:-start] * FACTOR + out[start:])
        start *= 2
    return out


def sliding(extreme: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """The extreme of each ``size`` adjacent values."""
    span = 1
    while 2 * span <= size:
        values = extreme(values[:-span], values[span:])
        span *= 2
    return extreme(values[: len(values) - (size - span)], values[size - span :]) if size > span else values


def live_windows(words: np.ndarray, start: int, length: int, width: int, survivors: np.ndarray | None) -> np.ndarray:
    """Which windows of ``width`` words have a smallest window of ``length`` words among the survivors."""
    if len(words) < width:
        return np.zeros(0, bool)
    if survivors is None:
        return np.ones(len(words) - width + 1, bool)
    return np.isin(sliding(np.minimum, window_hashes(words, start, length), width - length + 1), survivors)


def _lists(array: pa.ListArray) -> list[np.ndarray]:
    """The numbers of each list; a null is an empty list."""
    values, ends = array.values.to_numpy(zero_copy_only=False).view(np.uint64), array.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _with_lists(texts: DataFrame, lists: DataFrame, name: str) -> DataFrame:
    other = lists.select(F.col("id").alias("other_id"), F.col("hashes").alias(name))
    return texts.join(other, F.col("id").eqNullSafe(F.col("other_id")), "left").drop("other_id")


def _sent(texts: DataFrame, choose: Callable[[np.ndarray, np.ndarray | None], np.ndarray], id_type: str) -> DataFrame:
    """(hash, id) for the hashes that ``choose`` takes from each text's words; twice at most if a text has one again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            known = _lists(batch.column(2)) if batch.num_columns > 2 else [None] * batch.num_rows
            chosen = []
            for text, survivors in zip(as_bytes(batch.column(1)), known):
                once, n = np.unique(choose(hashes.of(text.split()), survivors), return_counts=True)
                chosen.append(np.concatenate([once, once[n > 1]]))
            rows = np.repeat(np.arange(len(chosen)), [len(c) for c in chosen])
            if len(rows):
                sent = pa.array(np.concatenate(chosen).view(np.int64))
                yield pa.RecordBatch.from_arrays([sent, batch.column(0).take(pa.array(rows))], names=["hash", "id"])

    return texts.mapInArrow(run, f"hash long, id {id_type}")


def remove_repeats(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20, start: int = 10
) -> DataFrame:
    """One row per row of ``df``: the id, n_words, n_removed and text, the kept words joined by one space.

    Words are runs of anything but ASCII white space.  A word goes if a window
    of ``width`` words around it also starts earlier: in a row with a smaller
    id, or further up in the same text.  Windows are judged on the input, not
    on what is left.  ``width`` is ``start`` times a power of two.

    Null and empty texts have no words and give an empty text.  Rows without
    an id come after all others.  Rows that share an id do not count as
    earlier than one another, so repeated rows get equal results.  Other
    columns are ignored.  Windows are told apart by 64-bit hashes.
    """
    texts = df.select(column(id_col).alias("id"), column(text_col).alias("text"))
    id_type = df.schema[id_col].dataType.simpleString()

    def smallest(words: np.ndarray, known: np.ndarray | None, length: int) -> np.ndarray:
        live = live_windows(words, start, length // 2, width, known)
        if not live.any():
            return words[:0]
        windows, beside = window_hashes(words, start, length), width - length
        least = np.where(live, sliding(np.minimum, windows, beside + 1), np.uint64(0))
        return windows[sliding(np.maximum, np.pad(least, beside), beside + 1) == windows]

    def full(words: np.ndarray, known: np.ndarray | None) -> np.ndarray:
        return window_hashes(words, start, width)[live_windows(words, start, width // 2, width, known)]

    read, length = texts, start
    while length < width:
        sent = _sent(read, partial(smallest, length=length), id_type)
        repeated = sent.groupBy("hash").agg(F.count("*").alias("n"), F.min("id").alias("low")).where("n > 1").select("hash")
        lists = sent.join(repeated, "hash", "left_semi").groupBy("id").agg(F.collect_list("hash").alias("hashes"))
        read = _with_lists(texts, written(lists, "repeats"), "survivors")
        length *= 2
    first = _sent(read, full, id_type).groupBy("hash").agg(F.min("id").alias("id"))
    read = _with_lists(read, first.groupBy("id").agg(F.collect_list("hash").alias("hashes")), "first")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, known, own in zip(as_bytes(batch.column(1)), *map(_lists, batch.columns[2:])):
                words = text.split()
                gone = repeats(hashes.of(words), known, own)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(words if not removed[-1] else [words[i] for i in np.flatnonzero(~gone)]).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(removed), pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "text"])

    def repeats(words: np.ndarray, known: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Which words lie in a window that started earlier."""
        covered = np.zeros(len(words) + 1, np.int64)
        places = np.flatnonzero(live_windows(words, start, width // 2, width, known))
        if len(places):
            windows, once = np.unique(window_hashes(words, start, width)[places], return_index=True)
            earlier = np.ones(len(places), bool)
            earlier[once[np.isin(windows, own)]] = False
            np.add.at(covered, places[earlier], 1)
            np.add.at(covered, places[earlier] + width, -1)
        return np.cumsum(covered)[:-1] > 0

    result = read.select("id", "text", "survivors", "first").mapInArrow(cut, f"id {id_type}, n_words long, n_removed long, text string")
    return result.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after removing 20-word passages that appeared before, as counts and a digest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

"""Benchmark passages in a corpus, by a prefix-filtered set join.

A passage leaks where ``width`` consecutive words of a benchmark item stand in
a document (an item with fewer words leaks whole).  Such a window occurs only
where all of its words do, so its rarest word alone is a sufficient prefix to
join on: words are ordered by their frequency in the corpus, documents are
probed for the rarest word of each window, the word's place in the window and
the lengths say whether the window has room there, and what is left is
compared word for word.

Benchmark items are sent to the executors in blocks of bounded size; every
block is matched against all documents, row by row, without a shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.llm.batches import as_bytes, column, map_texts

# words are runs of digits, letters and bytes beyond ASCII; A-Z become a-z
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
HITS = "n_words long, hit_spans array<struct<start:long,end:long>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def corpus_frequencies(df: DataFrame, text_col: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all texts.

    The answer has at most one entry for each word asked for.
    """
    asked = df.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = asked.value, Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                seen.update(filter(wanted.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    counted = df.select(column(text_col)).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.toLocalIterator()}


def item_blocks(items: DataFrame, id_col: str, text_col: str, max_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items' words in blocks of about ``max_words``, which fit in a task's memory."""
    block, size = [], 0
    for row in items.select(column(id_col).cast("string").alias("id"), column(text_col).alias("text")).toLocalIterator():
        if words := words_of((row.text or "").encode()):
            block.append((row.id, words))
            size += len(words)
        if size >= max_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def rare_word_index(block: list, width: int, frequency: dict[bytes, int]) -> dict[bytes, list]:
    """For each window's rarest word: its place in the window, the window's words, and the items that have it."""
    owners: dict[tuple[bytes, ...], set] = defaultdict(set)
    for item, words in block:
        n = min(width, len(words))
        for i in range(len(words) - n + 1):
            owners[tuple(words[i : i + n])].add(item)
    index: dict[bytes, list] = defaultdict(list)
    for window, ids in owners.items():
        place = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
        index[window[place]].append((place, list(window), ids))
    return dict(index)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_leaks(
    df: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 10,
    max_block_words: int = 2_000_000,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per row of ``df``: the kept columns (all by default), n_words,
    hit_spans (word ranges inside any leaked window, merged, end exclusive)
    and items (ids, as strings, of the items found there, sorted).

    Null and empty texts have no words, on both sides.  Repeated rows are
    each answered; items that repeat an id count as one.  An item without an
    id marks words and is not listed.  Without items nothing is hit.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c not in ("n_words", "hit_spans", "items")]
    parts = []
    for block in item_blocks(items, item_id_col, item_text_col, max_block_words):
        frequency = corpus_frequencies(df, text_col, {w for _, words in block for w in words})
        parts.append(df.sparkSession.sparkContext.broadcast(rare_word_index(block, width, frequency)))

    def start():
        def leaks(texts: list[bytes]):
            documents = [words_of(t) for t in texts]
            spans: list[list] = [[] for _ in texts]
            found: list[set] = [set() for _ in texts]
            for part in parts:
                index = part.value
                for words, hit, ids in zip(documents, spans, found):
                    for i, word in enumerate(words):
                        if word in index:
                            for place, window, owners in index[word]:
                                first = i - place
                                if first >= 0 and words[first : first + len(window)] == window:
                                    hit.append((first, first + len(window)))
                                    ids |= owners
            return (
                [len(w) for w in documents],
                [[{"start": a, "end": b} for a, b in merged(s)] for s in spans],
                [sorted(i for i in ids if i is not None) for ids in found],
            )

        return leaks

    return map_texts(df, text_col, HITS, start, keep)


def n_hit():
    """Words inside any leaked window."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's overlap with the benchmark's 10-word windows."""
    documents, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = find_leaks(documents, items, keep=["doc_id"]).withColumn("n_hit", n_hit())
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )

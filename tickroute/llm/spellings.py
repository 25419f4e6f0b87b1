"""Groups of spelling variants: rare words led back to the frequent word one edit away.

Comparing every word with every other is out of reach, and so is listing all
one-letter edits of a word over a full alphabet.  So letters are first dealt to
a few symbols.  A word written in symbols has a short list of one-edit
neighbours, and two words one edit apart are at most one edit apart in symbols
as well.  Each word's list is joined with the words' own symbols, and the pairs
that meet are checked letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickroute.llm.batches import as_bytes, column
from tickroute.llm.storage import written

# Latin letters without and with marks: a-z and U+00C0 to U+00FF.
LETTERS = [chr(c) for c in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100))]
# Latin-1 bytes with A-Z in lower case and a space for all that is no letter.
ONLY_LETTERS = bytes(c if chr(c) in LETTERS else ord(" ") for c in bytes(range(256)).lower())
MAX_WORDS = 200_000


def words_of(text: bytes) -> list[str]:
    """The words of a text, with A-Z in lower case."""
    return text.decode().encode("latin-1", "replace").translate(ONLY_LETTERS).decode("latin-1").split()


def word_counts(df: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """word, n: the words of at least ``min_length`` letters that occur ``min_count`` times or more.

    Null texts have no words; repeated rows count each time.  A task counts
    before it sends and never holds more than about ``MAX_WORDS`` words and
    those of one text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                seen.update(words_of(text))
                if len(seen) > MAX_WORDS:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    def counted(seen: Counter[str]) -> pa.RecordBatch:
        words = [w for w in seen if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())], names=["word", "n"])

    counts = df.select(column(text_col)).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def in_symbols(word: Column, symbols: str) -> Column:
    """The word with each letter replaced by the symbol it is dealt to."""
    return F.translate(word, "".join(LETTERS), "".join(symbols[i % len(symbols)] for i in range(len(LETTERS))))


def one_edit_around(word: Column, symbols: str) -> Column:
    """All strings of symbols that one edit makes of a string of symbols, and the string itself."""
    every = F.array(*map(F.lit, symbols))

    def with_symbol(i: Column, replaced: int) -> Column:
        before, after = F.substr(word, F.lit(1), i), F.substr(word, i + 1 + replaced)
        return F.transform(every, lambda s: F.concat(before, s, after))

    places = F.sequence(F.lit(0), F.length(word) - 1)
    deleted = F.transform(places, lambda i: F.concat(F.substr(word, F.lit(1), i), F.substr(word, i + 2)))
    replaced = F.flatten(F.transform(places, lambda i: with_symbol(i, 1)))
    inserted = F.flatten(F.transform(F.sequence(F.lit(0), F.length(word)), lambda i: with_symbol(i, 0)))
    return F.array_distinct(F.concat(deleted, replaced, inserted))


def near_words(words: DataFrame, symbols: str) -> DataFrame:
    """word, near, near_n: every pair of words exactly one inserted, deleted or replaced letter apart, both ways.

    ``words`` has one row a word, with its count n.
    """
    reduced = words.select("word", "n", in_symbols(F.col("word"), symbols).alias("reduced"))
    around = reduced.select("reduced").distinct().select("reduced", F.explode(one_edit_around(F.col("reduced"), symbols)).alias("other"))
    others = reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("reduced").alias("other"))
    # the lists are far larger than the words they come from, so neither side is broadcast
    met = around.hint("merge").join(others.hint("merge"), "other").drop("other")
    pairs = met.hint("merge").join(reduced.drop("n").hint("merge"), "reduced")
    # the limit of 1 ends a comparison early; equal words have distance 0
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """word, root: where the chain of forms from each word ends.

    ``forms`` has word and form, each form more frequent than its word, so that
    chains end.  Every round doubles the steps that a row stands for.
    """
    steps = written(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = written(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")


def spelling_variants(words: DataFrame, ratio: int = 2, symbols: str = "abcd") -> DataFrame:
    """One row a word: word, form, root, n, n_near and form_n.

    ``words`` has one row a word, with its count n (see :func:`word_counts`).
    The form of a word is the most frequent word one edit away, the first in
    code-point order among equals, if it occurs ``ratio`` times as often or
    more; else null.  The root is where the forms lead to, the word itself if
    it has none.  No words give no rows.

    ``symbols`` decides the work and not the result: more of them list more
    neighbours and compare fewer words, which suits vocabularies of many
    millions.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))
    around = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.minus") >= ratio * F.col("n")
    found = written(
        words.join(around, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.minus")).alias("form_n"),
        ),
        "word_forms",
    )
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

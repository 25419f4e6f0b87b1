"""Token counts for every context limit from one exact length histogram.

The corpus is encoded once.  Each task counts its documents by encoded
length; the merged histogram has one row per length that occurs, and suffix
sums over it answer what any context limit keeps or cuts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.llm.batches import as_bytes, column
from tickroute.llm.encoding import ID_BYTES, encoder
from tickroute.llm.storage import written

# lengths per range; a task holds one range and the summary has a row per range
RANGE = 4096
CONTEXT_LIMITS = tuple(1 << n for n in range(9, 21))


def length_histogram(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Documents by encoded length: columns tokens, n_docs.

    A null text is empty and has length 0.  Repeated rows count each time.
    An empty table gives an empty histogram.
    """
    made = encoder(df.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = made(), Counter()
        for batch in batches:
            seen.update(len(encode(text)) // ID_BYTES for text in as_bytes(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in (seen.keys(), seen.values())], names=["tokens", "n"])

    counted = df.select(column(text_col)).mapInArrow(run, "tokens long, n long")
    return counted.groupBy("tokens").agg(F.sum("n").alias("n_docs"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add what a context limit of ``tokens`` means for the corpus.

    docs_from and tokens_from are the documents of at least that length and
    their tokens; truncated_total is the tokens left when every document is
    cut at that length; share_up_to is the share of documents of at most that
    length, so a quantile is the first length whose share reaches it;
    total_docs and total_tokens are the whole corpus.
    """
    h = histogram.withColumn("range", F.floor(F.col("tokens") / RANGE)).withColumn("mass", F.col("tokens") * F.col("n_docs"))
    longer = Window.orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = (
        h.groupBy("range")
        .agg(F.sum("n_docs").alias("docs"), F.sum("mass").alias("mass_in_range"))
        .select(
            "range",
            F.coalesce(F.sum("docs").over(longer), F.lit(0)).alias("docs_above"),
            F.coalesce(F.sum("mass_in_range").over(longer), F.lit(0)).alias("mass_above"),
            F.sum("docs").over(everything).alias("total_docs"),
            F.sum("mass_in_range").over(everything).alias("total_tokens"),
        )
    )
    within = Window.partitionBy("range").orderBy(F.col("tokens").desc())
    summed = (
        h.withColumn("docs_within", F.sum("n_docs").over(within))
        .withColumn("mass_within", F.sum("mass").over(within))
        .join(ranges, "range")
        .withColumn("docs_from", F.col("docs_within") + F.col("docs_above"))
        .withColumn("tokens_from", F.col("mass_within") + F.col("mass_above"))
    )
    return summed.select(
        "tokens",
        "n_docs",
        "docs_from",
        "tokens_from",
        (F.col("total_tokens") - F.col("tokens_from") + F.col("tokens") * F.col("docs_from")).alias("truncated_total"),
        (1 - (F.col("docs_from") - F.col("n_docs")) / F.col("total_docs")).alias("share_up_to"),
        "total_docs",
        "total_tokens",
    )


def truncated_totals(sums: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Tokens left when every document is cut at each of ``limits``: columns context_limit, total."""
    spark = sums.sparkSession
    asked = spark.createDataFrame([(int(x),) for x in limits], "context_limit long")
    kept = F.least(F.col("tokens"), F.col("context_limit")) * F.col("n_docs")
    return sums.join(F.broadcast(asked)).groupBy("context_limit").agg(F.sum(kept).alias("total"))


def length_quantiles(sums: DataFrame, shares: Sequence[float]) -> DataFrame:
    """The smallest length that at least each share of the documents does not exceed: columns share, tokens."""
    spark = sums.sparkSession
    asked = spark.createDataFrame([(float(x),) for x in shares], "share double")
    up_to = F.col("total_docs") - F.col("docs_from") + F.col("n_docs")
    reached = up_to >= F.col("share") * F.col("total_docs")
    return sums.join(F.broadcast(asked), reached).groupBy("share").agg(F.min("tokens").alias("tokens"))


def with_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """The histogram with a row for each of ``limits``, of no documents where none has that length.

    An empty histogram stays empty.
    """
    asked = histogram.groupBy().agg(F.count("*").alias("n")).where("n > 0")
    rows = asked.select(F.explode(F.array(*(F.lit(x).cast("long") for x in limits))).alias("tokens"), F.lit(0).cast("long").alias("n_docs"))
    return histogram.unionByName(rows).groupBy("tokens").agg(F.sum("n_docs").alias("n_docs"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length histogram of all documents with its suffix sums and quantile shares.

    One row per length that occurs and per usual context limit.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    histogram = written(length_histogram(read_table(spark, data_dir, "documents"), tokenizer), "token_lengths")
    return with_suffix_sums(with_limits(histogram, CONTEXT_LIMITS))

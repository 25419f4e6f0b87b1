"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word is the bag of its character n-grams, so a misspelling that was never
seen shares most of its vectors with the word it comes from.  A passage of a few
words is the average of their vectors; a linear softmax over two classes reads
the toxic one's probability from it.  A text is as toxic as its most toxic
passage, so a long text does not dilute what it says.  Vectors and softmax are
trained together on the driver, in numpy, on a bounded sample of labelled texts.

The log odds are linear in the average.  So each n-gram's vector is folded with
the softmax into one number, each distinct word is scored once per task, and a
text costs one look-up per word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.llm.batches import column, map_texts

FOLDS = 5
MAX_WORDS = 500_000


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the texts of each class that the model is fitted on; ``buckets`` is a power of two.

    N-grams in fewer than ``least_texts`` of them have no weight: they could
    only serve to remember single texts.
    """

    sample: int = 1000
    passage: int = 2
    buckets: int = 1 << 18
    size: int = 8
    shortest: int = 3
    longest: int = 5
    least_texts: int = 8
    epochs: int = 40
    rate: float = 0.05
    seed: int = 17


def subwords(word: bytes, s: Settings) -> set[int]:
    """Buckets of the n-grams of a word's letters and digits, with its ends marked; none for bare punctuation.

    N-grams are taken from the UTF-8 bytes.
    """
    text = word.decode().lower()
    letters = (text if text.isalnum() else "".join(filter(str.isalnum, text))).encode()
    if not letters:
        return set()
    marked, mask = b"<%b>" % letters, s.buckets - 1
    bag = {zlib.crc32(marked[i : i + n]) & mask for n in range(s.shortest, s.longest + 1) for i in range(len(marked) - n + 1)}
    bag.add(zlib.crc32(marked) & mask)
    return bag


def top_passages(words: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each text the number of its passage with the largest sum; ``owner`` is each passage's text."""
    order = np.lexsort((np.add.reduceat(words, starts), owner))
    return order[np.r_[owner[order][1:] != owner[order][:-1], True]]


def train(texts: list[bytes], toxic: np.ndarray, s: Settings, prior: float = 0.5) -> tuple[np.ndarray, float]:
    """The weight of every bucket and the offset: a passage's log odds are the mean of its words' weights plus the offset.

    A shorter last passage counts as filled up with words of no weight.

    Each epoch takes the most toxic passage of every text, by the model so
    far, and moves vectors and softmax by the error there.  ``prior`` is the
    share of toxic texts outside the sample, which weighs the two classes.
    """
    number: dict[bytes, int] = {}
    bags: list[np.ndarray] = []
    passages: list[np.ndarray] = []
    owner: list[int] = []
    for i, text in enumerate(texts):
        words = []
        for w in text.split():
            if w not in number:
                bag = subwords(w, s)
                number[w] = len(bags) if bag else -1
                if bag:
                    bags.append(np.fromiter(bag, np.int32, len(bag)))
            if number[w] >= 0:
                words.append(number[w])
        for at in range(0, len(words), s.passage):
            passages.append(np.array(words[at : at + s.passage]))
            owner.append(i)
    weights = np.zeros(s.buckets, np.float32)
    if not passages or toxic.all() or not toxic.any():
        return weights, 8.0 if len(toxic) and toxic.all() else -8.0
    share = toxic.mean()
    importance = np.where(toxic, prior / share, (1 - prior) / (1 - share)).astype(np.float32)[:, None] / len(texts)
    tokens, text_of = np.concatenate(passages), np.array(owner)
    starts = np.cumsum([0, *map(len, passages[:-1])])
    n_grams = np.array([len(b) for b in bags])
    texts_with = np.zeros(s.buckets, np.int32)
    for i in range(len(texts)):
        own = [passages[p] for p in range(*np.searchsorted(text_of, [i, i + 1]))]
        if own:
            texts_with[np.unique(np.concatenate([bags[w] for w in np.unique(np.concatenate(own))]))] += 1
    # every bag keeps bucket 0, which has no weight, so that none is empty
    known = texts_with >= s.least_texts
    known[0] = False
    bags = [np.append(np.int32(0), b[known[b]]) for b in bags]
    kept = np.array([len(b) for b in bags])
    grams, first_gram = np.concatenate(bags), np.cumsum([0, *kept[:-1]])

    random = np.random.default_rng(s.seed)
    vectors = random.normal(0, 0.1, (s.buckets, s.size)).astype(np.float32)
    softmax = random.choice([-4.0, 4.0], (s.size, 1)).astype(np.float32)
    offset = np.full((1, 1), -1, np.float32)
    parameters = [vectors, softmax, offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    vectors[~known] = 0
    for step in range(1, s.epochs + 1):
        word_weights = np.add.reduceat((vectors @ softmax)[grams, 0], first_gram) / n_grams
        chosen = top_passages(word_weights[tokens], starts, text_of)
        bag = [np.concatenate([bags[w] for w in passages[p]]) for p in chosen]
        part = np.concatenate([np.repeat(1 / (n_grams[passages[p]] * s.passage), kept[passages[p]]) for p in chosen])
        sizes = np.array([len(b) for b in bag])
        bag, row = np.concatenate(bag), np.repeat(np.arange(len(chosen)), sizes)
        mean = np.add.reduceat(vectors[bag] * part[:, None], np.r_[0, np.cumsum(sizes)[:-1]], axis=0)
        seen = text_of[chosen]
        probability = 1 / (1 + np.exp(-np.clip(mean @ softmax + offset, -30, 30)))
        error = (probability - toxic[seen, None]) * importance[seen]
        pull = (np.bincount(bag, part * error[row, 0], s.buckets) * known)[:, None]
        for p, g, (first, second) in zip(parameters, [pull @ softmax.T, mean.T @ error, error.sum(keepdims=True)], moments):
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            p -= (s.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return (vectors @ softmax)[:, 0], float(offset[0, 0])


class Scorer(dict):
    """Scores texts; as a dict, the weight of each word seen, which is not a number without letters."""

    def __init__(self, weights: np.ndarray, offset: float, s: Settings):
        self.weights, self.offset, self.settings = weights.tolist(), offset, s

    def __missing__(self, word: bytes) -> float:
        bag = subwords(word, self.settings)
        self[word] = value = sum(map(self.weights.__getitem__, bag)) / len(bag) if bag else np.nan
        return value

    def __call__(self, text: bytes) -> float:
        if len(self) > MAX_WORDS:
            self.clear()
        words = text.split()
        weights = np.fromiter(map(self.__getitem__, words), float, len(words))
        weights = weights[~np.isnan(weights)]
        odds = self.offset
        if len(weights):
            odds += np.add.reduceat(weights, np.arange(0, len(weights), self.settings.passage)).max() / self.settings.passage
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def labelled_sample(texts: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, s: Settings) -> tuple[list, float]:
    """(text, label) of at most ``s.sample`` texts of each class, chosen by a hash of the id, and the toxic share of all labels.

    Only the chosen ids, whose number is bounded, are broadcast to find their texts.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(column(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    parts = [known.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(s.sample) for c in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    found = texts.select(column(id_col).alias("id"), column(text_col).alias("text")).join(chosen, "id")
    sample = found.orderBy(F.xxhash64("id"), "id", "text").select("text", "label").collect()
    return sample, known.agg(F.avg("label")).first()[0] or 0.0


def score_toxicity(
    df: DataFrame,
    labelled: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    settings: Settings = Settings(),
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per row of ``df``: the kept columns (all by default) and score, from 0 to 1.

    The model learns from the texts of ``labelled`` (columns ``id_col`` and
    ``text_col``) that ``labels`` marks 0 or 1; other labels and nulls are
    ignored, and an id with several labels has the largest.  Only the texts
    are inputs of a score.  Null, empty and wordless texts get the score of a
    text without weight.  Repeated rows are each scored.  Without labels of
    both classes every score is near the one class there is, or near 0.
    """
    sample, share = labelled_sample(labelled, labels, id_col, text_col, label_col, settings)
    toxic = np.array([r.label for r in sample], bool)
    model = train([(r.text or "").encode() for r in sample], toxic, settings, share)
    sent = df.sparkSession.sparkContext.broadcast(model)

    def start():
        score = Scorer(*sent.value, settings)
        return lambda texts: ([score(t) for t in texts],)

    return map_texts(df, text_col, "score double", start, df.columns if keep is None else keep)


def held_out() -> Column:
    """A fifth of the documents, by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labelled documents that are not held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(documents, documents.where(~held_out()), labels, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

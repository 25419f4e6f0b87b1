"""Log probabilities of texts by logistic context mixing.

A word is spelled bit by bit.  Several predictors look up how often each bit was
one after the same last one, two, three or four letters, or after the same
beginning of the word, in hashed tables of counts over the corpus vocabulary.
Their log odds are mixed with weights that a gate selects: the kind of text
(found without labels; in practice its language) and the place in the word.
The weights are learned online on words whose own counts are left out, in all
tasks at once, and averaged.

A word's spelled probability is refined by what the corpus says of it: the more
often it was counted in texts of that kind, the more its count decides.  So far
nothing depends on other words, and each distinct word is spelled once.

Order counts through the word before.  Every word has a code of a few bits, its
hash; over the running text it is counted which codes follow which words.  These
counts and the code's own frequency are mixed bit by bit as above, and a word's
probability is multiplied by what the word before makes of its code's.

Frequent words, a bounded number, are looked up in the tasks; the rest meet
their counts in a shuffle, in which no word is frequent.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.llm.batches import as_bytes, column
from tickroute.llm.storage import written

ORDERS = 5  # the last 1 to 4 letters, and the word so far
SLOTS = 1 << 18
CHUNK = 1 << 15
PLACES = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)
END = b""  # the end of a text counts as a word without letters
SPACE = 0x20  # closes each word, so spellings are prefix-free
CODES = 1 << 8  # what is foretold of a word by the one before
BEFORE = 1 << 11  # the words before are told apart by so many hashes
TEXTS_AT_ONCE = 500


@dataclass(frozen=True)
class Settings:
    """``kinds`` of text, told apart by ``marks`` hashes of words; ``mixed`` words move the weights at a time, and more later on."""

    kinds: int = 8
    marks: int = 512
    mixed: int = 500
    frequent: int = 60_000


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.int64, len(words))


class Gate:
    """Assigns texts to kinds by their words' hashes: a mixture of word distributions.

    ``met`` has how often any two hashes meet in a text, over all texts; words of one kind meet each other.
    """

    def __init__(self, met: np.ndarray, s: Settings):
        self.marks = s.marks
        met = met + 1e-6
        met /= met.sum()
        words = met.sum(axis=1) * np.random.default_rng(5).uniform(0.5, 1.5, (s.kinds, s.marks)) / s.kinds
        for _ in range(200):
            share = words.sum(axis=1, keepdims=True)
            odds = words / share
            words = words * (odds @ (met / (words.T @ odds))) + 1e-12
        self.prior = np.log((share[:, 0] + 1e-4) / (share + 1e-4).sum())
        self.odds = np.log((odds + 1e-6) / (odds + 1e-6).sum(axis=1, keepdims=True))

    def __call__(self, hashed: np.ndarray) -> int:
        return int((self.odds @ np.bincount(hashed % self.marks, minlength=self.marks) + self.prior).argmax())


def spelled(words: list[bytes], kinds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For every bit of all words: the words' numbers, the bits, the tables' slots (one row per predictor), the gate's weight set."""
    text = np.frombuffer(b"".join(w + b" " for w in words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    live = np.arange(len(words))
    kind = kinds.astype(np.uint64)
    context = [np.zeros(len(words), np.uint64) for _ in range(ORDERS)]
    place = 0
    while len(live := live[lengths[live] > place]):
        letter = text[starts[live] + place].astype(np.uint64)
        bases = [((context[o][live] * np.uint64(8) + np.uint64(o)) * np.uint64(64) + kind[live]) * FACTOR for o in range(ORDERS)]
        sets = kinds[live] * PLACES + min(place, PLACES - 1)
        for k in range(8):
            node = (np.uint64(1) << np.uint64(k)) | (letter >> np.uint64(8 - k))
            mixed = [(b ^ (node * np.uint64(0xD6E8FEB86659FD93))) * FACTOR >> np.uint64(64 - 18) for b in bases]
            yield live, (letter >> np.uint64(7 - k)) & np.uint64(1), np.array(mixed, np.int64), sets
        for o in range(ORDERS - 1):
            context[o][live] = (context[o][live] << np.uint64(8) | letter + np.uint64(1)) & np.uint64((1 << 8 * (o + 1)) - 1)
        context[-1][live] = (context[-1][live] + letter + np.uint64(1)) * FACTOR
        place += 1


def counted_bits(words: list[bytes], kinds: np.ndarray) -> np.ndarray:
    """Zeros and ones per predictor and slot."""
    bits, slots = zip(*((bit, slot) for _, bit, slot, _ in spelled(words, kinds)))
    bit, slot = np.concatenate(bits).astype(np.int64), np.concatenate(slots, axis=1)
    return np.stack([np.bincount(slot[o] * 2 + bit, minlength=2 * SLOTS) for o in range(ORDERS)]).astype(np.int64)


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """A predictor's log odds of a one after so many zeros and ones."""
    return np.log((np.maximum(ones, 0) + 0.05) / (np.maximum(zeros, 0) + 0.05))


def learned_weights(words: DataFrame, tables: np.ndarray, s: Settings) -> np.ndarray:
    """The mixing weights of every gate, moved online by all words; each task moves its own, and their average counts."""
    shared = words.sparkSession.sparkContext.broadcast(tables)
    rows = np.arange(ORDERS)[:, None]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, weights = shared.value, np.full((s.kinds * PLACES, ORDERS), 0.3)
        seen, step = np.zeros(len(weights)), 0
        for batch in batches:
            words, kinds = as_bytes(batch.column(1)), batch.column(0).to_numpy().astype(np.int64)
            at = 0
            while at < len(words):
                rate, end = 0.02 / (1 + step / 40), at + int(s.mixed * 1.1 ** min(step, 40))
                step += 1
                for _, bit, slots, sets in spelled(words[at:end], kinds[at:end]):
                    bit = bit.astype(np.float32)
                    inputs = log_odds(tables[rows, slots * 2] - (1 - bit), tables[rows, slots * 2 + 1] - bit)
                    guess = 1 / (1 + np.exp(-np.clip((weights[sets].T * inputs).sum(axis=0), -20, 20)))
                    pull, here = (bit - guess) * inputs, np.bincount(sets, minlength=len(weights))
                    for o in range(ORDERS):
                        weights[:, o] += rate * np.bincount(sets, pull[o], len(weights)) / np.maximum(here, 1)
                    seen += here
                at = end
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([seen.tobytes()])], names=["weights", "seen"])

    total, seen = np.full((s.kinds * PLACES, ORDERS), 0.3), np.ones((s.kinds * PLACES, 1))
    for row in words.select("kind", "word").mapInArrow(learn, "weights binary, seen binary").collect():
        n = np.frombuffer(row.seen)[:, None]
        total, seen = total + n * np.frombuffer(row.weights).reshape(total.shape), seen + n
    return total / seen


def spelling(odds: np.ndarray, weights: np.ndarray, words: list[bytes], kinds: np.ndarray) -> np.ndarray:
    """The natural logarithm of each word's spelled probability; ``odds`` has every slot's log odds, one row per predictor."""
    total = np.zeros(len(words))
    for live, bit, slots, sets in spelled(words, kinds):
        mixed = np.zeros(len(live))
        for o in range(ORDERS):
            mixed += weights[sets, o] * odds[o, slots[o]]
        mixed = np.clip(mixed, -20, 20)
        total[live] -= np.log1p(np.exp(np.where(bit == 1, -mixed, mixed)))
    return total


def summed(df: DataFrame, shape: tuple[int, ...], count: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """The sum of the tables of that shape, one in each task, to which ``count`` adds each batch of ``df``."""
    chunk = min(CHUNK, math.prod(shape))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                count(total, batch)
        parts = [(i, p.astype(np.float32).tobytes()) for i, p in enumerate(total.reshape(-1, chunk)) if p.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int64()), pa.array([p for _, p in parts], pa.binary())], names=["place", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.float32).astype(float) for x in table["counts"].to_pylist())
        return pa.table({"place": table["place"][:1], "counts": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    total = np.zeros((math.prod(shape) // chunk, chunk), np.float32)
    for row in df.mapInArrow(tally, "place long, counts binary").groupBy("place").applyInArrow(add, "place long, counts binary").collect():
        total[row.place] = np.frombuffer(row.counts, np.float32)
    return total.reshape(shape)


def meetings(texts: DataFrame, s: Settings) -> np.ndarray:
    """How often two hashes of words meet in a text; a text counts by its length."""

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        texts = as_bytes(batch.column(0))
        for at in range(0, len(texts), 1000):
            seen = np.array([np.bincount(hashes(t.lower().split()) % s.marks, minlength=s.marks) for t in texts[at : at + 1000]], np.float32)
            total += seen.T @ (seen / np.maximum(seen.sum(axis=1, keepdims=True), 1))

    return summed(texts.select("text"), (s.marks, s.marks), count)


def successions(texts: DataFrame, gate: Callable[[], Gate], s: Settings) -> np.ndarray:
    """How often each code follows each word's hash, for every kind of text; a text's end comes before its first word."""

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        kind_of, flat = gate(), total.reshape(s.kinds, -1)
        places: list[list[np.ndarray]] = [[] for _ in range(s.kinds)]
        for text in as_bytes(batch.column(0)):
            hashed = hashes([*text.lower().split(), END])
            places[kind_of(hashed)].append(succession(hashed))
        for kind, found in enumerate(places):
            if found:
                flat[kind] += np.bincount(np.concatenate(found), minlength=flat.shape[1])

    return summed(texts.select("text"), (s.kinds, BEFORE, CODES), count)


def succession(hashed: np.ndarray) -> np.ndarray:
    """For each word of a text and its end, the place of the word before and its own code in a kind's table."""
    return (np.roll(hashed, 1) >> 8) % BEFORE * CODES + hashed % CODES


def foretold(counts: np.ndarray, tokens: np.ndarray, types: np.ndarray) -> np.ndarray:
    """log10 of the factor by which the word before changes a code's probability, per kind, word before and code.

    The code's bits are decided one by one.  How far the word before is
    trusted depends on how often it was seen there, and is learned on all the
    counted words, each with its own count left out.
    """
    gain = np.zeros(counts.shape, np.float32)
    for kind, seen in enumerate(counts):
        alone = (seen.sum(axis=0, dtype=float) + types[kind] / CODES) / (tokens[kind] + types[kind])
        width = CODES
        while width > 1:
            zeros, ones = np.moveaxis(seen.reshape(BEFORE, -1, 2, width // 2).sum(axis=3, dtype=float), 2, 0)
            share = alone.reshape(-1, 2, width // 2).sum(axis=2)
            one = np.broadcast_to(share[:, 1] / share.sum(axis=1), ones.shape)

            def told(zeros: np.ndarray, ones: np.ndarray, one: np.ndarray) -> np.ndarray:
                return np.log((np.maximum(ones, 0) / one + 4) / (np.maximum(zeros, 0) / (1 - one) + 4))

            met = zeros + ones > 0
            n0, n1, p = zeros[met], ones[met], one[met]
            own, sets = np.log(p / (1 - p)), np.log2(n0 + n1).astype(np.int64)
            after_zero, after_one = told(n0 - 1, n1, p), told(n0, n1 - 1, p)
            trust = np.full(64, 0.5)
            for _ in range(6):
                miss0, miss1 = 1 / (1 + np.exp(-own - trust[sets] * after_zero)), 1 / (1 + np.exp(own + trust[sets] * after_one))
                pull = n1 * miss1 * after_one - n0 * miss0 * after_zero
                bend = n1 * miss1 * (1 - miss1) * after_one**2 + n0 * miss0 * (1 - miss0) * after_zero**2
                trust = np.clip(trust + np.bincount(sets, pull, 64) / (np.bincount(sets, bend, 64) + 1), 0, 2)
            mixed = np.log(one / (1 - one)) + trust[np.log2(zeros + ones + 1).astype(np.int64)] * told(zeros, ones, one)
            place = gain[kind].reshape(BEFORE, -1, 2, width // 2)
            place[:, :, 0] -= (np.logaddexp(0, mixed) + np.log(1 - one))[:, :, None] / math.log(10)
            place[:, :, 1] -= (np.logaddexp(0, -mixed) + np.log(one))[:, :, None] / math.log(10)
            width //= 2
    return gain


def vocabulary(texts: DataFrame, gate: Callable[[], Gate]) -> DataFrame:
    """Columns kind, word, n (in training texts of that kind) and total (in all training texts), over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_of = gate()
        for batch in batches:
            seen: dict[int, Counter] = {}
            for text, learn in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist()):
                words = [*text.lower().split(), END]
                known = seen.setdefault(kind_of(hashes(words)), Counter())
                if learn:
                    known.update(words)
                else:
                    for word in words:
                        known.setdefault(word, 0)
            for kind, known in seen.items():
                columns = [pa.array([kind] * len(known), pa.int32()), pa.array(list(known), pa.binary()), pa.array(list(known.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["kind", "word", "n"])

    counted = texts.select("text", "learn").mapInArrow(count, "kind int, word binary, n long")
    counted = counted.groupBy("kind", "word").agg(F.sum("n").alias("n"))
    return counted.groupBy("word").agg(F.collect_list(F.struct("kind", "n")).alias("kinds"), F.sum("n").alias("total")).select(
        "word", "total", F.inline("kinds")
    )


def bit_tables(words: DataFrame) -> np.ndarray:
    """The predictors' counts over all words of the training texts; their size is fixed."""

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total += counted_bits(as_bytes(batch.column(1)), batch.column(0).to_numpy().astype(np.int64))

    return summed(words.select("kind", "word"), (ORDERS, 2 * SLOTS), count)


def score_texts(df: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", settings: Settings = Settings()) -> DataFrame:
    """One row per row of ``df``: the id, learn, n_tokens, n_known, train_tokens,
    base_score, score and bits_per_byte.

    Learns from the rows where ``learn`` holds.  Tokens are words (runs of
    anything but ASCII white space, A-Z lower-cased) and one end per text.
    n_known counts the tokens that occur in the training texts, train_tokens
    those texts' tokens.  base_score is the log10 probability by word counts
    plus one; score is the model's.  Null and empty texts consist of their end.
    Repeated rows are each scored.  Other columns are ignored.
    """
    s, context = settings, df.sparkSession.sparkContext
    texts = df.select(column(id_col).alias("id"), column(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    training = texts.where("learn")
    gate = context.broadcast(Gate(meetings(training, s), s))
    known = written(vocabulary(texts, lambda: gate.value), "vocabulary")

    sizes = known.groupBy("kind").agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("types")).collect()
    tokens, types = np.zeros(s.kinds), np.ones(s.kinds)
    for row in sizes:
        tokens[row.kind], types[row.kind] = row.tokens, row.types + 1
    train_tokens = int(tokens.sum())
    distinct = known.where("total > 0").select(F.count_distinct("word")).first()[0] if train_tokens else 0
    tables = bit_tables(known.where("n > 0"))
    weights = learned_weights(known.where("n > 0"), tables, s)
    after = context.broadcast(foretold(successions(training, lambda: gate.value, s), tokens, types).reshape(s.kinds, -1))
    model = context.broadcast((log_odds(tables[:, ::2], tables[:, 1::2]).astype(np.float32), weights, tokens, types))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, weights, tokens, types = model.value
        for batch in batches:
            if batch.num_rows:
                kinds, n = batch.column(0).to_numpy().astype(np.int64), batch.column(2).to_numpy()
                chance = np.exp(spelling(odds, weights, as_bytes(batch.column(1)), kinds))
                refined = np.log10(np.maximum((n + types[kinds] * chance) / (tokens[kinds] + types[kinds]), 1e-300))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(refined)], names=["kind", "word", "n", "total", "score"])

    words = written(known.select("kind", "word", "n", "total").mapInArrow(spell, "kind int, word binary, n long, total long, score double"), "words")
    top = words.orderBy(F.desc("n"), "word", "kind").limit(s.frequent).collect()
    by_kind: list[dict[bytes, tuple]] = [{} for _ in range(s.kinds)]
    for r in top:
        by_kind[r.kind][bytes(r.word)] = r.total, math.log10(r.total + 1), r.score
    frequent = context.broadcast(by_kind)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_of, table, following = gate.value, frequent.value, after.value
        row = TaskContext.get().partitionId() << 40
        # a text lists its rare words, so only a few texts are held at a time
        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            out = []
            for text in as_bytes(batch.column(2)):
                tokens = [*text.lower().split(), END]
                counts, hashed = Counter(tokens), hashes(tokens)
                kind = kind_of(hashed)
                here, rest = table[kind], []
                n_known, base, score = 0, 0.0, float(kind_of.prior[kind]) / math.log(10)
                score += float(following[kind][succession(hashed)].sum(dtype=float))
                for word, n in counts.items():
                    if word in here:
                        total, one, own = here[word]
                        n_known += n * (total > 0)
                        base += n * one
                        score += n * own
                    else:
                        rest.append({"word": word, "times": n})
                out.append((row, len(text), counts.total(), n_known, base, score, kind, rest))
                row += 1
            made = [pa.array(c, type=t) for c, t in zip(zip(*out), kinds_of_columns)] if out else []
            if made:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], names=names)

    kinds_of_columns = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int32(), pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))]
    names = ["id", "learn", "row", "bytes", "n_tokens", "n_known", "base", "score", "kind", "rest"]
    schema = f"id {df.schema[id_col].dataType.simpleString()}, learn boolean, row long, bytes long, n_tokens long, n_known long, base double, score double, kind int, rest array<struct<word:binary,times:long>>"
    looked = written(texts.select("id", "learn", "text").mapInArrow(look_up, schema), "texts")
    rest = looked.select("row", "kind", F.inline("rest")).join(words, ["kind", "word"]).groupBy("row").agg(
        F.sum(F.when(F.col("total") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.col("total") + 1)).alias("more_base"),
        F.sum(F.col("times") * F.col("score")).alias("more_score"),
    )
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return looked.drop("rest").join(rest, "row", "left").select(
        F.col("id").alias(id_col),
        "learn",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        score.alias("score"),
        (-score * math.log2(10) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability; one document in seven, by its id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    columns = [c for c in scored.columns if c not in ("doc_id", "learn")]
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), *columns)

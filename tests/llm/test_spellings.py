"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from tickroute.llm.spellings import spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x), default=None) for w, v in near.items()}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def variants(df, **options) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(df, **options).collect()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    chance = random.Random(2)
    words = {"".join(chance.choice("abiké") for _ in range(chance.choice([5, 6, 7]))) for _ in range(400)} | {"a" * 300, "a" * 299, "zzzzz"}
    counts = {w: chance.choice([1, 2, 3, 5, 8, 40, 90]) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert variants(df) == expected(counts)
    assert variants(df, symbols="abcdefg") == expected(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = {"aaaaaaaa"[:i] + "bbbbbbbb"[i:]: 3**i for i in range(9)}
    got = variants(spark.createDataFrame(list(chain.items()), "word string, n long"))
    assert {r[1] for r in got.values()} == {"aaaaaaaa"}


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Élan élan Élan ÉLan", None, "", "WORDS words Words, wordſ ×÷×÷× " * 3, "tiny 中文字中文 x1words words", "words " * 100_000]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    got = {r.word: r.n for r in word_counts(df, min_length=4, min_count=2).collect()}
    assert got == Counter({"words": 100_011, "×÷×÷×": 3, "Élan": 3, "tiny": 1, "word": 3, "élan": 1}) - Counter({"tiny": 1, "élan": 1})
    assert spelling_variants(word_counts(df.where("false"))).count() == 0

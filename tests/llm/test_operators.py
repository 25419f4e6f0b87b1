"""The training-data operators on small tables, against plain readings of their rules.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickroute.llm import decontamination, language_model, main_text, packing, secrets, simhash, substrings, token_counts, toxicity, vectors
from tickroute.llm.components import connected_components

DOCS = "doc_id long, text string, score double, items string, sequence_id string"
RANDOM = random.Random(3)
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "mo", "ne") for b in ("ra", "st", "ti", "vel", "wun", "x")]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


LONG, SHARED = prose(30_000), prose(40)
TEXTS = [
    (0, None), (1, ""), (2, "  \t\n"), (3, "one"), (4, LONG), (5, LONG), (6, prose(30) + " " + SHARED), (7, SHARED + " " + prose(9)),
    (8, "Ünïcode ß   中文 " + prose(25)), (8, "another text under the same id " + prose(25)), (9, prose(21)), (9, None), (None, SHARED), (None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0.5, "x", "y") for i, t in TEXTS], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_places_every_token_once(docs, empty, tokenizer):
    rows = packing.pack(docs, tokenizer, max_tokens=1024, max_segments=3, window=4).collect()
    library = Tokenizer.from_file(tokenizer)
    want = sorted(tuple(library.encode(t or "", add_special_tokens=False).ids + [2]) for _, t in TEXTS)
    sequences, examples = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
        examples.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        total = sum(r.length for r in pieces)
        assert total <= 1024 and total & (total - 1) == 0 and len(pieces) <= 3
    assert sum(r.length for r in rows) == sum(map(len, want))
    whole = [b"".join(r.ids for r in sorted(p, key=lambda r: r.start)) for (_, n), p in examples.items() if sum(r.length for r in p) == n]
    assert {tuple(np.frombuffer(w, np.uint32).tolist()) for w in whole} <= set(want) and len(whole) >= 9
    assert packing.pack(empty, tokenizer).count() == 0


def test_prompts_bear_no_loss(spark, tokenizer):
    turns = spark.createDataFrame([(1, "say a word", "word")], "doc_id long, prompt string, text string")
    row = packing.pack(turns, tokenizer, prompt_col="prompt").agg(F.sum("length").alias("n"), F.sum("loss_tokens").alias("loss")).first()
    assert row.loss == row.n - len(Tokenizer.from_file(tokenizer).encode("say a word", add_special_tokens=False).ids)


def test_token_counts_answer_every_limit(docs, empty, tokenizer):
    sums = token_counts.with_suffix_sums(token_counts.length_histogram(docs, tokenizer)).cache()
    lengths = [len(Tokenizer.from_file(tokenizer).encode(t or "", add_special_tokens=False).ids) for _, t in TEXTS]
    for r in sums.collect():
        assert r.docs_from == sum(n >= r.tokens for n in lengths) and r.truncated_total == sum(min(n, r.tokens) for n in lengths)
    got = {r.context_limit: r.total for r in token_counts.truncated_totals(sums, [1, 50, 10**6]).collect()}
    assert got == {k: sum(min(n, k) for n in lengths) for k in (1, 50, 10**6)}
    assert token_counts.length_quantiles(sums, [0.5]).first().tokens == sorted(lengths)[(len(lengths) - 1) // 2]
    assert token_counts.with_suffix_sums(token_counts.length_histogram(empty, tokenizer)).count() == 0


def test_token_counts_have_a_row_for_each_usual_limit(spark):
    histogram = spark.createDataFrame([(3, 2), (8, 1), (20, 1)], "tokens long, n_docs long")
    got = token_counts.with_suffix_sums(token_counts.with_limits(histogram, [8, 10])).orderBy("tokens").collect()
    assert [(r.tokens, r.n_docs, r.truncated_total, r.share_up_to) for r in got] == [(3, 2, 12, 0.5), (8, 1, 22, 0.75), (10, 0, 24, 0.75), (20, 1, 34, 1.0)]
    assert token_counts.with_limits(histogram.limit(0), [8]).count() == 0


def test_leaks_equal_a_plain_search(spark, docs, empty):
    items = [("a", " ".join(SHARED.split()[5:25])), ("b", "ONE!"), ("c", None), (None, SHARED), ("a", "kira"), ("d", prose(15))]
    table = spark.createDataFrame(items, "item_id string, text string")
    got = sorted(((r.n_words, r.hits, tuple(r["items"])) for r in decontamination.find_leaks(docs, table, max_block_words=25).withColumn("hits", decontamination.n_hit()).collect()))

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    want = []
    for _, text in TEXTS:
        w, hit, found = words(text), set(), set()
        windows = {}
        for item, t in items:
            v = words(t)
            for i in range(max(1, len(v) - 9) if v else 0):
                windows.setdefault(tuple(v[i : i + 10]), set()).add(item)
        for i in range(len(w)):
            for n in {len(x) for x in windows}:
                owners = windows.get(tuple(w[i : i + n]))
                if owners and i + n <= len(w):
                    hit |= set(range(i, i + n))
                    found |= owners - {None}
        want.append((len(w), len(hit), tuple(sorted(found))))
    assert got == sorted(want)
    assert decontamination.find_leaks(empty, table).count() == 0
    assert decontamination.find_leaks(docs, table.limit(0)).where(F.size("hit_spans") > 0).count() == 0


def test_simhash_groups_and_survivors(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(TEXTS)
    by_id = {r.doc_id: r.component_id for r in found if r.doc_id in (0, 1, 2, 4, 5)}
    assert by_id == {0: 0, 1: 0, 2: 0, 4: 4, 5: 4}
    kept = simhash.one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect() if r.doc_id in (0, 1, 2, 4, 5)) == [0, 4]
    assert simhash.near_duplicates(empty).count() == 0


def test_crowded_anchors_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 7)
    points = sorted({int(np.int64(5) ^ (np.int64(1) << a) ^ (np.int64(1) << b)) for a in range(12) for b in range(12)})
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in points], "p long"), 2)
    roots = {r.root for r in connected_components(links).collect()}
    assert roots == {points[0]} and connected_components(links).count() == len(points)


def test_components_of_long_paths(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7), (90, 100)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_repeats_equal_a_plain_search(docs, empty):
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_removed, r.text) for r in substrings.remove_repeats(docs).collect())
    starts = {}
    texts = [((i is None, i or 0), (t or "").encode().split()) for i, t in TEXTS]
    for key, w in texts:
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            starts[window] = min(starts.get(window, (key, k)), (key, k))
    want = []
    for key, w in texts:
        gone = {j for k in range(len(w) - 19) if starts[tuple(w[k : k + 20])] != (key, k) for j in range(k, k + 20)}
        want.append((*key, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    assert got == sorted(want)
    assert substrings.remove_repeats(empty).count() == 0


def test_secrets_equal_python_patterns(spark, docs, empty):
    # invented credentials
    texts = ["é token = 'abcdefghijkl1' x", "token=secret:abcdefghijklmnop", "PASSWORD: short", "AKIA" + "A1" * 9 + " key", "f" * 17 + "g" + "0" * 15, None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.s, r.clean) for r in secrets.find_secrets(table).select("doc_id", secrets.listed(F.col("secrets")).alias("s"), secrets.redacted(F.col("text"), F.col("secrets")).alias("clean")).collect()}
    assert found[0] == ("assign:2:24", "é [secret]' x") and found[1] == ("", texts[1]) and found[2] == ("", texts[2])
    assert found[3] == ("access:0:22", "[secret] key") and found[4] == ("hex:0:17", "[secret]g" + "0" * 15)
    assert found[5] == ("", None) and found[6] == ("", "")
    assert secrets.find_secrets(docs).count() == len(TEXTS) and secrets.find_secrets(empty).count() == 0
    assert secrets.trigram_query("ab(cd|x)e?") == {frozenset({"abc", "bcd", "cde"}), frozenset({"abc", "bcd"}), frozenset({"abx", "bxe"}), frozenset({"abx"})}


def test_vectors_link_exactly(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=8)
    rows = [(i, (centre + rng.normal(size=8) * 0.08).tolist() if i < 40 else rng.normal(size=8).tolist(), i % 2) for i in range(80)]
    rows += [(80, rows[0][1], 0), (81, None, 0), (82, [0.0] * 8, 0), (83, [float("nan")] * 8, 1), (84, [None] * 8, 1), (85, rows[0][1], None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, n_links string")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i <= 80}
    labels = {i: label for i, _, label in rows}
    links = {i: {j for j in sound if j != i and labels[i] == labels[j] and sound[i] @ sound[j] >= 0.98} for i in sound}
    for i in sound:
        reach, edge = {i}, {i}
        while edge := set().union(*(links[j] for j in edge)) - reach:
            reach |= edge
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(links[i]), min(reach), min(reach) == i)
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(81, 86))
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # invented words: every toxic one begins with "zorg", with endings not seen in training
    rows = [(i, prose(60) + (f" zorg{'abcdefghijklmnop'[i % 16]}{i % 7}" if i % 2 else "")) for i in range(400)]
    table = spark.createDataFrame([(*r, None) for r in rows] + [(999, None, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    settings = toxicity.Settings(buckets=1 << 14, least_texts=4, epochs=60)
    scored = toxicity.score_toxicity(table, table.where("doc_id < 300"), labels, settings=settings).collect()
    right = [(r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if 300 <= r.doc_id < 400]
    assert np.mean(right) > 0.95 and len(scored) == 401
    assert toxicity.score_toxicity(table.limit(0), table, labels.limit(0)).count() == 0
    clashing = table.toDF("doc_id", "body", "text")
    again = toxicity.score_toxicity(clashing, clashing.where("doc_id < 300"), labels, text_col="body", settings=settings, keep=["doc_id"])
    assert {r.doc_id: r.score for r in again.collect()} == {r.doc_id: r.score for r in scored}


def test_language_model_base_and_gain(spark):
    rows = [(i, prose(80)) for i in range(120)] + [(120, None), (121, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(table, F.col("doc_id") % 5 > 0, settings=language_model.Settings(frequent=20, mixed=500)).collect()}
    train = [w for i, t in rows if i % 5 for w in [*(t or "").split(), None]]
    n, v = len(train), len(set(train))
    for i, t in rows:
        words = [*(t or "").split(), None]
        base = sum(np.log10((train.count(w) + 1) / (n + v + 1)) for w in words)
        assert got[i].n_tokens == len(words) and got[i].train_tokens == n and abs(got[i].base_score - base) < 1e-6
        assert got[i].score < 0
    assert language_model.score_texts(table.limit(0), F.lit(True)).count() == 0


def test_rare_languages_keep_their_kind_beside_many_copies(spark):
    other = str.maketrans("aeioudklmn", "ouaeibptrs")
    ours, theirs = [prose(60) for _ in range(60)], [prose(60).translate(other) for _ in range(60)]
    table = spark.createDataFrame([(t,) for t in [*ours, *theirs, *[ours[0]] * 3000]], "text string")
    gate = language_model.Gate(language_model.meetings(table, language_model.Settings()), language_model.Settings())
    kinds = [{gate(language_model.hashes(t.encode().split())) for t in texts} for texts in (ours, theirs)]
    assert not kinds[0] & kinds[1]


def test_word_order_counts(spark):
    def walk(start: int) -> list[str]:
        return [WORDS[(start + 7 * i) % len(WORDS)] for i in range(30)]

    rows = [(i, " ".join(walk(i))) for i in range(300)] + [(300, " ".join(walk(5))), (301, " ".join(walk(5)[::-1]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(table, F.col("doc_id") < 300).collect()}
    assert abs(got[300].base_score - got[301].base_score) < 1e-6
    assert got[300].score > got[301].score + 10


def test_pages(spark):
    body = "<p>Long &amp; plain   text. </p>" * 8
    page = f"<nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>Title</h1>{body}<p>End<br>here</article><footer>Foot</footer>"
    bare = f"<div id=menu>Home</div><h2>Title</h2>{body}<div class='comments'><p>Nice {body}</div>"
    rows = [(1, page), (2, bare), (3, None), (4, ""), (5, "<p"), (1, page)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string"), keep=["page_id"]).collect()
    lines = "\n".join(["Title", *["Long & plain text."] * 8])
    assert [r.text for r in got if r.page_id == 1] == [lines + "\nEnd here"] * 2
    assert {r.page_id: r.text for r in got if r.page_id in (2, 3, 4)} == {2: lines, 3: "", 4: ""}


def test_articles_outside_the_marked_element():
    body = "".join(f"<p>{prose(12)}</p>" for _ in range(4))
    lines = body[3:-4].replace("</p><p>", "\n")
    comment = f"<article class='comment odd'><p>{prose(30)}</p></article>"
    assert main_text.main_text(f"<div>{body}</div>{comment}") == lines
    assert main_text.main_text(f"<main><div>{body}</div>{comment}</main>") == lines
    assert main_text.main_text(f"<div>{body}</div><article><p>Next story</p></article>").startswith(lines)
    assert main_text.main_text(f"<article class='post category-ads has-comments'>{body}</article>") == lines


@pytest.mark.parametrize("between, kept", [
    ("<div class='related'>" + "<p>See also</p>" * 9 + "</div>", []),
    ("<ul>" + "<li>ox</li>" * 9 + "</ul>", ["ox"] * 9),
    ("<ul>" + "<li><a href='/x'>ox</a></li>" * 9 + "</ul>", ["ox"] * 9),
])
def test_articles_go_on_after_a_box_or_list(between, kept):
    first, second = ["x" * 300] * 3, ["y" * 400] * 4
    page = "".join(f"<p>{x}</p>" for x in first) + between + "".join(f"<p>{x}</p>" for x in second)
    menu = "<ul>" + "<li><a href='/'>Home</a></li>" * 5 + "</ul>"
    assert main_text.main_text(menu + page + menu).split("\n") == first + kept + second


def test_short_articles():
    assert main_text.main_text("<nav>Menu</nav><h1>Hi</h1><p>All is well.</p><footer>Foot</footer>") == "Hi\nAll is well."
    assert main_text.main_text("<nav>Menu</nav><ul><li><a href='/'>Home</a></li></ul>") == ""

"""Secrets in texts, found through a trigram index; DataFrame functions only.

What three-letter strings a match must contain follows from each rule's
pattern: a Boolean query of trigrams.  The index lists, for every trigram that
some query asks for, the documents that have it.  A document is a candidate
for a rule if its postings satisfy the rule's query, and only candidates are
searched with the pattern.  A rule without mandatory trigrams is searched for
in every document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from re import _constants as part
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickroute.catalog import read_table
from tickroute.llm.batches import column


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long one group of a match must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"ghp_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
BLOCK = 1024  # code points
SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Lower-case trigrams that a match must have: all of one of the sets.

    An empty set among them means that a match may have none.
    """

    def after(found: set, nodes) -> set:
        """``found`` holds (trigrams so far, the last letters known to be adjacent)."""
        for kind, value in nodes:
            if kind is part.LITERAL:
                grown = {(have, (tail + chr(value).lower())[-3:]) for have, tail in found}
                found = {(have | {tail} if len(tail) == 3 else have, tail) for have, tail in grown}
            elif kind is part.SUBPATTERN:
                found = after(found, value[-1])
            elif kind is part.BRANCH:
                found = {x for branch in value[1] for x in after(found, branch)}
            elif kind is part.MAX_REPEAT and value[1] == 1:
                found = found | after(found, value[2])
            else:
                if kind is part.MAX_REPEAT and value[0]:
                    found = after(found, value[2])
                found = {(have, "") for have, _ in found}
        return found

    return {have for have, _ in after({(frozenset(), "")}, _parser.parse(pattern))}


def candidates(df: DataFrame, id_col: str, text_col: str, queries: dict[str, set[frozenset[str]]]) -> DataFrame:
    """Columns id, kinds: the kinds whose trigram query a document's postings satisfy."""
    asked = sorted({t for query in queries.values() for clause in query for t in clause})
    text = df.select(column(id_col).alias("id"), F.lower(column(text_col)).alias("text"))
    present = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in asked)))
    postings = text.select("id", F.explode(present).alias("trigram"))
    found = postings.groupBy("id").agg(F.collect_set("trigram").alias("found"))

    def satisfied(query: set[frozenset[str]]) -> Column:
        either = F.lit(False)
        for clause in sorted(map(sorted, query)):
            either = either | (F.size(F.array_except(F.array(*map(F.lit, clause)), "found")) == 0)
        return either

    kinds = F.array_compact(F.array(*(F.when(satisfied(query), F.lit(kind)) for kind, query in queries.items())))
    return found.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out a single time."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums, or the like, of an array: each step joins values twice as far apart."""
    strides = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))

    def step(done: Column, stride: Column) -> Column:
        return F.transform(done, lambda x, i: F.when(i >= stride, combine(x, F.get(done, i - stride))).otherwise(x))

    return F.aggregate(strides, values, step)


def spans_of(text: Column, rule: Rule, rank: int) -> Column:
    """Where the rule's pattern matches, as sorted structs; positions are code points.

    The lengths of the matches and of the text between them give the places.
    """
    pattern = F.lit(rule.pattern)
    cut = F.struct(
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("sizes"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("groups"),
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("between"),
    )

    def places(cut: Column) -> Column:
        steps = F.zip_with(cut["sizes"], F.slice(cut["between"], F.lit(1), F.size(cut["sizes"])), lambda n, gap: (n + gap).cast("long"))
        ends = once(steps, lambda steps: running(steps, lambda a, b: a + b))
        long_enough = F.filter(F.arrays_zip(ends.alias("end"), cut["sizes"], cut["groups"]), lambda x: x["groups"] >= rule.least)
        return F.transform(long_enough, lambda x: F.struct(
            (x["end"] - x["sizes"]).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), x["end"].alias("end")
        ))

    return F.when(text.rlike(rule.pattern), once(cut, places)).otherwise(F.array().cast(SPANS))


def find_secrets(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    out_col: str = "secrets",
) -> DataFrame:
    """``df`` with ``out_col``: the matches of all rules, by start and then by the rules' order.

    A match is a struct of start, rank (of its rule), kind and end, in code
    points, end exclusive.  Matches of one rule do not overlap.  Null and empty
    texts have none.  Repeated rows, rows that share an id and rows without one
    are each searched on their own text.  An existing ``out_col`` is replaced.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if frozenset() not in query}
    found = candidates(df, id_col, text_col, indexed).select(F.col("id").alias("__id"), F.col("kinds").alias("__kinds"))
    joined = df.drop(out_col).join(found, column(id_col).eqNullSafe(F.col("__id")), "left")
    text = F.coalesce(column(text_col), F.lit(""))
    spans = []
    for rank, rule in enumerate(rules):
        own = spans_of(text, rule, rank)
        if rule.kind in indexed:
            own = F.when(F.array_contains("__kinds", rule.kind), own).otherwise(F.array().cast(SPANS))
        spans.append(own)
    return joined.withColumn(out_col, F.array_sort(F.concat(*spans))).drop("__id", "__kinds")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans are one.

    The text is cut into blocks first, as looking up a place in a long string
    means walking there from its start.
    """
    cut = F.struct(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)).alias("blocks"),
        F.transform(spans, lambda s: s["start"]).alias("starts"),
        once(F.transform(spans, lambda s: s["end"]), lambda ends: running(ends, F.greatest)).alias("ends"),
    )

    def part(blocks: Column, begin: Column, end: Column) -> Column:
        first = F.floor(begin / BLOCK).cast("int")
        near = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(near, (begin - first * BLOCK + 1).cast("int"), (end - begin).cast("int"))

    def pieces(cut: Column) -> Column:
        def before(start: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(cut["ends"], i - 1)).otherwise(F.lit(0))
            return F.when(start >= done, F.concat(part(cut["blocks"], done, start), F.lit(mark))).otherwise("")

        rest = part(cut["blocks"], F.element_at(cut["ends"], -1), F.size(cut["blocks"]).cast("long") * BLOCK)
        return F.concat(F.array_join(F.transform(cut["starts"], before), ""), rest)

    return F.when(F.size(spans) > 0, once(cut, pieces)).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts of the three common kinds, a digest of these, and all spans."""
    common = [r.kind for r in RULES[:3]]
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["rank"] < len(common))
    return found.select(
        "doc_id",
        *(count_of(kind).alias(f"n_{kind}") for kind in common),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )

"""Secrets in texts: fixed patterns, and character models for those without one.

Everything is a DataFrame expression. Patterns find assigned passwords and tokens, access
keys and long hexadecimal numbers. Markov models of characters then tell which of the other long
words look like random strings: one model of ordinary words, learned from all those words, against
one of random strings for each alphabet, learned from the values that the patterns found. Case is
ignored, since few words would show how upper-case letters follow each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import stored

# Kind, pattern, group that holds the value, fewest characters of the value. Kinds are
# listed in the order in which spans that start together are reported.
PATTERNS = (
    (
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Long words, among which the character models look for more.
RANDOM = "random"
WORD = r"[A-Za-z0-9+/_=-]{16,}"
SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"
# Characters of values and long words, in lower case, lie from "+" to "z". So many of them can occur.
FIRST, SYMBOLS, USED = ord("+"), 80, 42
# Alphabets of random strings, narrowest first, with their sizes. A word is held against the first that
# covers it. Plain numbers are never taken for secrets.
ALPHABETS = ((r"^[0-9a-f]+$", 16), (r"^[a-z]+$", 26), (r"^[0-9a-z]+$", 36), (r"", USED))
NUMBER = r"^[0-9]+$"
# Weight of even chances in every model, in characters seen. It keeps a rare word from looking ordinary by itself.
EVEN = 100.0


def located(text: Column, pattern: str, group: int, least: int, rank: int) -> Column:
    """Matches of ``pattern`` from left to right, with their places in the text.

    The texts between matches and the matches themselves add up to the places. Matches whose
    ``group`` has under ``least`` characters are left out, yet keep what they cover.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("gap"),
        whole.alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["value"].alias("value"))
        more = F.when(F.length(part["value"]) >= least, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.concat(done["spans"], more).alias("spans"))

    nothing = F.array().cast(SPANS)
    begin = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, begin, step, lambda done: done["spans"])).otherwise(nothing)


def _scan(documents: DataFrame) -> DataFrame:
    """Per row: ``base`` spans in order, and long ``words`` that no base span touches."""
    text = F.coalesce("text", F.lit(""))
    base = [located(text, p, group, least, rank) for rank, (_, p, group, least) in enumerate(PATTERNS)]
    found = documents.select(
        "doc_id",
        F.array_sort(F.concat(*base)).alias("base"),
        located(text, WORD, 0, 16, len(PATTERNS)).alias("words"),
    )
    apart = F.filter(
        "words", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"]))
    )
    return found.withColumn("words", apart)


def _pairs(value: Column) -> Column:
    """Numbers of the pairs of neighbouring characters, from 1."""

    def code(i: Column) -> Column:
        return F.ascii(F.substring(F.lower(value), i, 1)) - FIRST

    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * SYMBOLS + code(i + 1) + 1)


def _alphabet(value: Column) -> Column:
    """The place of a word's alphabet in ``ALPHABETS``."""
    chosen = F.lit(len(ALPHABETS) - 1)
    for place in reversed(range(len(ALPHABETS) - 1)):
        chosen = F.when(F.lower(value).rlike(ALPHABETS[place][0]), place).otherwise(chosen)
    return chosen


def fit_character_models(scanned: DataFrame) -> list[float]:
    """log P(next | character) of random strings less that of ordinary words, by alphabet and pair.

    Learned from all values that patterns found and all other long words. An alphabet without such
    values has even chances, as do ordinary words where there are none.
    """
    ordinary = len(ALPHABETS)
    samples = scanned.select(F.explode("base.value").alias("value")).withColumn("model", _alphabet(F.col("value")))
    samples = samples.union(scanned.select(F.explode("words.value"), F.lit(ordinary)))
    pairs = samples.select("model", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = [[[0.0] * SYMBOLS for _ in range(SYMBOLS)] for _ in range(ordinary + 1)]
    for row in pairs.groupBy("model", "pair").count().collect():  # one row for each pair of a model at most
        first, second = divmod(row["pair"] - 1, SYMBOLS)
        counts[row["model"]][first][second] = row["count"]

    def logs(model: list[list[float]], weight: float, choices: int) -> list[float]:
        return [math.log((n + weight / choices) / (sum(row) + weight)) for row in model for n in row]

    usual = logs(counts[ordinary], EVEN, USED)
    return [
        a - b
        for model, (_, size) in zip(counts, ALPHABETS, strict=False)
        for a, b in zip(logs(model, EVEN, size), usual, strict=True)
    ]


def find_secrets(documents: DataFrame, least_ratio: float = 10.0) -> DataFrame:
    """For every row: ``doc_id``, ``base`` spans of the patterns and all ``spans``.

    A span has ``start``, ``rank`` (of its kind), ``end`` (exclusive; both in characters) and
    ``value``. A long word is added when the logarithm of its likelihood ratio, random string to
    ordinary word, is over ``least_ratio``. Null and empty texts have no spans.
    """
    scanned = stored(_scan(documents))
    ratios = fit_character_models(scanned)
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<float>")

    def looks_random(word: Column) -> Column:
        value = word["value"]
        model = _alphabet(value) * (SYMBOLS * SYMBOLS)
        total = F.aggregate(_pairs(value), F.lit(0.0), lambda s, pair: s + F.element_at(table, model + pair))
        return ~value.rlike(NUMBER) & (total > least_ratio)

    return scanned.select(
        "doc_id", "base", F.array_sort(F.concat("base", F.filter("words", looks_random))).alias("spans")
    )


def describe(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(kind) for kind, *_ in PATTERNS], F.lit(RANDOM))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ","
    )


def count_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of this kind."""
    rank = [k for k, *_ in PATTERNS].index(kind)
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")

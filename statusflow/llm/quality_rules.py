"""Drop documents by rules over their text, cheapest useful rule first.

A cascade: on a sample of the documents each rule's cost and share of rejected documents
are measured, the rules are put in order of rejection per cost, and each document is
tested until the first rule rejects it.  The order changes how fast the answer comes,
never the answer, so the result does not name the rule.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statusflow.llm.storage import read_table, shared_folder, stored
from statusflow.llm.text import let, words

#: Words of a window in the count of repeated words.
WINDOW = 8
SYMBOLS = "[^#*$%&|<>]+"
#: Documents on which costs and rejections are measured, about.
SAMPLE = 5000


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a boolean column over a document's columns; NULL keeps it."""

    name: str
    rejects: Column


def _share(text: Column, pattern: str, of: str) -> Column:
    """Characters of ``text`` outside ``pattern`` per character outside ``of``."""
    kept = F.length(F.regexp_replace(text, pattern, ""))
    return kept / F.greatest(F.length(F.regexp_replace(text, of, "")), F.lit(1))


def standard_rules() -> list[Rule]:
    """Rules over ``text`` that hold for any language with spaces between words."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line)) > 0)
    return [
        Rule("symbols", _share(text, SYMBOLS, r"\S+(?=\S)|\s+") > 0.1),
        Rule("upper_case", _share(text, r"\P{Lu}+", r"\P{L}+") > 0.4),
        Rule("digits", _share(text, r"\P{N}+", r"\s+") > 0.3),
        Rule("no_letters", _share(text, r"\P{L}+", r"\s+") < 0.5),
        Rule(
            "repeated_lines",
            let(lines, lambda x: F.size(F.array_distinct(x)) < 0.5 * F.size(x)),
        ),
    ]


def ordered_rules(docs: DataFrame, rules: list[Rule], sample: int = SAMPLE) -> list[Rule]:
    """``rules`` by documents rejected per second, measured on about ``sample`` random
    documents of ``docs``, however many there are.  A rule's seconds are those beyond a job
    that only reads the texts.  With no sampled document the given order stays."""
    share = min(1.0, sample / max(docs.count(), 1))
    texts = stored(docs.sample(share, seed=1), shared_folder(docs.sparkSession, "rule-sample"))

    def measured(value: Column) -> tuple[int, float]:
        began = time.perf_counter()
        total = texts.agg(F.sum(value.cast("int"))).first()[0]
        return total or 0, time.perf_counter() - began

    measured(rules[0].rejects)  # the first run only warms up
    _, reading = measured(F.length("text") < 0)
    gain = {}
    for rule in rules:
        rejected, seconds = measured(rule.rejects)
        gain[rule.name] = rejected / max(seconds - reading, 1e-3)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def rejected(rules: list[Rule]) -> Column:
    """Whether one of ``rules`` rejects a document; those after the first that does are not
    computed for it."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, True).otherwise(verdict)
    return verdict


def repeated_words(words_: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a window of ``window`` words (a power of two) found
    twice or more in the document, the first occurrence included."""

    def joined(codes: Column, step: int) -> Column:
        return let(
            codes,
            lambda c: F.zip_with(
                c, F.slice(c, F.lit(step + 1), F.size(c)), lambda a, b: F.xxhash64(a, b)
            ),
        )

    codes, step = F.transform(words_, lambda w: F.xxhash64(w)), 1
    while step < window:
        codes, step = joined(codes, step), step * 2

    def covered(windows: Column) -> Column:
        placed = F.array_sort(
            F.transform(windows, lambda code, i: F.struct(code.alias("code"), i.alias("at")))
        )
        pairs = let(
            placed,
            lambda p: F.zip_with(
                p,
                F.slice(p, F.lit(2), F.size(p)),
                lambda a, b: F.when(a["code"] == b["code"], F.array(a["at"], b["at"])),
            ),
        )
        starts = F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs))))
        steps = let(
            starts,
            lambda s: F.zip_with(
                s, F.slice(s, F.lit(2), F.size(s)), lambda a, b: F.least(b - a, F.lit(window))
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    counted = let(
        F.slice(codes, F.lit(1), F.greatest(F.size(words_) - (window - 1), F.lit(0))),
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)),
    )
    return F.when(F.size(words_) > window, counted).otherwise(0).cast("long")


def text_figures(docs: DataFrame) -> DataFrame:
    """Add the counts on which the base rules rest to ``docs`` (columns ``doc_id`` and
    ``text``): words, their characters, symbols, repeated lines and repeated words.
    NULL and empty texts have none of them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, r"[\x20\x09-\x0D]+", "")) > 0)
    return docs.withColumn("words", words(F.col("text"))).select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def judged(docs: DataFrame, rules: list[Rule] | None = None, sample: int = SAMPLE) -> DataFrame:
    """Figures and verdict of every document: ``base_failed`` (too short, or made of
    repeated passages) and ``kept`` (neither that nor rejected by a rule of the cascade)."""
    docs = docs.select("doc_id", "text")
    ordered = ordered_rules(docs, standard_rules() if rules is None else rules, sample)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        text_figures(docs)
        .withColumn("base_failed", failed)
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(~rejected(ordered)))
        .drop("text")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for all documents."""
    return judged(read_table(spark, data_dir, "documents"))

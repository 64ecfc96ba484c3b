"""Quality rules for texts, checked as a short-circuit cascade.

Each rule rejects a text by one figure. A sample of the documents shows what a
rule costs and how many texts it rejects; the rule with the most rejections
per cost comes first, and a text is not checked further once it is rejected.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Bits of a packed long that hold a word's position; the others hold a part of a hash.
_PLACE = (1 << 28) - 1


@dataclass(frozen=True)
class Rule:
    """``rejects`` is an SQL condition over ``text`` and the statistics."""

    name: str
    rejects: str


RULES = (
    Rule("symbols", "n_symbols > 0.5 * n_words"),
    Rule("duplicate lines", "n_dup_lines > 0.3 * size(split(text, '\\n'))"),
    Rule("word length", "word_chars not between 2 * n_words and 15 * n_words"),
    Rule("capitals", r"regexp_count(text, '\\p{Lu}') > 0.5 * regexp_count(text, '\\p{L}')"),
    Rule("exclamations", "regexp_count(text, '!') > 0.5 * n_words"),
    Rule("no letters", r"regexp_count(text, '\\p{L}') < 0.5 * word_chars"),
)


def _same_words(a: str, b: str) -> str:
    """Whether the windows at two places hold the same words."""
    return " and ".join(f"words[{a} + {i}] = words[{b} + {i}]" for i in range(3))


def _covered(places: str) -> str:
    """How many words the three-word windows at these places cover: three
    each, less what they share with the one before."""
    return f"""aggregate(sort_array({places}), struct(-3L as place, 0L as n),
        (sum, place) -> struct(place as place, sum.n + least(3L, place - sum.place) as n), sum -> sum.n)"""


def _repeated_words() -> Column:
    """Words inside a three-word window that is found twice in ``words``.

    A part of the hash and the place of each window are packed into one long
    and sorted, so that equal windows are neighbours. If different windows with
    one hash stand among them, the windows of that text are sorted by their
    words instead."""
    place, before, after = (f"(packed[{k}] & {_PLACE}L)" for k in ("k", "k - 1", "k + 1"))
    hashed = [f"(k > 0 and (packed[k] | {_PLACE}L) = (packed[k - 1] | {_PLACE}L)",
              f"(k < size(packed) - 1 and (packed[k] | {_PLACE}L) = (packed[k + 1] | {_PLACE}L)"]
    mixed = f"exists(sequence(0, size(packed) - 1), k -> {hashed[0]} and not ({_same_words(place, before)})))"
    neighbours = _covered(f"""transform(filter(sequence(0, size(packed) - 1), k ->
        {hashed[0]} and {_same_words(place, before)}) or {hashed[1]} and {_same_words(place, after)})), k -> packed[k] & {_PLACE}L)""")
    by_words = f"""aggregate(array(sort_array(transform(packed, x -> struct(
            concat_ws(' ', words[x & {_PLACE}L], words[(x & {_PLACE}L) + 1], words[(x & {_PLACE}L) + 2]) as w, x & {_PLACE}L as at)))),
        0L, (n, windows) -> {_covered("""transform(filter(sequence(0, size(windows) - 1), k ->
            (k > 0 and windows[k].w = windows[k - 1].w) or (k < size(windows) - 1 and windows[k].w = windows[k + 1].w)),
            k -> windows[k].at)""")})"""
    return F.expr(f"case when {mixed} then {by_words} else {neighbours} end")


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the figures that the rules use."""
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    split = texts.withColumn("words", F.regexp_extract_all("text", F.lit(f"({WORD})")))
    packed = split.withColumn("packed", F.expr(f"""
      case when size(words) < 3 then cast(array() as array<bigint>) else sort_array(transform(
        sequence(0, size(words) - 3),
        i -> (xxhash64(words[i], words[i + 1], words[i + 2]) & {~_PLACE}L) | i)) end"""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return packed.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(F.size("packed") > 0, _repeated_words()).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"))


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000, repeats: int = 5) -> list[Rule]:
    """The rules by rejected texts per second on up to ``sample_rows`` documents.

    Each rule is checked ``repeats`` times for each text, and what a job takes
    that checks nothing is left out. The order changes the cost of the cascade,
    never its verdict."""
    texts = stored(docs.select("doc_id", "text").limit(sample_rows), "rule-texts")  # stored, or all texts are split first
    sample = stored(statistics(texts), "rule-sample") \
        .withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def measured(condition: str) -> tuple[float, int]:
        began = time.monotonic()
        rejected = sample.agg(F.count_if(F.expr(f"({condition}) and _again > 0"))).first()[0]
        return time.monotonic() - began, rejected

    measured("length(text) < 0")
    idle = min(measured("length(text) < 0")[0] for _ in range(2))
    rated = []
    for rule in rules:
        seconds, rejected = measured(rule.rejects)
        rated.append((-rejected / max(seconds - idle, 0.01), rule))
    return [rule for _, rule in sorted(rated, key=lambda x: x[0])]


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
                        sample_rows: int = 2000) -> DataFrame:
    """Judge every text of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    in a three-word window found twice in the text), ``base_failed`` (fewer
    than ``min_words`` words, or over half of them in repeated windows) and
    ``kept`` (neither that nor rejected by a rule).

    Null and empty texts have no words and fail."""
    stats = statistics(docs)
    rejected = F.when(F.col("base_failed"), True)
    for rule in ordered_rules(docs, rules, sample_rows):
        rejected = rejected.when(F.expr(rule.rejects), True)
    figures = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    # Stored, since a filter on the verdict would otherwise be pushed into the
    # figures and split a text anew for each of its words.
    judged = stats.withColumn("base_failed", F.expr(f"n_words < {int(min_words)} or 100 * n_repeat_words > 50 * n_words")) \
        .select(*figures, F.isnull(rejected.otherwise(None)).alias("kept"))
    return stored(judged, "quality-verdicts")

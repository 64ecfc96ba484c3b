"""Detect licence notices in texts by matching template markup.

A template is the wording of a notice. ``[...]`` encloses wording that may be
left out and ``{n}`` stands for up to n words of any kind, such as a name. It
is compiled into an automaton over words that accepts a stretch of text only
if all other wording matches exactly. Short tell-tale phrases are counted
beside the templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.license_texts import LICENSE_TEXTS
from tillstar.llm.tokens import PLAIN, Spans, blocks, word_hash, words

#: Phrases that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that name a licence, with their labels, and the licences' own texts.
TEMPLATES = [
    ("mit", "under the mit license"),
    ("apache-2", "under the apache license version 2 [0] [the license]"),
    ("gpl-3", "under the [terms of the] gnu general public license [as published by the free software foundation] "
              "[either] version 3 [0] [of the license] [or [at your option] any later version]"),
    ("gpl-2", "under the [terms of the] gnu general public license [as published by the free software foundation] "
              "[either] version 2 [0] [of the license] [or [at your option] any later version]"),
    ("cc-by-nc", "licensed under [a] [the] [creative commons] cc by nc [4] [3] [0]"),
    ("cc-by-nc", "creative commons attribution noncommercial [4] [3] [0] [international] [unported] license"),
    *LICENSE_TEXTS,
]


@dataclass
class Automaton:
    """States are places between words: ``step[state]`` gives the states after
    a word, ``any_word`` the one after any word, ``skip`` those reached
    without one. The last state accepts."""

    label: str
    opening: list[str]
    step: dict[int, dict[str, int]] = field(default_factory=dict)
    any_word: dict[int, int] = field(default_factory=dict)
    skip: dict[int, list[int]] = field(default_factory=dict)
    last: int = 0

    def _closed(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for x in self.skip.get(todo.pop(), ()):
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return seen

    def accepts(self, text: Iterator[str]) -> bool:
        """Whether some beginning of ``text`` matches the template."""
        states = self._closed({0})
        while self.last not in states:
            word = next(text, None)
            if word is None or not states:
                return False
            after = {self.step[s][word] for s in states if word in self.step.get(s, ())}
            after |= {self.any_word[s] for s in states if s in self.any_word}
            states = self._closed(after)
        return True


def compile_template(label: str, markup: str) -> Automaton:
    """Compile one template. It has to begin with plain wording, by which the
    places to try are found."""
    parts = re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", markup)
    opening = parts[:next((i for i, x in enumerate(parts) if x[0] in "[{"), len(parts))][:4]
    if len(opening) < 2:
        raise ValueError(f"the template of {label} has to begin with two plain words: {markup}")
    made, opened = Automaton(label, opening), []
    for part in parts:
        here = made.last
        if part == "[":
            opened.append(here)
        elif part == "]":
            made.skip.setdefault(opened.pop(), []).append(here)
        elif part[0] == "{":
            most = int(part[1:-1])
            for k in range(most):
                made.any_word[here + k] = here + k + 1
                made.skip.setdefault(here + k, []).append(here + most)
            made.last = here + most
        else:
            made.step.setdefault(here, {})[part] = here + 1
            made.last = here + 1
    if opened:
        raise ValueError(f"an optional part of {label} is not closed: {markup}")
    return made


def _gram(phrase: list[str]) -> tuple[int, np.uint64]:
    hashes = np.array([word_hash(x) for x in phrase], dtype=np.uint64)
    return len(phrase), Spans(hashes).grams(len(phrase))[0]


def detect_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                    templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Find licence notices in every text of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places
    of the phrases), ``first_word`` and ``last_word`` (smallest and largest
    word at which one begins, from 0; null without any), ``base_labels``,
    ``labels`` (with those of matching templates; both distinct, sorted and
    comma-joined) and ``score``: 1 if a template matches, 0.5 if only a phrase
    does, else 0.

    Words are runs of digits, letters and non-ASCII characters; A-Z equal a-z.
    Null and empty texts have no words and no labels."""
    phrases = PHRASES if phrases is None else phrases
    automata = [compile_template(*x) for x in (TEMPLATES if templates is None else templates)]
    base = [(_gram(phrase.split()), label) for phrase, label in phrases.items()]
    openings = [(_gram(x.opening), x) for x in automata]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = words(block, PLAIN, lower=True)
                spans, grams = Spans(found.hashes), {}

                def places(length: int, gram: np.uint64) -> tuple[np.ndarray, np.ndarray]:
                    """First words of a phrase and their texts."""
                    if length not in grams:
                        grams[length] = spans.grams(length)
                    start = np.flatnonzero(grams[length] == gram)
                    text = np.searchsorted(found.first, start, side="right") - 1
                    inside = start + length <= found.first[text + 1]
                    return start[inside], text[inside]

                n = len(block)
                n_base, first, last = np.zeros(n, np.int64), np.full(n, 1 << 62), np.full(n, -1)
                base_labels, labels, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
                for gram, label in base:
                    start, text = places(*gram)
                    np.add.at(n_base, text, 1)
                    np.minimum.at(first, text, start - found.first[text])
                    np.maximum.at(last, text, start - found.first[text])
                    score[text] = np.maximum(score[text], 0.5)
                    for i in text.tolist():
                        base_labels[i].add(label)
                for gram, automaton in openings:
                    for s, i in zip(*(x.tolist() for x in places(*gram)), strict=True):
                        rest = (block.data[found.starts[k]:found.ends[k]].tobytes().lower().decode("utf-8", "replace")
                                for k in range(s, int(found.first[i + 1])))
                        if automaton.label not in labels[i] and automaton.accepts(rest):
                            labels[i].add(automaton.label)
                            score[i] = 1
                none = n_base == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, n), pa.array(found.counts().astype(np.int64)),
                     pa.array(n_base), pa.array(first, mask=none), pa.array(last, mask=none),
                     pa.array([",".join(sorted(x)) for x in base_labels]),
                     pa.array([",".join(sorted(x | y)) for x, y in zip(base_labels, labels, strict=True)]),
                     pa.array(score)],
                    names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, n_base long, first_word long, last_word long, " \
             "base_labels string, labels string, score double"
    return texts.mapInArrow(scan, schema)

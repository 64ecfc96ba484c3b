"""Score texts with a class-based n-gram model (Brown et al., 1992).

A word's probability is that of its class after the class of the word before,
times that of the word within its class. Exchange clustering moves every word
seen at least twice between classes as long as the corpus becomes more likely.
It begins with the most frequent words, one at a time; then all words move in
parallel, each by how often every class stands before and after it (Uszkoreit
and Brants, 2008). Counts cover the whole training part of the corpus, and the
number of classes grows with the vocabulary.

Texts are turned into word ranks once. The ranks of frequent words come from a
table of bounded size that every task holds, those of the others from a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.repeats import signed
from tillstar.llm.tables import stored
from tillstar.llm.tokens import RAW, Block, blocks, words
from tillstar.operators.keys import dense_sequence

#: Words whose ranks every task holds, at most; the others are joined.
HEAD_WORDS = 1 << 19
#: Classes at least, and how many times the cube root of the vocabulary.
CLASSES, CLASS_GROWTH = 48, 1.5
#: The most frequent words, which are clustered first, at least.
FIRST_WORDS = 1000
#: Times that all words may move.
ROUNDS = 3
#: Tokens counted at once, and of one part of the vocabulary.
CHUNK_TOKENS = 1 << 21
#: Added to each count of a word, and to one unseen word.
ADDED = 0.1
#: Weight of a class's share of all words beside its counts after a class.
PRIOR = 50.0
_END = np.uint64(0x5EED0F7E47A11E2D)


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text starts."""
    found = words(block, RAW, lower=True)
    first = found.first + np.arange(len(found.first))
    out = np.full(int(first[-1]), _END, dtype=np.uint64)
    out[np.arange(len(found.hashes)) + found.rows()] = found.hashes
    return out, first


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a hash) and its number ``n`` in the ``text`` column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(block)[0] for block in blocks(batch.column(0))]
            if found:
                word, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([signed(word), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The training words by rank: the most frequent first, equally frequent
    ones by hash. All words seen once share the rank ``size``, unseen ones the
    next. ``count`` has each number of occurrences from the highest, ``words``
    how many words have it; ``head`` and ``rank`` are the table of frequent
    words in order of their hash."""

    count: np.ndarray
    words: np.ndarray
    head: np.ndarray
    rank: np.ndarray

    @property
    def size(self) -> int:
        return int(self.words[self.count > 1].sum())

    def counts(self) -> np.ndarray:
        """Occurrences by rank."""
        often = self.count > 1
        return np.append(np.repeat(self.count[often], self.words[often]), [1, 0])

    def find(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each word, and whether the table holds it."""
        if not len(self.head):
            return np.full(len(found), self.size + 1, np.int32), np.zeros(len(found), bool)
        distinct, place = np.unique(found, return_inverse=True)
        at = np.minimum(np.searchsorted(self.head, distinct), len(self.head) - 1)
        held = self.head[at] == distinct
        return np.where(held, self.rank[at], self.size + 1).astype(np.int32)[place], held[place]


def rank_words(counts: DataFrame) -> tuple[Vocabulary, DataFrame | None]:
    """The vocabulary, and ``word`` and ``rank`` of the words that its table
    of at most ``HEAD_WORDS`` leaves out, if any."""
    sizes = sorted(map(tuple, counts.groupBy("n").agg(F.count(F.lit(1))).collect()), reverse=True)
    count, number = np.array(sizes, dtype=np.int64).reshape(-1, 2).T
    fit = int((np.cumsum(number) <= HEAD_WORDS).sum())
    least = int(count[fit - 1]) if fit else int(count.max(initial=0)) + 1
    table = counts.where(F.col("n") >= least).toArrow()
    word, n = table["word"].to_numpy(), table["n"].to_numpy()
    word = word[np.lexsort((word, -n))].view(np.uint64)
    order = np.argsort(word)
    size = int(number[count > 1].sum())
    known = Vocabulary(count, number, word[order], np.minimum(order, size).astype(np.int32))
    if fit == len(count):
        return known, None
    others = counts.where((F.col("n") < least) & (F.col("n") > 1))
    ranked = dense_sequence(others, [F.desc("n"), F.col("word")], "place") \
        .select("word", (F.col("place") + F.lit(len(word) - 1)).cast("int").alias("rank"))
    once = counts.where((F.col("n") < least) & (F.col("n") == 1)).select("word", F.lit(size).cast("int").alias("rank"))
    return known, ranked.union(once)


def ranked_texts(texts: DataFrame, vocabulary, others: DataFrame | None) -> DataFrame:
    """``doc_id``, ``held_out`` and the ``ranks`` of the tokens of each text."""
    kind = dict(texts.dtypes)["doc_id"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for block in blocks(batch.column(2)):
                found, first = tokens(block)
                rank, held = known.find(found)
                missing = np.concatenate([[0], np.cumsum(~held)])[first]
                rows = slice(block.first_row, block.first_row + len(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows],
                     pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(rank)),
                     pa.ListArray.from_arrays(pa.array(missing.astype(np.int32)), signed(found[~held]))],
                    names=["doc_id", "held_out", "ranks", "missing"])

    found = texts.mapInArrow(look_up, f"doc_id {kind}, held_out boolean, ranks array<int>, missing array<long>")
    if others is None:
        return stored(found.drop("missing"), "ranked-texts")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "looked-up-texts")
    ranks = found.select("row", F.posexplode("missing").alias("at", "word")).join(others, "word") \
        .groupBy("row").agg(F.collect_list("at").alias("at"), F.collect_list("rank").alias("rank"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen = vocabulary.value.size + 1
        for batch in batches:
            ranks, at, rank = (batch.column(i) for i in (2, 3, 4))
            values = ranks.flatten().to_numpy().copy()
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ranks).to_numpy())])
            gaps = np.flatnonzero(values == unseen)
            row = pc.list_parent_indices(at).to_numpy()
            values[gaps[np.searchsorted(gaps, ends[row]) + at.flatten().to_numpy()]] = rank.flatten().to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))],
                names=["doc_id", "held_out", "ranks"])

    return stored(found.join(ranks, "row", "left").select("doc_id", "held_out", "ranks", "at", "rank").mapInArrow(
        fill, f"doc_id {kind}, held_out boolean, ranks array<int>"), "ranked-texts")


def with_before(ranks: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens, the token before each, and where each text starts. The
    first token of a text follows an end, which is also its last token."""
    own = ranks.flatten().to_numpy()
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(ranks).to_numpy())]).astype(np.int64)
    before = np.roll(own, 1)
    before[first[:-1]] = own[first[1:] - 1]
    return own, before, first


def count_pairs(training: DataFrame, classes, size: int) -> np.ndarray:
    """How often each class follows each other one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, total = classes.value.astype(np.int64), np.zeros(size * size, np.int64)
        for batch in batches:
            own, before, _ = with_before(batch.column(0))
            total += np.bincount(of[before] * size + of[own], minlength=size * size)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

    found = training.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found["cell"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, movable: int, classes: int, rounds: int = 5) -> np.ndarray:
    """Assign the first ``movable`` symbols to ``classes`` classes; the others
    keep one each. Every symbol in turn moves to the class that makes the
    pairs most likely, until none moves or the rounds are over."""
    size = len(pairs)
    movable = min(movable, size)
    number = np.concatenate([np.arange(movable) % classes, classes + np.arange(size - movable)])
    total = classes + size - movable
    one = np.zeros((size, total))
    one[np.arange(size), number] = 1
    joint = one.T @ pairs @ one
    after, before = pairs @ one, (pairs.T @ one)  # by symbol: classes that follow it, classes before it
    for _ in range(rounds):
        moved = 0
        for w in range(movable):
            own, old = pairs[w, w], number[w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            rows, columns = joint[:classes], joint[:, :classes].T
            gain = (_xlogx(rows + right) - _xlogx(rows)).sum(1) + (_xlogx(columns + left) - _xlogx(columns)).sum(1)
            k = np.arange(classes)
            both = joint[k, k]  # counted once from either side above
            gain += _xlogx(both + right[k] + left[k] + own) - _xlogx(both + right[k]) - _xlogx(both + left[k]) + _xlogx(both)
            for sums, more in ((rows.sum(1), right.sum() + own), (columns.sum(1), left.sum() + own)):
                gain -= _xlogx(sums + more) - _xlogx(sums)
            new = int(np.argmax(gain))
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
            if new != old:
                number[w] = new
                moved += 1
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return number


def likelihood(joint: np.ndarray) -> float:
    """The part of the log-likelihood that depends on the classes."""
    return float(_xlogx(joint).sum() - _xlogx(joint.sum(0)).sum() - _xlogx(joint.sum(1)).sum())


def _packed(x: np.ndarray) -> bytes:
    """Whole numbers, byte by byte of all, as most high bytes are zero."""
    return pa.compress(np.ascontiguousarray(x.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unpacked(x: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(x, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def best_classes(joint: np.ndarray, classes: int, old: np.ndarray, after: np.ndarray, before: np.ndarray,
                 own: np.ndarray) -> np.ndarray:
    """For each word the class that makes the corpus most likely, all other
    words staying where they are. ``after`` and ``before`` count the classes
    next to each word (a row) and ``own`` how often it follows itself."""
    row, k = np.arange(len(old)), np.arange(classes)
    after, before = after.copy(), before.copy()
    after[row, old] -= own
    before[row, old] -= own
    here = np.flatnonzero(old < classes)
    at = old[here]
    corner = joint[old, old] - after[row, old] - before[row, old] - own
    gain = np.zeros((len(old), classes))
    for table, near, far in ((joint, after, before), (joint.T, before, after)):
        part = np.zeros_like(gain)
        word, c = np.nonzero(near)
        word, c = word[c != old[word]], c[c != old[word]]
        n = near[word, c]
        if len(word):  # equal counts beside one class gain the same
            kinds, kind = np.unique(c * (1 << 40) + n.astype(np.int64), return_inverse=True)
            cells = table[:classes, kinds >> 40].T
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            part[word[starts]] = np.add.reduceat(
                (_xlogx(cells + (kinds & ((1 << 40) - 1))[:, None]) - _xlogx(cells))[kind], starts)
        cells = table[old[word], c]
        part[here, at] = np.bincount(word, _xlogx(cells) - _xlogx(cells - n), len(old))[here]
        beside = np.flatnonzero(near[row, old])  # words next to their own old class, which they have left
        cells = table[:classes, old[beside]].T - far[beside, :classes]
        inner = old[beside] < classes
        cells[inner, old[beside][inner]] = corner[beside][inner]
        part[beside] += _xlogx(cells + near[beside, old[beside]][:, None]) - _xlogx(cells)
        gain += part
    word, c = np.nonzero((after[:, :classes] > 0) & (before[:, :classes] > 0) | (own > 0)[:, None])
    both, right, left = np.where(c == old[word], corner[word], joint[c, c]), after[word, c], before[word, c]
    gain[word, c] += _xlogx(both + right + left + own[word]) - _xlogx(both + right) - _xlogx(both + left) + _xlogx(both)
    total = after.sum(1) + own
    sizes, of = np.unique(total, return_inverse=True)
    for sums in (joint.sum(1), joint.sum(0)):
        gain -= (_xlogx(sums[k] + sizes[:, None]) - _xlogx(sums[k]))[of]
        gain[here, at] += _xlogx(sums[at] + total[here]) - 2 * _xlogx(sums[at]) + _xlogx(sums[at] - total[here])
    return np.argmax(gain, axis=1)


def move_words(training: DataFrame, classes, joint, movable: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The ranks below ``movable`` that occur, and the best class of each.

    Every task counts the classes beside each word in its texts; the counts
    are dealt out by word, in ``parts``, and each part moves its words."""
    size = len(joint.value)
    width, share = 2 * size + 1, -(-movable // parts)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, waiting, held = classes.value.astype(np.int64), [], 0

        def counted() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(waiting), return_counts=True)
            edges = np.searchsorted(key, np.arange(parts + 1) * share * width)
            spans = [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
            return pa.RecordBatch.from_arrays(
                [pa.array([i for i, _, _ in spans], pa.int32()), pa.array([b - a for _, a, b in spans], pa.int32()),
                 pa.array([_packed(np.diff(key[a:b], prepend=0)) for _, a, b in spans], pa.binary()),
                 pa.array([_packed(n[a:b]) for _, a, b in spans], pa.binary())], names=["part", "size", "keys", "counts"])

        for batch in batches:
            own, before, _ = with_before(batch.column(0))
            for start in range(0, len(own), CHUNK_TOKENS):
                w, v = (x[start:start + CHUNK_TOKENS].astype(np.int64) for x in (own, before))
                for word, beside in ((w, of[v]), (v, size + of[w]), (w[w == v], 2 * size)):
                    waiting.append((((word % parts) * share + word // parts) * width + beside)[word < movable])
                held += len(w)
                if held >= CHUNK_TOKENS:
                    yield counted()
                    waiting, held = [], 0
        if held:
            yield counted()

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for part, n, keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found.setdefault(part, []).append((np.cumsum(_unpacked(keys, n)), _unpacked(counts, n)))
        of, table = classes.value, joint.value
        for part, lists in found.items():
            key, place = np.unique(np.concatenate([x for x, _ in lists]), return_inverse=True)
            n = np.bincount(place, np.concatenate([x for _, x in lists]))
            first = np.flatnonzero(np.diff(key // width, prepend=-1))
            cuts = np.append(first[np.flatnonzero(np.diff(first >> 14, prepend=-1))], len(key))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                word, row = np.unique(key[a:b] // width, return_inverse=True)
                near = np.zeros((len(word), width))
                near[row, key[a:b] % width] = n[a:b]
                rank = (word - part * share) * parts + part
                new = best_classes(table, size - 2, of[rank].astype(np.int64), near[:, size:-1], near[:, :size], near[:, -1])
                yield pa.RecordBatch.from_arrays([pa.array(rank.astype(np.int32)), pa.array(new.astype(np.int32))],
                                                 names=["rank", "class"])

    found = training.mapInArrow(neighbours, "part int, size int, keys binary, counts binary") \
        .repartitionById(parts, "part").mapInArrow(move, "rank int, class int").toArrow()
    return found["rank"].to_numpy(), found["class"].to_numpy()


def cluster(training: DataFrame, movable: int, tokens_: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each rank, and how often each class follows each other one.
    Words seen once and unseen ones have the last class but one."""
    context = training.sparkSession.sparkContext
    classes = max(CLASSES, round(CLASS_GROWTH * movable ** (1 / 3)))
    first = min(movable, max(FIRST_WORDS, 4 * classes))
    pairs = count_pairs(training, context.broadcast(np.minimum(np.arange(movable + 2), first)), first + 1)
    of = np.full(movable + 2, classes + 1, np.int32)  # the last class is for words that have none yet
    of[:first] = exchange(pairs, first, classes)[:first]
    of[movable:] = classes
    best = -np.inf
    for n in range(ROUNDS + 1):
        shared = context.broadcast(of)
        joint = count_pairs(training, shared, classes + 2)
        value = likelihood(joint)
        if n and value <= best:
            break
        kept = of, joint
        if n == ROUNDS or not movable:
            break
        best = value if n else -np.inf
        rank, new = move_words(training, shared, context.broadcast(joint), movable, -(-tokens_ // CHUNK_TOKENS))
        of = of.copy()
        of[rank] = new
    return kept


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``, ``held_out``),
    learning from those that are not held out.

    Tokens are the words between ASCII white space, with A-Z lower-cased, and
    one end for each text. Returns one row per input row: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training texts
    hold), ``train_tokens`` (all of those), ``base_score`` (log10 probability
    under a smoothed unigram model) and ``score`` (under the class model).

    A null or blank text is scored as an end alone. ``held_out`` may not be
    null. Without training texts all tokens are unknown."""
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", "held_out", F.col("text").cast("string").alias("text"))
    counts = stored(count_words(texts.where("not held_out")), "word-counts")
    vocabulary, others = rank_words(counts)
    known, total = int(vocabulary.words.sum()), int((vocabulary.count * vocabulary.words).sum())
    shared = context.broadcast(vocabulary)
    ranked = ranked_texts(texts, shared, others)
    of, joint = cluster(ranked.where("not held_out").select("ranks"), vocabulary.size, total)

    size = len(joint)
    share = (joint.sum(0) + ADDED) / (joint.sum() + ADDED * size)
    step = np.log10((joint + PRIOR * share) / (joint.sum(1, keepdims=True) + PRIOR))
    # Words seen once share a class, with room for one unseen word.
    once = known - vocabulary.size
    rest = once + ADDED * (once + 1)
    table = context.broadcast((of, np.log10(np.maximum(joint.sum(0), 1)), step))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (classes, class_size, steps), n = table.value, shared.value.counts()
        plain = np.log10(n + ADDED)
        within = np.log10(np.maximum(n, 1)) - class_size[classes]
        within[-2:] = plain[-2:] - np.log10(rest)
        for batch in batches:
            own, before, first = with_before(batch.column(2))
            sums = [np.add.reduceat(x, first[:-1]) for x in (
                (own < len(n) - 1).astype(np.int64), plain[own], within[own] + steps[classes[before], classes[own]])] \
                if len(own) else [np.zeros(0, np.int64), np.zeros(0), np.zeros(0)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(first)), *map(pa.array, sums)],
                                             names=["doc_id", "held_out", "n_tokens", "n_known", "plain", "score"])

    kind = dict(texts.dtypes)["doc_id"]
    return ranked.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, plain double, score double") \
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                (F.col("plain") - F.col("n_tokens") * float(np.log10(total + ADDED * (known + 1)))).alias("base_score"), "score")

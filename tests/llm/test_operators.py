"""Corpus operators against plain versions, on small rows made up here."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tillstar.llm import decontamination, language_model, licenses, mixing, near_duplicates, quality_rules
from tillstar.llm import repeated_bytes, repeated_passages, web_archives
from tillstar.llm.license_texts import LICENSE_TEXTS

LETTERS = "abcdefghij"


def text(rng: random.Random, n: int) -> str:
    """Made-up words, so that nothing repeats by chance."""
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(1, 8))) for _ in range(n))


def corpus() -> list[tuple]:
    """Made-up documents: copies, shared passages, nulls, blanks, repeated ids."""
    rng = random.Random(5)
    shared, other = text(rng, 60), text(rng, 45)
    docs = [(i, text(rng, rng.randint(1, 90))) for i in range(30)]
    docs += [(100 + i, f"{text(rng, 9)} {shared} {text(rng, 7)}") for i in range(12)]
    docs += [(200 + i, f"{other} {text(rng, 5)}\n{other}") for i in range(3)]
    copy = text(rng, 80)
    docs += [(300 + i, copy) for i in range(6)] + [(300, copy), (300, copy)]
    near = text(rng, 300).split()
    docs += [(320 + i, " ".join([*near[:7 * i], "Xx", *near[7 * i + 1:]])) for i in range(8)]
    docs += [(400, None), (401, ""), (402, " \n\t "), (None, shared), (None, None), (403, "a " * 200), (404, "é" * 300),
             (405, "Ünder the MIT license"), (406, "x" * 1500), (407, "    one\x0btwo\x00three")]
    docs.append((500, text(rng, 30_000)))
    return docs


def frame(spark, docs, **extra):
    """The documents with columns whose names clash with results."""
    df = spark.createDataFrame([(*x, f"s{i % 3}" if i % 7 else None) for i, x in enumerate(docs)],
                               "doc_id long, text string, source string")
    for name in ("score", "kept", "row", "anchor", "text_id", "n_words", "label", "size", "hits"):
        df = df.withColumn(name, F.lit("other"))
    return df.repartition(3)


def rows(df) -> list[tuple]:
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


def same(df, found) -> None:
    """Equal rows in any order; a failure shows only the first differences."""
    want = sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in found), key=repr)
    got = rows(df)
    differences = [(a, b) for a, b in zip(got, want, strict=False) if a != b][:2]
    assert (len(got), differences) == (len(want), [])


def spans_sum(column: str):
    return F.expr(f"aggregate(transform({column}, (x, i) -> if(i % 2 = 1, x, -x)), 0, (a, b) -> a + b)").cast("long")


@pytest.fixture(scope="module")
def docs():
    return corpus()


@pytest.mark.parametrize("group_bytes", [repeated_bytes.GROUP_BYTES, 0])
def test_repeated_strings(spark, docs, monkeypatch, group_bytes):
    """Both by the index and by counted windows."""
    monkeypatch.setattr(repeated_bytes, "GROUP_BYTES", group_bytes)
    got = repeated_bytes.remove_repeated_strings(frame(spark, docs), length=100).select(
        "row.doc_id", (F.octet_length("kept") + spans_sum("removed")).cast("long"), spans_sum("removed"),
        (F.size("removed") / 2).cast("long"), F.sha2("kept", 256))
    same(got, plain.repeated_strings(docs, 100))


@pytest.mark.parametrize("bits", [26, 6])
def test_repeated_passages(spark, docs, bits):
    """A sketch that is far too narrow loses nothing either."""
    got = repeated_passages.remove_repeated_passages(frame(spark, docs), size=20, sketch_bits=bits).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256))
    same(got, plain.repeated_passages(docs, 20))


def test_repeated_passages_keep_the_layout_of_untouched_texts(spark):
    got = repeated_passages.remove_repeated_passages(
        frame(spark, [(1, "one\n two"), (2, None)]), size=20, keep_layout=True).select("row.doc_id", "kept")
    same(got, [(1, "one\n two"), (2, None)])


@pytest.mark.parametrize("table_bytes", [decontamination.TABLE_BYTES, 700])
def test_benchmark_passages(spark, docs, monkeypatch, table_bytes):
    """In one pass and in several."""
    monkeypatch.setattr(decontamination, "TABLE_BYTES", table_bytes)
    items = [(1, docs[3][1]), (2, docs[31][1].upper()), (2, docs[31][1]), (10, "the mit license"), (4, None), (5, ""),
             (None, docs[5][1]), (7, "a a"), (8, docs[500 % len(docs)][1])]
    got = decontamination.find_benchmark_passages(
        frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"), size=10).select(
        "row.doc_id", "n_words", spans_sum("hits"), F.size("items").cast("long"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256), F.size("hits") > 0)
    same(got, plain.benchmark_overlap(docs, items, 10))


def test_license_phrases(spark, docs):
    got = licenses.detect_licenses(frame(spark, docs + [(900, "Cc-BY-nc, cc by nc; under the MIT  license")]))
    same(got.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"),
         plain.license_phrases(docs + [(900, "Cc-BY-nc, cc by nc; under the MIT  license")], licenses.PHRASES))


def test_license_templates():
    notice = licenses.compile_template("x", "granted by {3} to [all [good]] people")
    for wording, accepted in (("granted by to people", True), ("granted by a b c to all good people", True),
                              ("granted by a b c d to people", False), ("granted by a to good people", False),
                              ("granted by a to all people now", True), ("granted by a to all", False)):
        assert notice.accepts(iter(wording.split())) is accepted, wording
    with pytest.raises(ValueError):
        licenses.compile_template("x", "[the] licence")


#: Made up for the test: a passage of each licence and what replaces it.
ALTERED = {
    "mit": ("to use copy", "to use"), "bsd-2": ("are permitted", "for research are permitted"),
    "bsd-3": ("without specific prior written permission", "without permission"), "isc": ("with or without fee", "without fee"),
    "zlib": ("including commercial applications", "excluding commercial applications"),
}


def test_altered_license_texts_are_refused(spark):
    """The full wording of each licence, with one mandatory passage changed, and cut short."""
    texts = {}
    for label, markup in LICENSE_TEXTS:
        plain_text = re.sub(r"\[[^\[\]]*\]", " ", re.sub(r"\{\d+\}", "Example Company", markup))
        assert ALTERED[label][0] in plain_text
        texts[label] = plain_text, plain_text.replace(*ALTERED[label]), plain_text.rsplit(" ", 3)[0] + " only for research"
    docs = [(i, x) for i, x in enumerate(x for three in texts.values() for x in three)]
    got = {r.doc_id: (r.labels, r.score) for r in licenses.detect_licenses(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    want = [x for label in texts for x in ((label, 1), ("", 0), ("", 0))]
    assert [got[i] for i in range(len(docs))] == want


def test_language_model(spark, docs, monkeypatch):
    """With all words in the table, with some, and with none."""
    for head in (1 << 19, 40, 0):
        monkeypatch.setattr(language_model, "HEAD_WORDS", head)
        held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
        got = language_model.score_texts(frame(spark, docs).withColumn("held_out", held)).cache()
        same(got.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"),
             plain.unigram_scores(docs, 10))
        assert got.where("score is null or score > 0 or isnan(score)").count() == 0


def test_class_model_learns_word_order(spark):
    """Made-up sentences whose words come from alternating sets."""
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choice(("ab", "cd")[k % 2]) + rng.choice("xyzuvw") for k in range(60))) for i in range(200)]
    got = language_model.score_texts(frame(spark, docs).withColumn("held_out", F.col("doc_id") % 5 == 0))
    base, score = got.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.85 * base


def test_class_model_clusters_rare_words(spark):
    """Made-up sentences that go round six sets of 500 equally rare words."""
    rng = random.Random(6)
    docs = [(i, " ".join(f"w{k % 6}x{rng.randrange(500)}" for k in range(60))) for i in range(1500)]
    got = language_model.score_texts(frame(spark, docs).withColumn("held_out", F.col("doc_id") % 10 == 0))
    base, score = got.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.85 * base


def test_best_classes_are_the_most_likely():
    import numpy as np
    rng = np.random.default_rng(1)
    classes, words = 4, 12
    for _ in range(20):
        text, of = rng.integers(0, words, 200), rng.integers(0, classes + 2, words)
        pairs = np.zeros((words, words))
        np.add.at(pairs, (text, np.roll(text, -1)), 1)

        def joint(of, pairs=pairs):
            one = np.eye(classes + 2)[of]
            return one.T @ pairs @ one

        one = np.eye(classes + 2)[of]
        best = language_model.best_classes(joint(of), classes, of, pairs @ one, pairs.T @ one, np.diag(pairs))
        for word in range(words):
            found = [language_model.likelihood(joint(np.where(np.arange(words) == word, k, of))) for k in range(classes)]
            assert found[best[word]] == pytest.approx(max(found), abs=1e-6)


def test_unseen_words_score_alike_at_any_table_size(spark, monkeypatch):
    """An unseen word is about as likely as under the unigram model, whether
    the table holds all words, some or none."""
    rng = random.Random(9)
    train = [(i, text(rng, 80)) for i in range(60)]
    df = frame(spark, [*train, *((1000 + i, "Unseen" + "q" * i) for i in range(5))]).withColumn("held_out", F.col("doc_id") >= 1000)
    found = []
    for head in (1 << 19, 300, 0):
        monkeypatch.setattr(language_model, "HEAD_WORDS", head)
        found.append(rows(language_model.score_texts(df).select("doc_id", "base_score", "score")))
    assert found[0] == found[1] == found[2]
    assert all(abs(score - base) < 1 for doc, base, score in found[0] if doc >= 1000)


def test_archived_pages(spark):
    """Payloads that hold the record magic and whole headers, made up here."""
    fake = "WARC/1.0\r\nContent-Length: 5\r\n\r\nhello\r\n\r\nWARC/1.0\r\n"
    rng = random.Random(2)
    long = text(rng, 60)
    pages = [(1, None), (2, ""), (3, fake), (4, fake * 40), (9, long), (5, long), (5, long), (6, long), (7, "é" * 60),
             (8, "é" * 60), (None, "x"), (None, long), (10, "\r\n\r\n"), (11, fake * 40), (12, "short"), (13, "short")]
    pages += [(100 + i, text(rng, rng.randint(0, 40)) + rng.choice(["", fake])) for i in range(80)]
    df = spark.createDataFrame([(p, f"http://example.org/{p}\r\nWARC-Type: x", h, "z") for p, h in pages],
                               "page_id long, url string, html string, digest string")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (before, "700b"):  # whole files, and many parts that begin inside a record
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            same(web_archives.archive_pages(df.coalesce(2)), plain.archived_pages(pages))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("sent_rows", [web_archives.SENT_ROWS, 0])
def test_urls_that_look_like_a_record(spark, monkeypatch, sent_rows):
    """With tables sent to the tasks and with shuffled ones."""
    monkeypatch.setattr(web_archives, "SENT_ROWS", sent_rows)
    pages = [(i, ["short", None, "WARC/1.0\r\n" * 9, "a page of its own " * 9][i % 4]) for i in range(12)]
    df = spark.createDataFrame([(p, "http://example.org/specs/WARC/1.0", h) for p, h in pages], "page_id long, url string, html string")
    same(web_archives.archive_pages(df.coalesce(1)), plain.archived_pages(pages))


def test_source_targets():
    assert mixing.source_targets([100, 100, 100], [3, 1, 2], 1.5, 2).round(6).tolist() == [200, 250 / 3, 500 / 3] \
        or mixing.source_targets([100, 100, 100], [3, 1, 2], 1.5, 2).sum() == pytest.approx(450)
    assert mixing.source_targets([0, 10], [3, 1], 1.5, 2).tolist() == [0, 15]
    assert mixing.source_targets([], [], 1.5, 2).tolist() == []


def test_highest_quotients_seat_by_seat():
    import numpy as np
    rng = np.random.default_rng(1)
    for _ in range(100):
        target, most = rng.uniform(0, 50, 6).round(), rng.integers(0, 12, 6)
        given = np.zeros(6, dtype=int)
        seats = int(rng.integers(0, 40))
        for _ in range(min(seats, int(most[target > 0].sum()))):
            given[np.argmax(np.where(given < most, target / (2 * given + 1), -1))] += 1
        assert mixing.highest_quotients(target, seats, most).tolist() == given.tolist()


def test_source_mix(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 9_000)
    df = frame(spark, docs)
    mixed = mixing.mix_sources(df, block_words=16)
    first = rows(mixed)
    assert first == rows(mixing.mix_sources(df.repartition(5), block_words=16))
    assert len(first) == len(docs)
    assert all(0 <= taken <= 2 * size for _, size, _, _, taken in first)
    total = sum(r[1] for r in first)
    assert total == sum(len(plain.RAW.findall(t or "")) for _, t in docs)
    targets = {(r[2], r[3]) for r in first}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * total)
    for size, target in targets:
        assert abs(sum(r[4] for r in first if r[2] == size) - target) <= 16 * 6


def test_blocks_of_a_huge_source(spark):
    """10^13 words in blocks of 32: the extra blocks up to the middle and the end."""
    blocks, extra = 10 ** 13 // 32, 2 * 10 ** 11
    df = spark.createDataFrame([(blocks, extra, 0)], "blocks long, extra long, phase long")
    assert tuple(df.selectExpr(mixing._due("blocks div 2"), mixing._due("blocks")).first()) == (extra // 2, extra)


def test_shards_take_their_quota_of_whole_blocks(spark):
    """Shards of 50, 3, 0, 4 and 200 words in blocks of 8: 11 of 33 blocks are taken."""
    words, start, shards = [50, 3, 0, 4, 200], 0, []
    for shard, n in enumerate(words):
        shards.append((shard, 0, start, n, 33, 11, 5))
        start += n
    df = spark.createDataFrame(shards, "shard int, number int, start long, words long, blocks long, extra long, phase long")
    got = mixing.choose_blocks(df, 8, seed=7).orderBy("shard").collect()
    hashes = {r.k: r.h for r in spark.range(33).selectExpr("id as k", "xxhash64(7, 0, id) as h").collect()}
    assert sum(r.due for r in got) == 11
    open_block = False
    for r in got:
        begun = [k for k in range(33) if r.start <= 8 * k < r.start + r.words]
        taken = [k for k in begun if r.threshold is not None and hashes[k] <= r.threshold]
        assert len(taken) == r.due and abs(r.due - len(begun) / 3) < 1
        assert r.carried == open_block
        open_block = begun[-1] in taken if begun else open_block


def test_the_mix_takes_whole_blocks(spark, monkeypatch):
    """One-word texts show each block: all its words are taken equally often."""
    monkeypatch.setattr(mixing, "SHARD_WORDS", 700)
    df = spark.range(3000).selectExpr("id as doc_id", "'a' as text", "'s' as source")
    taken = [r.taken for r in mixing.mix_sources(df, block_words=10).collect()]
    assert sorted(set(taken)) == [1, 2] and sum(taken) == 4500


def test_sparse_sources_get_their_target(spark, monkeypatch):
    """Two made-up sources with about one short text a shard, beside a large one."""
    monkeypatch.setattr(mixing, "SHARD_WORDS", 500)
    docs = [(i, "a " * 100, "large") for i in range(500)] + [(1000 + i, "b " * 5, "short") for i in range(100)] \
        + [(2000 + i, "c " * 40, "sparse") for i in range(100)]
    mixed = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    for size, target, taken in mixed.groupBy("source_size", "target").agg(F.sum("taken")).collect():
        assert abs(taken - target) <= 64, size


def test_quality_figures(spark, docs):
    got = quality_rules.apply_quality_rules(frame(spark, docs))
    figures = [c for c in got.columns if c != "kept"]
    same(got.select(figures), plain.quality_figures(docs))
    assert got.where("base_failed and kept").count() == 0


def test_repeated_words_whose_hashes_meet(spark):
    """Two different windows with one shortened hash, one of them repeated."""
    found = quality_rules.statistics(frame(spark, [(1, "a b w20456 one two a b w26600 three four a b w20456"), (2, "a b c a b c a")]))
    same(found.select("doc_id", "n_repeat_words"), [(1, 6), (2, 7)])


def test_verdicts_in_any_order_of_rules(spark):
    """Texts made up to break one rule each, and one that breaks none."""
    good = [f"word{i}" for i in range(70)]
    texts = {"good": " ".join(good), "symbols": " ".join(w + " ##" for w in good), "capitals": " ".join(good).upper(),
             "duplicate lines": "\n".join([" ".join(good), *["again and again x" + str(i // 9) for i in range(18)]]),
             "word length": " ".join(w * 4 for w in good), "exclamations": " ".join(w + "!" for w in good),
             "no letters": " ".join(str(10_000 + i) for i in range(70)), "too short": "three words only"}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string")
    for rules in (quality_rules.RULES, quality_rules.RULES[::-1]):
        kept = {r["doc_id"] for r in quality_rules.apply_quality_rules(df, rules).where("kept").collect()}
        assert [name for i, name in enumerate(texts) if i in kept] == ["good"]


def test_strong_rules_come_first(spark, docs):
    cheap, weak = quality_rules.Rule("cheap", "n_words > 0"), quality_rules.Rule("weak", "regexp_count(text, '(a|b)+c') > 99999999")
    assert [r.name for r in quality_rules.ordered_rules(frame(spark, docs), (weak, cheap))] == ["cheap", "weak"]


@pytest.mark.parametrize("pairwise", [near_duplicates.PAIRWISE, 1])
@pytest.mark.parametrize("distance", [1, 2])
def test_near_duplicates(spark, docs, monkeypatch, pairwise, distance):
    """By pairs, and by common neighbours in crowded buckets."""
    monkeypatch.setattr(near_duplicates, "PAIRWISE", pairwise)
    got = near_duplicates.near_duplicate_groups(frame(spark, docs), 3, distance).select(
        "row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")), "component_id")
    same(got, plain.near_duplicates(docs, 3, distance))


def test_links_among_close_fingerprints(spark, monkeypatch):
    """Random values around one centre, as many near copies give them."""
    rng = random.Random(4)
    prints = sorted({(0x0123456789ABCDEF ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 5)))) % (1 << 63)
                     for _ in range(150)})
    df = spark.createDataFrame([(x,) for x in prints], "fingerprint long")

    def groups(found) -> set[frozenset]:
        group = {x: {x} for x in prints}
        for a, b in found:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
        return {frozenset(x) for x in group.values()}

    for distance in (1, 2):
        want = groups((a, b) for a in prints for b in prints if (a ^ b).bit_count() <= distance)
        for pairwise in (1000, 1):
            monkeypatch.setattr(near_duplicates, "PAIRWISE", pairwise)
            assert groups(map(tuple, near_duplicates.links(df, distance).collect())) == want


def test_one_document_of_each_group_stays(spark):
    docs = [(3, "a b c"), (2, "a b c"), (2, "a b c"), (None, "a b c"), (4, "other words here"), (None, None), (2, "third text now")]
    df = frame(spark, docs)
    got = near_duplicates.one_per_group(df)
    assert got.columns == df.columns
    same(got.select("doc_id", "text"), [(2, "a b c"), (4, "other words here"), (None, None), (2, "third text now")])


def test_empty_tables(spark):
    empty = frame(spark, []).withColumn("held_out", F.lit(False))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for df in (repeated_bytes.remove_repeated_strings(empty), repeated_passages.remove_repeated_passages(empty),
               decontamination.find_benchmark_passages(empty, benchmark), licenses.detect_licenses(empty),
               language_model.score_texts(empty), mixing.mix_sources(empty), quality_rules.apply_quality_rules(empty),
               near_duplicates.near_duplicate_groups(empty), near_duplicates.one_per_group(empty),
               web_archives.archive_pages(pages)):
        assert df.count() == 0


def test_toxicity_on_unseen_words(spark):
    """Made-up words stand for insults; the scored texts use new endings."""
    from tillstar.llm import toxicity
    rng = random.Random(8)

    def sample(bad: bool, ends: str) -> str:
        return " ".join([text(rng, 40), *(["zorkvex" + rng.choice(ends) for _ in range(3)] if bad else []), text(rng, 5)])

    model = toxicity.train([sample(i % 2 == 0, "abc") for i in range(120)] + [None], [(i + 1) % 2 for i in range(121)])
    docs = [(i, sample(i % 2 == 0, "xyz")) for i in range(60)] + [(None, None), (98, "")]
    assert toxicity.score_toxicity(frame(spark, docs[-2:]), model).where("score > 0.001").isEmpty()
    got = toxicity.score_toxicity(frame(spark, docs), model).select("row.doc_id", "score").collect()
    assert len(got) == len(docs) and all(0 <= r["score"] <= 1 for r in got)
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in got if r["doc_id"] is not None and r["doc_id"] < 60) >= 57


@pytest.mark.parametrize("toxic", [[], [(1, 0), (2, 0)], [(1, None), (None, 1)]])
def test_nothing_is_toxic_without_labels_of_both_classes(spark, docs, toxic):
    from tillstar.llm import toxicity
    df = frame(spark, docs)
    model = toxicity.fit(df, spark.createDataFrame(toxic, "doc_id long, toxic int"))
    assert toxicity.score_toxicity(df, model).where("score < 0.001").count() == len(docs)
    with pytest.raises(ValueError):
        toxicity.train(["one text"], [1])

"""Plain, slow versions of the corpus operators, to hold results against."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import xxhash

RAW = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(0x41, 0x5B)}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def fold(doc_id, folds: int) -> int:
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % folds


def _covered(sequences: list, size: int) -> list[list[bool]]:
    count = Counter(tuple(s[i:i + size]) if isinstance(s, list) else s[i:i + size]
                    for s in sequences for i in range(len(s) - size + 1))
    out = []
    for s in sequences:
        gone, until = [False] * len(s), 0
        for i in range(len(s)):
            window = s[i:i + size]
            if len(window) == size and count[tuple(window) if isinstance(s, list) else window] > 1:
                until = i + size
            gone[i] = i < until
        out.append(gone)
    return out


def repeated_strings(docs: list[tuple], length: int) -> list[tuple]:
    data = [(text or "").encode() for _, text in docs]
    rows = []
    for (doc_id, _), x, gone in zip(docs, data, _covered(data, length), strict=True):
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((doc_id, len(x), sum(gone), spans, sha(bytes(b for b, g in zip(x, gone, strict=True) if not g))))
    return rows


def repeated_passages(docs: list[tuple], size: int) -> list[tuple]:
    data = [RAW.findall(text or "") for _, text in docs]
    return [(doc_id, len(x), sum(gone), sha(" ".join(w for w, g in zip(x, gone, strict=True) if not g).encode()))
            for (doc_id, _), x, gone in zip(docs, data, _covered(data, size), strict=True)]


def benchmark_overlap(docs: list[tuple], items: list[tuple], size: int) -> list[tuple]:
    windows = defaultdict(set)
    for item, text in items:
        own = PLAIN.findall((text or "").translate(LOWER))
        length = min(size, len(own))
        for i in range(len(own) - length + 1) if own else ():
            windows[tuple(own[i:i + length])].add(item)
    rows = []
    for doc_id, text in docs:
        own = PLAIN.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(own) - length + 1):
                ids = windows.get(tuple(own[i:i + length]))
                if ids is not None:
                    hit.update(range(i, i + length))
                    found |= {str(x) for x in ids if x is not None}
        rows.append((doc_id, len(own), len(hit), len(found), sha(",".join(sorted(found)).encode()), bool(hit)))
    return rows


def license_phrases(docs: list[tuple], phrases: dict[str, str]) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        own = PLAIN.findall((text or "").translate(LOWER))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(own))
                 if own[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        rows.append((doc_id, len(own), len(found), min(starts, default=None), max(starts, default=None),
                     ",".join(sorted({label for _, label in found}))))
    return rows


def unigram_scores(docs: list[tuple], folds: int) -> list[tuple]:
    own = [[*RAW.findall((text or "").translate(LOWER)), None] for _, text in docs]
    count = Counter(w for (doc_id, _), x in zip(docs, own, strict=True) if fold(doc_id, folds) for w in x)
    total = sum(count.values())
    whole = total + 0.1 * (len(count) + 1)
    return [(doc_id, fold(doc_id, folds) == 0, len(x), sum(count[w] > 0 for w in x), total,
             sum(math.log10((count[w] + 0.1) / whole) for w in x)) for (doc_id, _), x in zip(docs, own, strict=True)]


def archived_pages(pages: list[tuple]) -> list[tuple]:
    data = [(page, (html or "").encode()) for page, html in pages]
    least = {}
    for page, x in data:
        if page is not None and len(x) >= 100:
            least[x] = min(page, least.get(x, page))
    rows = []
    for page, x in data:
        first = least.get(x)
        revisit = first is not None and first != page
        rows.append((page, len(x), sha(x), "revisit" if revisit else "response", first if revisit else None))
    return rows


def quality_figures(docs: list[tuple]) -> list[tuple]:
    rows = []
    for doc_id, text in docs:
        text = text or ""
        own = RAW.findall(text)
        lines = [x for x in text.split("\n") if RAW.search(x)]
        repeated = sum(_within(own, 3)) if own else 0
        failed = len(own) < 50 or 100 * repeated > 50 * len(own)
        rows.append((doc_id, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), repeated, failed))
    return rows


def _within(own: list[str], size: int) -> list[bool]:
    return _covered([own], size)[0]


def near_duplicates(docs: list[tuple], shingle: int, distance: int) -> list[tuple]:
    prints = []
    for _, text in docs:
        own = RAW.findall((text or "").translate(LOWER))
        size = min(shingle, len(own))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + size]), 42) for i in range(len(own) - size + 1)] if own else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    distinct = sorted(set(prints))
    group = {x: x for x in distinct}

    def root(x: int) -> int:
        while group[x] != x:
            x = group[x]
        return x

    for i, x in enumerate(distinct):
        for y in distinct[:i]:
            if (x ^ y).bit_count() <= distance:
                group[root(x)] = root(y)
    least: dict[int, int] = {}
    for (doc_id, _), x in zip(docs, prints, strict=True):
        if doc_id is not None:
            least[root(x)] = min(doc_id, least.get(root(x), doc_id))
    return [(doc_id, f"{x:016x}", least.get(root(x))) for (doc_id, _), x in zip(docs, prints, strict=True)]


def periodic_runs(words: list, periods: int, shortest: int) -> list[tuple]:
    """Start, length and smallest period of each maximal stretch."""
    found = []
    for p in range(1, len(words) // periods + 1):
        start = 0
        while start + p < len(words):
            end = start + p
            while end < len(words) and words[end] == words[end - p]:
                end += 1
            stretch = words[start:end]
            if len(stretch) >= max(shortest, periods * p) and not any(stretch[q:] == stretch[:-q] for q in range(1, p)):
                found.append((start, end - start, p))
            start = max(start + 1, end - p + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list, runs: list[tuple]) -> list:
    gone = {i for start, length, p in runs for i in range(start + p, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def hard_negatives(rows: list[tuple], anchor_step: int, positives: int, negatives: int) -> list[tuple]:
    """Over (id, vector, label) with negatives at 50 to 95 per cent of the positive's score."""
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in usable:
        if anchor % anchor_step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, v, other in usable)
        own = [(i, -s) for s, i, other in scored if other == label and i != anchor][:positives]
        for positive, score in own:
            near = [(i, -s) for s, i, other in scored if other != label and 50 * score <= -100 * s <= 95 * score]
            out += [(anchor, positive, k, i, score, s) for k, (i, s) in enumerate(near[:negatives], 1)]
    return out

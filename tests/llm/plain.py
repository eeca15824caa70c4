"""The corpus operators in plain Python over small tables: slow, and easy to check by eye."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from math import floor, isfinite

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def spans(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def contamination(docs, items, n=10):
    windows = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        for span in spans(words, min(n, len(words))) if words else []:
            windows[span].add(item)
    out = {}
    for doc, text in docs:
        words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
        for size in {len(span) for span in windows}:
            for i, span in enumerate(spans(words, size)):
                if span in windows:
                    hit.update(range(i, i + size))
                    found |= windows[span]
        ids = ",".join(sorted(map(str, found)))
        out[doc] = (len(words), len(hit), len(found), sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def equal_texts(docs):
    groups = defaultdict(list)
    for doc, text in docs:
        groups[lower(text)].append(doc)
    out = {}
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            out[i] = (keep, len(ids), i == keep, sha256(text.encode()).hexdigest())
    return out


def without_passages(docs, n=13):
    texts = sorted((doc, SPACED.findall(text or "")) for doc, text in docs)
    first = {}
    for doc, words in texts:
        for span in spans(words, n):
            first.setdefault(span, doc)
    out = {}
    for doc, words in texts:
        gone = {i + k for i, span in enumerate(spans(words, n)) if first[span] < doc for k in range(n)}
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def near_copies(docs, n):
    sets, linked = {}, {}
    for doc, text in docs:
        words = SPACED.findall(lower(text))
        sets[doc] = set(spans(words, min(n, len(words)))) if words else set()
    ids = sorted(sets)
    root = {i: i for i in ids}
    for a in ids:
        linked[a] = [
            b for b in ids if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        ]
    changed = True
    while changed:
        changed = False
        for a in ids:
            low = min([root[a], *(root[b] for b in linked[a])])
            changed |= low < root[a]
            root[a] = low
    return {i: (len(sets[i]), root[i], root[i] == i) for i in ids}


def judged(url, rules):
    host = path = ""
    if url is not None and "://" in url:
        host, slash, path = re.split("[?#]", url.split("://", 1)[1], maxsplit=1)[0].partition("/")
        host, path = lower(host), slash + path
    fits = []
    for rule, verdict in rules:
        parent, slash, prefix = rule.partition("/")
        if (host == parent or host.endswith("." + parent)) and path.startswith(slash + prefix):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def vector_codes(rows, parts=8, entries=16, rounds=6):
    """(vec_id -> code, error) and the final codebooks; ``rows`` are (vec_id, vector)."""
    kept = sorted((i, [floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for own in cut.values():
                members[nearest(own[p], book)[1]].append(own[p])
            books[p] = [
                [sum(column) // len(members[e]) for column in zip(*members[e], strict=True)] if e in members else entry
                for e, entry in enumerate(book)
            ]
    found = {i: [nearest(part, book) for part, book in zip(own, books, strict=True)] for i, own in cut.items()}
    return {i: (bytes(e for _, e in own), sum(d for d, _ in own)) for i, own in found.items()}, books


def word_runs(words):
    """(start, length, period) of all runs, and the words that they leave."""
    found, gone = set(), set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            end = j + q
            shorter = any(all(words[k] == words[k + d] for k in range(i, end - d)) for d in range(1, q))
            if end - i >= max(6, 4 * q) and not shorter:
                found.add((i, end - i, q))
                gone.update(range(i + q, end))
            i = j + 1
    return sorted(found), [w for i, w in enumerate(words) if i not in gone]

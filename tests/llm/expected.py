"""Plain, slow versions of the corpus jobs, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from math import log

import xxhash

SPACE = " \t\n\x0b\x0c\r"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def quality(text: str | None) -> tuple:
    found = words(text)
    windows = Counter(zip(found, found[1:], found[2:]))
    inside = {at + step for at, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for step in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = (
        len(found),
        sum(map(len, found)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(inside),
    )
    return counts + (len(found) < 50 or 100 * len(inside) > 50 * len(found),)


def log_ratio(texts: list[tuple], trusted: set) -> dict:
    """Mean log ratio of each document's hashed words and pairs, trusted texts over all."""

    def buckets(text):
        ones = [xxhash.xxh64(word.encode(), 42).intdigest() for word in words(text)]
        twos = [xxhash.xxh64(word.encode(), before).intdigest() for before, word in zip(ones, words(text)[1:])]
        return [hash_ % 65536 for hash_ in ones + twos]

    corpus = Counter(b for _, text in texts for b in buckets(text))
    good = Counter(b for i, text in texts if i in trusted for b in buckets(text))
    prior, whole = 5.0 * 65536, sum(corpus.values())
    ratios = {b: log((good[b] / (n / whole) + prior) / (sum(good.values()) + prior)) for b, n in corpus.items()}
    return {i: sum(ratios[b] for b in buckets(text)) / max(len(buckets(text)), 1) for i, text in texts}


def personal_data(text: str | None) -> tuple:
    text = text or ""
    found = []
    for kind, pattern in (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
        ("card", r"[0-9]([\x20-]?[0-9])+"),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "ip" and any(int(part) > 255 for part in match[0].split(".")):
                continue
            if kind == "card":
                doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
                if not 12 <= len(digits) <= 19 or sum(d - 9 * (d > 9) for d in doubled) % 10:
                    continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((match.start(), len(found), f"{kind}:{match.start()}:{match.end()}", kind))
    kinds = Counter(kind for *_, kind in found)
    return (*[kinds[k] for k in ("email", "ip", "card", "phone")], sha(",".join(span for *_, span, _ in sorted(found))))


def common_lines(docs: list[tuple]) -> dict:
    def key(line):
        return lower(line.strip(SPACE))

    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    result = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == doc_id
        ]
        result[doc_id] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return result


def repeated_passages(docs: list[tuple], size: int = 35) -> dict:
    found = {doc_id: words(text) for doc_id, text in docs}
    windows = Counter(tuple(w[at : at + size]) for w in found.values() for at in range(len(w) - size + 1))
    result = {}
    for doc_id, w in found.items():
        gone = set()
        for at in range(len(w) - size + 1):
            if windows[tuple(w[at : at + size])] > 1:
                gone.update(range(at, at + size))
        result[doc_id] = (len(w), len(gone), sha(" ".join(x for at, x in enumerate(w) if at not in gone)))
    return result


def near_copies(docs: list[tuple]) -> dict:
    sets = {}
    for doc_id, text in docs:
        w = words(lower(text))
        sets[doc_id] = {tuple(w[at : at + 5]) for at in range(max(len(w) - 4, 1))} if w else set()
    parent = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(list)
    for doc_id, tokens in sets.items():
        for token in tokens:
            holders[token].append(doc_id)
    for one, tokens in sets.items():
        shared = Counter(other for token in tokens for other in holders[token] if other > one)
        for other, common in shared.items():
            if 100 * common >= 80 * (len(tokens) + len(sets[other]) - common):
                a, b = sorted((root(one), root(other)))
                parent[b] = a
    return {doc_id: (len(tokens), root(doc_id)) for doc_id, tokens in sets.items()}


def benchmark_overlap(docs: list[tuple], items: list[tuple]) -> dict:
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item_id, text in items:
        w = split(text)
        size = min(13, len(w))
        for at in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[at : at + size])].add(str(item_id))
    sizes = {len(window) for window in windows}
    result = {}
    for doc_id, text in docs:
        w, hit, found = split(text), set(), set()
        for size in sizes:
            for at in range(len(w) - size + 1):
                if names := windows.get(tuple(w[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= names
        result[doc_id] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w))
    return result

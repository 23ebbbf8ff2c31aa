"""Plain, slow versions of the corpus operators that the tests compare with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def base_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, repeated, len(inside), failed


def known_secrets(text):
    """(start, rank, end) of the known forms, by start and then by kind."""
    patterns = (
        (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        (r"AKIA[A-Z0-9]+", 0, 20),
        (r"[0-9a-f]+", 0, 24),
    )
    return sorted(
        (m.start(), rank, m.end())
        for rank, (pattern, group, least) in enumerate(patterns)
        for m in re.finditer(pattern, text or "", re.ASCII)
        if len(m[group]) >= least
    )


def lines_left(rows, min_length=40, min_documents=5):
    """{id: (lines, dropped, text)} after shared lines are kept in the largest id only."""
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_length:
                holders[key(line)].add(doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_documents or max(holders[key(x)]) == doc]
        out[doc] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def sim_hash(text, shingle_words=3):
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), seed=42) for i in range(len(words) - size + 1)
    ]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def duplicate_groups(rows, max_distance=3):
    """{id: (fingerprint, smallest id in reach)}."""
    prints = {doc: sim_hash(text) for doc, text in rows}
    by_print = defaultdict(list)
    for doc, value in prints.items():
        by_print[value].append(doc)
    group = {}
    for value in by_print:
        if value in group:
            continue
        group[value], todo = value, [value]
        while todo:
            now = todo.pop()
            for other in by_print:
                if other not in group and (now ^ other).bit_count() <= max_distance:
                    group[other] = value
                    todo.append(other)
    first = {}
    for value, docs in by_print.items():
        first[group[value]] = min(first.get(group[value], docs[0]), *docs)
    return {doc: (f"{value:016x}", first[group[value]]) for doc, value in prints.items()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()

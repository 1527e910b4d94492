"""Plain Python versions of the corpus operators, for comparison on small tables."""

import hashlib
import re

UPPER = {i: i + 32 for i in range(65, 91)}


def components(sets: dict, percent: int = 75) -> dict:
    """The smallest id that links lead to, for every id of ``sets``."""
    at = {i: i for i in sets}

    def top(i):
        while at[i] != i:
            i = at[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    by_shingle: dict = {}
    for i in ids:
        for s in sets[i]:
            by_shingle.setdefault(s, []).append(i)
    seen = {(a, b) for own in by_shingle.values() for a in own for b in own if a < b}
    for a, b in seen:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and top(a) != top(b):
            at[max(top(a), top(b))] = min(top(a), top(b))
    return {i: top(i) for i in sets}


def shingles(text, n: int = 5) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def passages(docs: dict, items: dict, window: int = 10) -> dict:
    """(n_words, n_hit, n_items, digest) for every document."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    runs: dict = {}
    for item, text in items.items():
        words = split(text)
        for i in range(max(len(words) - window + 1, 1) if words else 0):
            runs.setdefault(tuple(words[i : i + window]), set()).add(str(item))
    out = {}
    for doc, text in docs.items():
        words, hit, found = split(text), set(), set()
        for size in {len(r) for r in runs}:
            for i in range(len(words) - size + 1):
                if own := runs.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= own
        out[doc] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest())
    return out


def repetition(text) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    find = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    words = find(text)
    lines = [line for line in text.split("\n") if find(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts: dict = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    again = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)


def repeated_bytes(docs: dict, size: int = 100) -> dict:
    """(n_bytes, n_removed, n_spans, digest of what stays), documents taken by id."""
    seen, out = set(), {}
    for doc in sorted(docs):
        raw = (docs[doc] or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - size + 1):
            part = raw[i : i + size]
            if part in seen:
                gone[i : i + size] = b"\1" * size
            seen.add(part)
        spans = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        out[doc] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def near_lines(docs: dict, min_words: int = 5) -> set:
    """(id, line number) of the lines that equal an earlier one or are one word apart from it."""
    lines = [(d, n, line) for d in sorted(docs) for n, line in enumerate((docs[d] or "").split("\n")) if re.search(r"[^\x20\x09-\x0D]", line)]

    def near(a, b):
        a, b = sorted((a.split(" "), b.split(" ")), key=len)
        if len(a) < min_words or len(b) - len(a) > 1:
            return False
        k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
        return a[k + (len(a) == len(b)) :] == b[k + 1 :]

    return {(d, n) for i, (d, n, line) in enumerate(lines) if any(line == o or near(line, o) for _, _, o in lines[:i])}

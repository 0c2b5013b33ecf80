"""Plain versions of the corpus operators, one text at a time."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SOLID = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def secrets(text):
    text, out = text or "", []
    key = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token"))
    key += "|[aA][pP][iI]_?[kK][eE][yY]"
    for kind, pattern, group, least in (("assign", rf"""({key})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
                                        ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)):
        out += [(m.start(), ("assign", "access", "hex").index(kind), m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    out.sort()
    n = Counter(x[3] for x in out)
    return n["assign"], n["access"], n["hex"], sha(",".join(f"{k}:{a}:{b}" for a, _, b, k in out))


def phrases(text):
    words = ALNUM.findall(lower(text))
    found = [(i, label) for p, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
             for q in [p.split()] for i in range(len(words)) if words[i:i + len(q)] == q]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def passages(text, items, length=10):
    words, hit, found = ALNUM.findall(lower(text)), set(), set()
    runs = defaultdict(set)
    for i in range(len(words)):
        for n in range(1, length + 1):
            runs[tuple(words[i:i + n])].add(i)
    for item, t in items:
        own = ALNUM.findall(lower(t))
        n = min(length, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            for at in runs.get(tuple(own[i:i + n]), ()):
                if at + n <= len(words):
                    hit.update(range(at, at + n))
                    found.add(item)
    return len(words), len(hit), len(found), sha(",".join(sorted(map(str, found))))


def word_scores(docs):
    """Add-one word scores of (id, text) pairs."""
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [*SOLID.findall(lower(t)), None]
    counts = Counter(w for i, t in docs if not held(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    return [(i, held(i), len(w), sum(x in counts for x in w), n, sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w))
            for i, t in docs for w in [tokens(t)]]


def shingles(text, k=4):
    words = SOLID.findall(lower(text))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def groups(docs, k=4, percent=85):
    """(id, set size, smallest id reachable) of (id, text) pairs."""
    sets = [shingles(t, k) for _, t in docs]
    root = list(range(len(docs)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    where = defaultdict(list)
    for i, s in enumerate(sets):
        for g in s:
            where[g].append(i)
    common = Counter((a, b) for own in where.values() for j, b in enumerate(own) for a in own[:j])
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            root[find(b)] = find(a)
    least = defaultdict(list)
    for i, (doc, _) in enumerate(docs):
        least[find(i)].append(doc)
    return [(doc, len(sets[i]), min((x for x in least[find(i)] if x is not None), default=None)) for i, (doc, _) in enumerate(docs)]


def equal_texts(rows):
    """(id, id that stays, group size, digest) of (id, text) rows, the largest id staying."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return [(i, max((x for x in groups[text or ""] if x is not None), default=None), len(groups[text or ""]), sha(text or "")) for i, text in rows]


def resampled(docs, target, percent=10, least=20, buckets=10_000):
    count = lambda texts: Counter(zlib.crc32(w.encode()) % buckets for t in texts for w in ALNUM.findall(lower(t)))
    s, t = count(x for _, x in docs), count(target)
    whole, wanted = float(s.total() + buckets), float(t.total() + buckets)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * whole / ((s[b] + 1) * wanted)))
    rows = []
    for i, text in docs:
        own = count([text])
        h = int(sha(f"2024:{'' if i is None else i}")[:8], 16)
        weight = sum(gain(b) * n for b, n in own.items())
        rows.append((i, own.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    rank = {id(r): k for k, r in enumerate(able[:len(able) * percent // 100], 1)}
    return [(*r, rank.get(id(r))) for r in rows]


def collocations(rows, least, longest=5, most=2000):
    """The strongest phrases of (lang, text) rows, counted one by one."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        covered = {q[i:i + k] for q, b in found.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if b >= found[q[i:i + k]]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return out

"""The text jobs' results computed the plain way, one small table in memory at a time."""

from __future__ import annotations

import hashlib
import re
import zlib
from array import array
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc(ids: list[int]) -> int:
    return zlib.crc32(array("I", ids).tobytes())


def secrets(text: str) -> tuple:
    kinds = {
        "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
                   r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    }
    spans = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, (p, ok)) in enumerate(kinds.items())
             for m in re.finditer(p, text) if ok(m)]
    return (*(sum(s[1] == i for s in spans) for i in range(3)), sha(",".join(s[2] for s in sorted(spans))))


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal(text: str) -> tuple:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    found = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if ok(m)] for k, (p, ok) in kinds.items()}
    return (*map(len, found.values()), sha(",".join(x for own in found.values() for x in own)))


def without_repeats(texts: list[str], width: int) -> list[tuple]:
    docs = [WORD.findall(t) for t in texts]
    seen = Counter(tuple(w[i:i + width]) for w in docs for i in range(len(w) - width + 1))
    out = []
    for w in docs:
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def fingerprint(text: str) -> int:
    words = WORD.findall(text.translate(UPPER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], bits: int = 2) -> dict[int, int]:
    """The smallest key reachable over fingerprints that differ in few bits."""
    root = {k: k for k in prints}

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    by_print = defaultdict(list)
    for k, p in prints.items():
        by_print[p].append(k)
    for p, own in by_print.items():
        near = [x for x in by_print if (x ^ p).bit_count() <= bits]
        for k in own + [by_print[x][0] for x in near]:
            a, b = sorted((find(k), find(own[0])))
            root[b] = a
    return {k: find(k) for k in prints}


def statistics(text: str) -> tuple:
    words = WORD.findall(text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def overlap(text: str, items: dict[str, str], width: int = 10) -> tuple:
    words = ALNUM.findall(text.translate(UPPER))
    places = defaultdict(list)
    for i, w in enumerate(words):
        places[w].append(i)
    hit, found = set(), set()
    for name, own in items.items():
        terms = ALNUM.findall(own.translate(UPPER))
        for a in range(max(1, len(terms) - width + 1)) if terms else ():
            window = terms[a:a + width]
            for i in places.get(window[0], ()):
                if words[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(name)
    return len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)


def divergence(docs: list[tuple], min_docs: int = 3, top: int = 200) -> list[tuple]:
    """``docs`` are language, source and text."""
    terms, seen, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(UPPER))
        terms[lang, source].update(words)
        seen[lang].update(set(words))
        sources[lang].add(source)
    out = []
    for lang, own in sources.items():
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        whole = Counter()
        for s in own:
            whole.update(terms[lang, s])

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // total for t in kept}

        p, q = {s: shares(terms[lang, s]) for s in own}, shares(whole)
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in own if o != s]
            found = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if terms[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(found)[:top])):
                out += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(ranked)]
    return out


def phrases(docs: list[tuple], least: int = 100, top: int = 2000, longest: int = 5) -> list[tuple]:
    """``docs`` are language (or None) and text."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text.translate(UPPER)):
            own = tuple(re.findall(r"[^\x20\x09]+", piece))
            words[lang] += len(own)
            counts[lang].update(own[i:i + k] for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    out = []
    for lang, found in counts.items():
        many = {g: a for g, a in found.items() if a >= least and len(g) > 1}
        inside = {g[i:i + k] for g, a in many.items() for k in range(2, len(g)) for i in range(len(g) - k + 1) if a >= found[g[i:i + k]]}
        rows = []
        for g, a in many.items():
            if g not in inside:
                score, k = min((1000 * a * words[lang] // (found[g[:k]] * found[g[k:]]), k) for k in range(1, len(g)))
                rows.append((-score, -a, " ".join(g).encode(), found[g[:k]], found[g[k:]]))
        out += [(lang, i + 1, g.decode(), -a, left, right, words[lang], -s) for i, (s, a, g, left, right) in enumerate(sorted(rows)[:top])]
    return out


def jaccard_groups(texts: list[str], percent: int = 90) -> list[tuple[int, int]]:
    """For each text the size of its set of shingles, and the number of the first text in its group."""
    sets = []
    for text in texts:
        words = WORD.findall(text.translate(UPPER))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]

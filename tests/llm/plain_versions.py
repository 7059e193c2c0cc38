"""Plain Python versions of the document operators, for comparison."""

import collections
import hashlib
import math
import re

import xxhash

ASCII_WORD = r"[^\x20\x09-\x0D]+"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def simhash(text, size=3):
    words = re.findall(ASCII_WORD, lower(text))
    runs = [words[i:i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(rows, max_bits=3):
    """{doc_id: (fingerprint, component_id)} by comparing all pairs."""
    prints = {i: simhash(t) for i, t in rows}
    ids, group = sorted(prints), {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                r, s = sorted((root(a), root(b)))
                group[s] = r
    return {i: (f"{prints[i]:016x}", root(i)) for i in ids}


def rule_counts(text):
    text = text or ""
    words = re.findall(ASCII_WORD, text)
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        dup += bool(re.search(ASCII_WORD, line)) and line in seen
        seen.add(line)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = {r for r, n in collections.Counter(runs).items() if n > 1}
    covered = {i + k for i, r in enumerate(runs) if r in many for k in range(3)}
    n_words, repeat = len(words), len(covered)
    return (n_words, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, repeat,
            n_words < 50 or 100 * repeat > 50 * n_words)


def without_repeats(rows, window=50):
    """{doc_id: (n_words, n_removed, kept text)}"""
    words = {i: re.findall(ASCII_WORD, t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)
    return out


def leaks(rows, items, window=10):
    """{doc_id: (n_words, n_hit, items)}"""
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    owners = collections.defaultdict(set)
    for name, text in items:
        w = find(text)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            owners[tuple(w[k:k + window])].add(str(name))
    sizes = {len(k) for k in owners}
    out = {}
    for i, text in rows:
        w, hit, names = find(text), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if found := owners.get(tuple(w[k:k + size])):
                    names |= found
                    hit.update(range(k, k + size))
        out[i] = len(w), len(hit), sorted(names)
    return out


def spellings(words, min_letters=6, min_count=5, ratio=5):
    """{word: (form, root, n, n_near, form_n)} by trying every change of one letter."""
    counts = {w: n for w, n in collections.Counter(words).items() if w and len(w) >= min_letters and n >= min_count}
    letters = {c for w in counts for c in w}
    near, form = {}, {}
    for w, n in counts.items():
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        changed = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {
            a + c + b[1:] for a, b in cuts if b for c in letters}
        near[w] = sorted((changed & counts.keys()) - {w}, key=lambda x: (-counts[x], x))
        if near[w] and counts[near[w][0]] >= ratio * n:
            form[w] = near[w][0]

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def ranked(docs, items, k=10):
    """[(item_id, rank, doc_id, score)] by scoring every document."""
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    held = [(i, collections.Counter(w), len(w)) for i, t in docs if (w := find(t))]
    total, length = len(held), sum(n for *_, n in held)
    df = collections.Counter(t for _, c, _ in held for t in c)
    terms, out = collections.defaultdict(set), []
    for i, t in items:
        terms[i].update(find(t))
    for item, wanted in terms.items():
        scores = []
        for i, counts, n in held:
            m = 10 + 90 * n * total // length
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                                * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in wanted if t in counts), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return out

"""A plain-Python YAKE written directly from the formulas, for testing the
Spark job. One document at a time; no Spark."""

from __future__ import annotations

import math
import statistics

import regex

from paperlens.functions.text import ENGLISH_STOP_WORDS

WORD = r"[\p{L}\p{N}]+(?:[-'.][\p{L}\p{N}]+)*"
TOKEN = WORD + r"|[^\s\p{L}\p{N}]"
NUMBER = regex.compile(r"(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))")


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def tag(word: str, initial: bool) -> str:
    if NUMBER.fullmatch(word.replace(",", "")):
        return "d"
    digit = bool(regex.search(r"\p{N}", word))
    alpha = bool(regex.search(r"\p{L}", word))
    punct = len(regex.sub(r"[\p{L}\p{N}]", "", word))
    if (digit and alpha) or (not digit and not alpha) or punct > 1:
        return "u"
    uppers = len(regex.sub(r"[^\p{Lu}]", "", word))
    if uppers == len(word):
        return "a"
    if uppers == 1 and len(word) > 1 and regex.match(r"\p{Lu}", word[0]) and not initial:
        return "n"
    return "p"


def yake(pieces: list[str], n: int = 3, top: int = 20, dedup: float = 0.73):
    stop = set(ENGLISH_STOP_WORDS)
    words = []  # (piece, sentence, chunk, term, tag)
    sentence = 0
    seen_word_in_sentence = False
    for p, text in enumerate(pieces):
        chunk = 0
        for tok in regex.findall(TOKEN, text):
            if regex.fullmatch(WORD, tok):
                words.append((p, sentence, chunk, tok.lower(), tag(tok, not seen_word_in_sentence)))
                seen_word_in_sentence = True
            else:
                chunk += 1
                if tok in ".!?":
                    sentence += 1
                    seen_word_in_sentence = False
    if not words:
        return []
    is_stop = {w[3]: (w[3] in stop or len(w[3]) < 3) for w in words}
    tf, tf_case, sents = {}, {}, {}
    for p, s, c, t, g in words:
        tf[t] = tf.get(t, 0) + 1
        tf_case.setdefault(t, [0, 0])
        if g == "n":
            tf_case[t][0] += 1
        if g == "a":
            tf_case[t][1] += 1
        sents.setdefault(t, set()).add(s)
    edges = {}
    for a, b in zip(words, words[1:]):
        if a[0] == b[0] and a[2] == b[2] and a[4] not in "du" and b[4] not in "du":
            edges[(a[3], b[3])] = edges.get((a[3], b[3]), 0) + 1
    n_sentences = len({w[1] for w in words})
    valid = [tf[t] for t in tf if not is_stop[t]]
    mean = statistics.fmean(valid) if valid else float("nan")
    std = statistics.pstdev(valid) if valid else 0.0
    max_tf = max(tf.values())
    h = {}
    for t in tf:
        ins = [v for (a, b), v in edges.items() if b == t]
        outs = [v for (a, b), v in edges.items() if a == t]
        pwl = len(ins) / sum(ins) if ins else 0.0
        pwr = len(outs) / sum(outs) if outs else 0.0
        rel = 1 + (pwl + pwr) * tf[t] / max_tf
        pos = math.log(math.log(3 + statistics.median(sorted(sents[t]))))
        case = max(tf_case[t]) / (1 + math.log(tf[t]))
        freq = tf[t] / (mean + std) if valid else 0.0
        spread = len(sents[t]) / n_sentences
        h[t] = rel * pos / (case + freq / rel + spread / rel)
    cands = {}
    for i, w in enumerate(words):
        for length in range(1, n + 1):
            if i - length + 1 < 0:
                break
            span = words[i - length + 1: i + 1]
            if any(x[0] != w[0] or x[2] != w[2] for x in span):
                break
            key = tuple(x[3] for x in span)
            ok = all(x[4] not in "du" for x in span) and not is_stop[key[0]] and not is_stop[key[-1]]
            c = cands.setdefault(key, [0, False])
            c[0] += 1
            c[1] = c[1] or ok
    scored = []
    for key, (ctf, ok) in cands.items():
        if not ok:
            continue
        prod, total = 1.0, 0.0
        for j, t in enumerate(key):
            if not is_stop[t]:
                prod *= h[t]
                total += h[t]
            else:
                p1 = edges.get((key[j - 1], t), 0) / tf[key[j - 1]]
                p2 = edges.get((t, key[j + 1]), 0) / tf[key[j + 1]]
                prob = p1 * p2
                prod *= 2 - prob
                total -= 1 - prob
        scored.append((prod / ((total + 1) * ctf), " ".join(key)))
    scored.sort(key=lambda sk: (round(math.log(sk[0]), 9), sk[1]))
    kept = []
    for score, kw in scored:
        if len(kept) >= top:
            break
        if all(1 - lev(kw, k) / max(len(kw), len(k)) <= dedup for _, k in kept):
            kept.append((score, kw))
    return [(i + 1, kw, score) for i, (score, kw) in enumerate(kept)]

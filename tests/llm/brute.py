"""Plain Python statements of what the corpus operators return, for small inputs."""

import re
from collections import Counter, defaultdict

SPACE = "\x20\t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def kept_lines(docs, min_chars=10):
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(SPACE))].add(i)
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := lower(x.strip(SPACE))) < min_chars or min(holders[k]) == i]
        yield i, "\n".join(kept), len(lines), len(lines) - len(kept)


def kept_words(docs, width=20):
    words = {i: WORD.findall(text or "") for i, text in docs}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][s:s + width]), (i, s))
    for i, own in words.items():
        removed = [False] * len(own)
        for s in range(len(own) - width + 1):
            if first[tuple(own[s:s + width])] != (i, s):
                removed[s:s + width] = [True] * width
        yield i, " ".join(w for w, r in zip(own, removed) if not r), len(own), sum(removed)


def contamination(docs, items, width=13):
    windows = defaultdict(set)
    for i, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        n = min(width, len(words))
        for s in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[s:s + n])].add(i)
    for i, text in docs:
        words, found = ALPHANUMERIC.findall(lower(text)), set()
        hit = [False] * len(words)
        for n in {len(w) for w in windows}:
            for s in range(len(words) - n + 1):
                if met := windows.get(tuple(words[s:s + n])):
                    found |= met
                    hit[s:s + n] = [True] * n
        yield i, len(words), sum(hit), sorted(found - {None})


def near_duplicate_groups(docs, width, percent=80):
    sets, holders, leader = {}, defaultdict(list), {}
    for i, text in docs:
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[s:s + width]) for s in range(max(1, len(words) - width + 1))} if words else set()
        leader[i] = i

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    for i in sorted(sets):
        common = Counter(j for s in sets[i] for j in holders[s])
        for s in sets[i]:
            holders[s].append(i)
        for j, n in common.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                leader[b] = a
    return [(i, len(sets[i]), find(i)) for i in sets]

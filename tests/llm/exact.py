"""A brute-force version of near-duplicate classes."""

import re


def exact_components(rows, words, similarity):
    """Compare every pair of texts by their sets of shingles."""
    sets = {}
    for i, text in rows:
        parts = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
        sets[i] = {tuple(parts[k : k + words]) for k in range(max(1, len(parts) - words + 1))} if parts else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}

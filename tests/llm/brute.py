"""Plain versions of what the corpus operators compute, for small inputs."""

from __future__ import annotations

import re
from itertools import combinations

SEPARATORS = re.compile(r"[\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text: str | None, size: int) -> frozenset:
    words = [w for w in SEPARATORS.split((text or "").translate(LOWER)) if w]
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def near_groups(texts: list[str | None], size: int) -> list[int]:
    """For each text the number of the first one that links of 0.8 or more lead to."""
    sets = [shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        same = len(sets[a] & sets[b])
        if same and 100 * same >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def shared_words(text: str | None, items: dict[int, str | None], window: int = 10) -> tuple[int, int, list[int]]:
    """(words, words in a benchmark window, items with such windows) of a text."""
    words = ALPHANUMERIC.findall((text or "").translate(LOWER))
    hit, found = set(), []
    for item, item_text in items.items():
        own = ALPHANUMERIC.findall((item_text or "").translate(LOWER))
        n = min(window, len(own))
        windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
        at = [k for k in range(len(words) - n + 1) if tuple(words[k:k + n]) in windows] if n else []
        hit.update(w for k in at for w in range(k, k + n))
        found += [item] if at else []
    return len(words), len(hit), found

"""Brute-force versions of word and n-gram steps, for comparison on small inputs."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def grams(text: str | None, n: int) -> frozenset:
    w = words(lower(text))
    return frozenset(tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))) if w else frozenset()


# Made-up texts with the odd cases: null, empty, white space only, one word, repeats, a long word
# and characters of several bytes.
ODD_TEXTS = [None, "", " \n\t", "one", "Same words here now", "same  WORDS\there now", "é É ñ à la carte",
             "x" * 700 + " end", "a a a a a a", "line one is here today\nline one is here today\n\nend"]

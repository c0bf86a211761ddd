"""Porter's suffix-stripping stemmer (M.F. Porter, "An algorithm for suffix
stripping", Program 14(3), 1980), original rule set.

A small per-token helper; Spark applies it through a vectorised UDF with a
per-worker cache, so each distinct token is stemmed once per worker.
"""

from __future__ import annotations

from functools import lru_cache


def _is_consonant(w: str, i: int) -> bool:
    c = w[i]
    if c in "aeiou":
        return False
    if c == "y":
        return i == 0 or not _is_consonant(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]: the number of vowel-consonant sequences."""
    n, i, size = 0, 0, len(stem)
    while i < size and _is_consonant(stem, i):
        i += 1
    while i < size:
        while i < size and not _is_consonant(stem, i):
            i += 1
        if i >= size:
            break
        while i < size and _is_consonant(stem, i):
            i += 1
        n += 1
    return n


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_consonant(w, len(w) - 1)


def _cvc(w: str) -> bool:
    """*o: ends consonant-vowel-consonant, the last not w, x or y."""
    n = len(w)
    return (
        n >= 3 and _is_consonant(w, n - 1) and not _is_consonant(w, n - 2)
        and _is_consonant(w, n - 3) and w[-1] not in "wxy"
    )


# Step 2 and step 3 suffix maps, as listed in the paper (m > 0 on the stem).
_STEP2 = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
_STEP3 = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
]
# Step 4 suffixes removed when m > 1 on the stem ("ion" also needs s or t before it).
_STEP4 = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
    "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest(w: str, suffixes):
    best = None
    for item in suffixes:
        s = item[0] if isinstance(item, tuple) else item
        if w.endswith(s) and (best is None or len(s) > len(best[0] if isinstance(best, tuple) else best)):
            best = item
    return best


def _step1ab(w: str) -> str:
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    follow = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, follow = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, follow = w[:-3], True
    if follow:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    return w


def _replace(w: str, table) -> str:
    hit = _longest(w, table)
    if hit is not None:
        suffix, repl = hit
        stem = w[: len(w) - len(suffix)]
        if _measure(stem) > 0:
            return stem + repl
    return w


def _step4(w: str) -> str:
    hit = _longest(w, _STEP4)
    if hit is None:
        return w
    stem = w[: len(w) - len(hit)]
    if hit == "ion" and not (stem and stem[-1] in "st"):
        return w
    return stem if _measure(stem) > 1 else w


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    if w.endswith("l") and _double_consonant(w) and _measure(w) > 1:
        w = w[:-1]
    return w


@lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    """Porter stem of one lower-case word; words of one or two letters are kept."""
    if len(word) <= 2:
        return word
    w = _step1ab(word)
    w = _step1c(w)
    w = _replace(w, _STEP2)
    w = _replace(w, _STEP3)
    w = _step4(w)
    return _step5(w)

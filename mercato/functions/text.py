"""Review text cleaning as native column expressions.

Lower-casing, character stripping, tokenising and stop-word removal run
inside Spark's JVM; only the stemmer is Python, applied to whole token
arrays per Arrow batch.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.porter import stem

# Everything except a-z, 0-9 and Unicode white space becomes a space; (?U)
# makes \s match every Unicode white-space character (no-break space too).
_STRIP = r"(?U)[^a-z0-9\s]"
_STRIP_KEEP_ACCENTS = r"(?U)[^\p{L}\p{N}\s]"
_TOKEN = r"(?U)\S+"
_PY_STRIP = re.compile(r"[^a-z0-9\s]")


def normalize_text(col: Column, keep_accents: bool = False) -> Column:
    """Lower-case, then replace each character outside [a-z0-9] and white space by a space.

    With ``keep_accents`` every letter and digit is kept, so 'não' stays one token.
    """
    return F.regexp_replace(F.lower(col), _STRIP_KEEP_ACCENTS if keep_accents else _STRIP, " ")


def tokenize(col: Column) -> Column:
    """Maximal runs of non-white-space characters; ``[]`` for NULL."""
    return F.coalesce(F.regexp_extract_all(col, F.lit(_TOKEN), 0), F.array().cast("array<string>"))


@lru_cache(maxsize=None)
def portuguese_stop_words() -> tuple[str, ...]:
    """Spark's bundled Portuguese stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("portuguese"))


def normalized_stop_words(words: tuple[str, ...] | None = None) -> list[str]:
    """Stop words lower-cased and stripped like the text, kept when still one token."""
    out = set()
    for w in words if words is not None else portuguese_stop_words():
        cleaned = _PY_STRIP.sub(" ", w.lower()).strip()
        if cleaned and not any(ch.isspace() for ch in cleaned):
            out.add(cleaned)
    return sorted(out)


def remove_stop_words(tokens: Column, words: list[str]) -> Column:
    """Drop tokens found in ``words``, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


@F.pandas_udf(T.ArrayType(T.StringType()))
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Porter-stem every token of every array (cached per distinct token)."""
    return tokens.map(lambda arr: [stem(t) for t in arr] if arr is not None else [])

"""Winnowed fingerprints of texts, with DataFrame functions only.

A text is read as tokens; a gram is a few tokens in a row. A word of up to 24 characters is a
token. In longer runs without white space, and in those with letters of a script that puts no
spaces between words, a token starts at every character and has up to four, so a shift
by one character changes no token but the first. Of every window of neighbouring grams the one with the least hash is
kept, the rightmost of equal ones, with its position. Two texts that share ``grams + window - 1``
tokens in a row therefore share a kept hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Thai, Lao, Tibetan and Burmese, Khmer, Chinese and Japanese; ranges are tested faster than scripts.
_UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
_WORD = rf"(?<!\S)[^\s{_UNSPACED}]{{1,24}}+(?!\S)"
#: The group is the token; what is matched is a word, or the one character to go on from.
TOKEN = rf"(?=({_WORD}|\S{{1,4}}))(?:{_WORD}|\S)"
#: The low bits of a packed value hold the gram's position, counted down from this number.
_LAST = (1 << 26) - 1


def selected_grams(text: Column, gram: int = 3, window: int = 6) -> Column:
    """The kept grams of a text as packed numbers, hash above position.

    Places past the end of an array are null, which hashes and minima pass over: a text with
    fewer tokens than a gram is one gram, a text without tokens has none, and one
    with fewer grams than a window is one window.
    """
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(1))

    def grams(parts: Column) -> Column:
        count = F.greatest(F.size(parts) - (gram - 1), F.lit(1))
        # Hash above, position below and falling: the least number is the rightmost minimum.
        packed = lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(*[F.get(parts, i + k) for k in range(gram)]), 27), 26).bitwiseOR(
            F.lit(_LAST) - i.cast("long") % _LAST
        )
        return F.when(F.size(parts) > 0, F.transform(F.sequence(F.lit(0), count - 1), packed)).otherwise(F.array().cast("array<long>"))

    def minima(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - window, F.lit(0)))
        least = F.transform(starts, lambda i: F.least(*[F.get(hashes, i + k) for k in range(window)]))
        return F.when(F.size(hashes) > 0, F.array_distinct(least)).otherwise(hashes)

    # One-element arrays name the intermediate results, so each is computed once.
    hashed = F.transform(F.array(tokens), grams)
    return F.element_at(F.transform(hashed, minima), 1)


def gram_hashes(selected: Column) -> Column:
    """The distinct hashes of kept grams, without their positions."""
    return F.array_distinct(F.transform(selected, lambda g: F.shiftright(g, 26)))


def as_text(selected: Column) -> Column:
    """A fingerprint as text: ``position:hash`` of every kept gram, in text order."""
    return F.array_join(
        F.transform(selected, lambda g: F.concat_ws(":", F.lit(_LAST) - g.bitwiseAND(F.lit(_LAST)), F.hex(F.shiftright(g, 26)))), " "
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, F.lit(1.0)).otherwise(common / either)

"""Text normalisation for city and status spellings.

Everything here compiles to JVM expressions (``regexp_replace``, ``translate``,
``lower``), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode space separators (ordinary, no-break, figure,
# ideographic ...).  Tabs and line breaks are not space separators and stay.
_OUTER_SPACES = r"^\p{Zs}+|\p{Zs}+\z"
# Combining marks left over when the input already holds decomposed letters.
_COMBINING_MARKS = r"\p{M}"


@lru_cache(maxsize=1)
def _accent_map() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for every BMP character whose
    canonical decomposition is one base character plus combining marks.

    The table is derived from the Unicode database at import time, so it
    follows the same rule as an NFD-then-drop-marks normaliser.  Characters
    without such a decomposition (for example ``£``, ``ø``, ``ß``, ``ł``) are
    not in it and therefore pass through unchanged.
    """
    src, dst = [], []
    for cp in range(0x10000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space separators (not tabs); NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_SPACES, "")


def strip_accents(col: Column | str) -> Column:
    """Drop diacritical marks from letters that carry them ('São' -> 'Sao')."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst = _accent_map()
    return F.regexp_replace(F.translate(c, src, dst), _COMBINING_MARKS, "")


def normalise_place(col: Column | str) -> Column:
    """City spelling used by the customer and seller tables: outer spaces
    removed, lower-cased, accents stripped.  Other symbols stay, so a
    mis-decoded 'sÃ£o' becomes 'sa£o' rather than being repaired."""
    return strip_accents(F.lower(trim_spaces(col)))


def pack_id(col: Column | str) -> Column:
    """The text as bytes, of which an id of 32 lower-case hex digits takes only 16.

    No other text ends up with 16 bytes, so ``unpack_id`` restores every text.
    """
    c = F.col(col) if isinstance(col, str) else col
    plain = c.cast("binary")
    return (
        F.when(c.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(c))
        .when(F.octet_length(c) < 16, plain)
        .otherwise(F.concat(plain, F.lit(b"\0")))
    )


def unpack_id(col: Column | str) -> Column:
    """The text that ``pack_id`` packed."""
    c = F.col(col) if isinstance(col, str) else col
    size = F.octet_length(c)
    return (
        F.when(size == 16, F.lower(F.hex(c)))
        .when(size < 16, c.cast("string"))
        .otherwise(F.substring(c, F.lit(1), size - 1).cast("string"))
    )

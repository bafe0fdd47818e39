"""Country-name folding.

Folding removes outer white space, collapses inner runs to one space,
applies full Unicode case folding, takes the compatibility decomposition and
drops combining marks, so case, spacing and accents never change a match.

The Spark expression stays in the JVM: case folding and decomposition come
from ICU4J, which Spark ships for its collations, called through the
``reflect`` SQL function; the rest is regular expressions. Callers apply it
to distinct names only, never to every fact row. :func:`fold_name` is the
same rule in plain Python, for driver-side use and checks.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_CASE = "com.ibm.icu.lang.UCharacter"
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def fold_name(name: str) -> str:
    """Outer white space removed, inner runs collapsed, case-folded, accents dropped."""
    s = " ".join(name.split())
    s = s.casefold()
    s = unicodedata.normalize("NFKD", s)
    return "".join(ch for ch in s if not unicodedata.category(ch).startswith("M"))


def fold_country_name(name: Column | str) -> Column:
    """:func:`fold_name` as a Spark expression; null stays null."""
    name = F.col(name) if isinstance(name, str) else name
    spaced = F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    folded = F.reflect(F.lit(_CASE), F.lit("foldCase"), spaced, F.lit(True))
    decomposed = F.reflect(F.lit(_NORMALIZER), F.lit("decompose"), folded, F.lit(True))
    return F.when(name.isNotNull(), F.regexp_replace(decomposed, r"\p{M}", ""))

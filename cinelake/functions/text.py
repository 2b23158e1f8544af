"""Title folding for overlap and identity matching.

Titles are compared as exact text by the catalogue reports. These expressions give
the folded forms used where case, spacing and Unicode form must not matter.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _nfc(titles: pd.Series) -> pd.Series:
    # Spark has no built-in Unicode normalisation; this vectorised helper only
    # recomposes characters (NFD 'e' + U+0301 -> U+00E9).
    return titles.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else t)


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of a string column.

    This runs in Python workers (Arrow batches), so callers apply it to distinct
    titles after grouping, never to every rating row.
    """
    return _nfc(F.col(c) if isinstance(c, str) else c)


def fold_title(c: Column | str) -> Column:
    """NFC, trimmed, inner white space runs collapsed to one space, lower case."""
    folded = F.regexp_replace(nfc(c), r"\s+", " ")
    return F.lower(F.trim(folded))


# One trailing edition group in parentheses or brackets, preceded by a space,
# such as ' (DVD)' or ' [Blu-ray]'.
EDITION_SUFFIX_PATTERN = r" (\([^()]*\)|\[[^\[\]]*\])\z"


def identity_name(c: Column | str) -> Column:
    """The folded title with one trailing edition suffix removed."""
    return F.regexp_replace(fold_title(c), EDITION_SUFFIX_PATTERN, "")


def composed(c: Column | str) -> Column:
    """As :func:`nfc`, for large columns: only texts with non-ASCII characters go to Python."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_nfc(F.when(c.rlike(r"[^\x00-\x7F]"), c)), c)

"""Venue-independent match keys.

Venues spell the same tennis match differently: ``A. Smith vs J. Lee-Park``, ``Alan Smith v Jun Lee-Park``,
``SMITH VS LEE-PARK``. The key keeps the last token of each side (tokens split on space, dot, hyphen and slash),
capitalised, joined by ``' v '``; doubles (a ``/`` anywhere in the name) are joined by ``' v(+) '``.
A name without a ``' v '`` or ``' vs '`` separator has no key.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The earliest " v " or " vs " in any case splits the name into its two sides.
SEPARATOR_PATTERN = r"(?i)^(.*?) vs? (.*)$"
LAST_TOKEN_PATTERN = r"([^ ./\-]+)[ ./\-]*$"
SINGLES_JOIN = " v "
DOUBLES_JOIN = " v(+) "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_separator(name) -> Column:
    return _col(name).rlike(r"(?i) vs? ")


def capitalise(token: Column) -> Column:
    return F.concat(F.upper(F.substring(token, 1, 1)), F.lower(F.substring(token, 2, 1 << 30)))


def match_key(name) -> Column:
    n = _col(name)
    before = F.regexp_extract(n, SEPARATOR_PATTERN, 1)
    after = F.regexp_extract(n, SEPARATOR_PATTERN, 2)
    home = capitalise(F.regexp_extract(before, LAST_TOKEN_PATTERN, 1))
    away = capitalise(F.regexp_extract(after, LAST_TOKEN_PATTERN, 1))
    joiner = F.when(n.contains("/"), F.lit(DOUBLES_JOIN)).otherwise(F.lit(SINGLES_JOIN))
    return F.when(has_separator(n), F.concat(home, joiner, away))


def side_player(key, side) -> Column:
    """The player (or pair) of a match key on ``side`` ('home' or 'away')."""
    k = _col(key)
    home = F.regexp_extract(k, r"^(.*?) v(\(\+\))? ", 1)
    away = F.regexp_extract(k, r"^.*? v(\(\+\))? (.*)$", 2)
    return F.when(_col(side) == "home", home).otherwise(away)


@F.pandas_udf(StringType())
def plain_spelling(names: pd.Series) -> pd.Series:
    """The name without white space and accents, in lower case: what its spellings have in common.

    Spark has no canonical decomposition, so this runs in Arrow batches; call it on distinct names.
    """
    def plain(name: str) -> str:
        marked = unicodedata.normalize("NFD", "".join(name.split()))
        return "".join(c for c in marked if not unicodedata.combining(c)).lower()

    return names.map(plain, na_action="ignore")

"""Difficulty levels from cooking times, and keyword lists for keyword reports."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default level bounds in minutes: below 30 easy, below 60 medium, else hard.
EASY_BELOW = 30
MEDIUM_BELOW = 60
LEVELS = ("easy", "medium", "hard")

# A keyword list: runs of word characters, each optionally followed by ',' or '|'.
KEYWORD_LIST = r"\w+(?:[,|]\w+)*[,|]?"


class InvalidKeywordsError(ValueError):
    """Raised for a keyword list that breaks the grammar of ``KEYWORD_LIST``."""


def parse_keywords(keywords: str) -> list[str]:
    """Lower-cased terms of a keyword list; raise ``InvalidKeywordsError`` when malformed."""
    if keywords is None or not re.fullmatch(KEYWORD_LIST, keywords):
        raise InvalidKeywordsError(f"invalid keyword list: {keywords!r}")
    return [t.lower() for t in re.split(r"[,|]", keywords) if t]


def keywords_valid(keywords: Column) -> Column:
    """Column form of the keyword-list grammar, with the word characters that ``KEYWORD_LIST`` has in
    Python: letters, numbers and the underscore. Combining marks and a newline at the end are refused."""
    word = r"[\p{L}\p{N}_]+"
    return F.coalesce(keywords.rlike(rf"\A{word}(?:[,|]{word})*[,|]?\z"), F.lit(False))


def keyword_terms(keywords: Column) -> Column:
    """Column form of ``parse_keywords`` for valid lists: lower-cased, empty terms dropped."""
    return F.filter(F.split(F.lower(keywords), r"[,|]"), lambda t: t != "")


def contains_any(text: Column, terms: list[str]) -> Column:
    """Whether lower-cased ``text`` contains any of the (lower-case) terms; NULL text never does."""
    lowered = F.lower(text)
    hits = [lowered.contains(t) for t in terms]
    return F.coalesce(reduce(lambda a, b: a | b, hits), F.lit(False)) if hits else F.lit(False)


def total_minutes(cook: Column, prep: Column) -> Column:
    """Total time with a NULL part counted as 0; a total beyond the largest int is given as that int, so
    it still counts as long."""
    total = F.coalesce(cook, F.lit(0)).cast("bigint") + F.coalesce(prep, F.lit(0))
    return F.least(total, F.lit(2**31 - 1)).cast("int")


def has_time(cook: Column, prep: Column) -> Column:
    """Whether at least one of the two times is known."""
    return cook.isNotNull() | prep.isNotNull()


def difficulty_of(total: Column, easy_below: int = EASY_BELOW, medium_below: int = MEDIUM_BELOW) -> Column:
    """'easy' below ``easy_below`` minutes, 'medium' below ``medium_below``, else 'hard'."""
    return (
        F.when(total < easy_below, F.lit(LEVELS[0]))
        .when(total < medium_below, F.lit(LEVELS[1]))
        .when(total.isNotNull(), F.lit(LEVELS[2]))
    )

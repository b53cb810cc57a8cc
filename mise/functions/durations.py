"""Duration expressions: ISO-like 'PT1H30M' texts to minutes, and their shape check."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes_of(text: Column) -> Column:
    """Minutes in a duration text: 60 x (first digit run directly followed by 'H') + (first digit
    run directly followed by 'M'). The search is unanchored and case-sensitive; a missing part
    counts 0, so 'PT', 'PT45S' and 'junk' give 0 and 'PT1.5H' reads '5H'. A time too long for an int is
    none that a recipe takes and gives NULL."""

    def digits(unit: str) -> Column:
        found = F.regexp_extract(text, rf"(\d+){unit}", 1)
        return F.when(found == "", F.lit(0)).otherwise(found.try_cast("int")).cast("bigint")

    return (digits("H") * 60 + digits("M")).try_cast("int")


def minutes_zero_fill(text: Column) -> Column:
    """Minutes where a missing duration ('' or NULL) means none needed: 0."""
    return F.when(text.isNull() | (text == ""), F.lit(0)).otherwise(minutes_of(text))


def minutes_keep_unknown(text: Column) -> Column:
    """Minutes where a missing duration ('' or NULL) stays unknown: NULL."""
    return F.when(text.isNotNull() & (text != ""), minutes_of(text))


def duration_matches(text: Column) -> Column:
    """Whether the whole text is a well-formed duration (NULL for NULL)."""
    return text.rlike(r"^PT(?:\d+H)?(?:\d+M)?\z")

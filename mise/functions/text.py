"""Text expressions: trimming, first lines, whole numbers, title keys and word tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.ml.feature import StopWordsRemover


def trim_space(text: Column) -> Column:
    """Text without leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def first_line(text: Column) -> Column:
    """Text before the first newline; NULL for NULL or ''. A leading newline gives ''."""
    return F.when(text.isNotNull() & (text != ""), F.substring_index(text, "\n", 1))


def is_whole_number(text: Column) -> Column:
    """Whether the trimmed text is an optional sign and decimal digits fitting a 32-bit int."""
    t = trim_space(text)
    return F.coalesce(t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("int").isNotNull(), F.lit(False))


def decimal_value(text: Column) -> Column:
    """The number a text reads as, when the whole trimmed text is a decimal number, else NULL."""
    t = trim_space(text)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def title_key(name: Column) -> Column:
    """A name trimmed, with white-space runs made one space and lower-cased; NULL when empty."""
    key = F.lower(F.regexp_replace(trim_space(name), r"\s+", " "))
    return F.when(key != "", key)


def default_stop_words() -> list[str]:
    """Spark's default English stop-word list (the one ``StopWordsRemover`` uses)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def without_stop_words(tokens: Column, stop_words: list[str] | None = None) -> Column:
    """A token array without empty tokens and stop words (default: Spark's English list); order
    and repeats kept. Unlike a set difference it does not de-duplicate the remaining tokens."""
    words = default_stop_words() if stop_words is None else stop_words
    if not words:
        return F.filter(tokens, lambda t: t != "")
    # IN over many literals becomes a hash-set lookup (InSet) in the optimised plan.
    return F.filter(tokens, lambda t: (t != "") & ~t.isin(words))


def word_tokens(text: Column, stop_words: list[str] | None = None) -> Column:
    """Words of a text: lower-cased, newlines made spaces, every character other than a-z and
    space deleted, split on spaces, empty tokens and stop words dropped; order and repeats kept."""
    cleaned = F.regexp_replace(F.translate(F.lower(text), "\n", " "), "[^a-z ]", "")
    return without_stop_words(F.split(cleaned, " "), stop_words)

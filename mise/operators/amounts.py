"""Ingredient lines taken apart into quantity, unit and ingredient."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.functions import trim_space
from mise.operators.text import ingredient_lines

UNITS = ["cup", "tbsp", "tsp", "lb", "oz", "g", "kg", "ml", "clove", "pinch", "handful", "can", "slice", "sprig"]

# Characters that are fractions, such as one half, with the same fraction in digits.
FRACTIONS = {c: unicodedata.normalize("NFKC", c).replace("⁄", "/") for c in "¼½¾⅐⅑⅒⅓⅔⅕⅖⅗⅘⅙⅚⅛⅜⅝⅞"}

# A number before white space: a fraction or a fraction character, either after digits or alone; or digits, perhaps with decimals.
NUMBER = rf"^(?:(?:[0-9]+\s+)?[0-9]+/0*[1-9][0-9]*|[0-9]*\s*[{''.join(FRACTIONS)}]|[0-9]+(?:\.[0-9]+)?)(?=\s)"


def number_value(number: Column) -> Column:
    """The value of a text that ``NUMBER`` found: the sum of its parts; NULL for ''."""
    for char, digits in FRACTIONS.items():
        number = F.replace(number, F.lit(char), F.lit(f" {digits}"))
    part = lambda p: F.split(p, "/")[0].try_cast("double") / F.coalesce(F.get(F.split(p, "/"), F.lit(1)).try_cast("double"), F.lit(1.0))
    parts = F.split(F.trim(number), r"\s+")
    return F.when(number != "", F.aggregate(parts, F.lit(0.0), lambda total, p: total + part(p)))


def ingredient_amounts(raw: DataFrame) -> DataFrame:
    """One row per ingredient line that isn't blank, repeats included: its quantity, unit and ingredient.

    The quantity is the number that the line starts with. Without one it is NULL, and a first word 'a',
    'an' or 'some' is dropped. The unit is the next word if it is one of ``UNITS`` or its plural. The rest,
    lower-cased and without the 'of' after a unit, is the ingredient; NULL if nothing is left. Ranges such
    as 4-6 and units joined to numbers such as 200g stay in the ingredient.
    """
    c = F.col
    lines = ingredient_lines(raw).select("url", "line_no", trim_space(c("line")).alias("line")).where(c("line") != "")
    numbered = lines.withColumn("number", F.regexp_extract("line", NUMBER, 0))
    after = F.when(c("number") != "", F.substr("line", F.length("number") + 1)).otherwise(F.regexp_replace("line", r"(?i)^(?:an?|some)(?!\S)", ""))
    rest = numbered.withColumn("rest", F.lower(F.regexp_replace(trim_space(after), r"\s+", " ")))
    unit = F.regexp_extract("rest", rf"^({'|'.join(UNITS)})(?:e?s)?(?!\S)", 1)
    ingredient = F.when(unit != "", F.regexp_replace("rest", r"^\S+ ?(?:of(?!\S) ?)?", "")).otherwise(c("rest"))
    return rest.select(
        "url",
        "line_no",
        number_value(c("number")).alias("quantity"),
        F.when(unit != "", unit).alias("unit"),
        F.when(ingredient != "", ingredient).alias("ingredient"),
    )

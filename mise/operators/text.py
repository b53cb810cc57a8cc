"""Text operators over ingredient lists: lines, word tokens, weights and keyword mentions."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.functions import trim_space, word_tokens
from mise.operators.profile import top_values


def ingredient_lines(raw: DataFrame) -> DataFrame:
    """One row per line of every non-NULL ingredient list; blank lines stay, '' gives one line."""
    return raw.where(F.col("ingredients").isNotNull()).select(
        "url", F.posexplode(F.split(F.col("ingredients"), "\n")).alias("pos", "line")
    ).select("url", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def ingredient_tokens(raw: DataFrame) -> DataFrame:
    """Per row with ingredients: the words without punctuation and stop words, in order."""
    return raw.where(F.col("ingredients").isNotNull()).select("url", word_tokens(F.col("ingredients")).alias("tokens"))


def top_ingredient_lines(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most common trimmed, lower-cased, non-empty ingredient lines, each counted once
    per dump row, ties broken by line text. Only the top ``n`` rows reach the final ranking."""
    lines = F.transform(F.split(F.col("ingredients"), "\n"), lambda s: F.lower(trim_space(s)))
    per_row = raw.where(F.col("ingredients").isNotNull()).select(F.explode(F.array_distinct(lines)).alias("line"))
    counts = per_row.where(F.col("line") != "").groupBy("line").agg(F.count(F.lit(1)).alias("rows"))
    return top_values(counts, [F.col("rows").desc(), F.col("line").asc()], n)


def ingredient_tfidf(raw: DataFrame) -> DataFrame:
    """tf-idf weights of each url's ingredient words against all urls of the dump.

    tf counts a token over all rows of the url; df counts urls containing it; the weight is
    tf * ln((N + 1) / (df + 1)) with N the number of distinct non-NULL urls.
    """
    docs = raw.where(F.col("url").isNotNull())
    n_docs = docs.select("url").distinct().count()
    tokens = docs.where(F.col("ingredients").isNotNull()).select(
        "url", F.explode(word_tokens(F.col("ingredients"))).alias("token")
    )
    tf = tokens.groupBy("url", "token").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(df, "token").select(
        "url",
        "token",
        "tf",
        "df",
        (F.col("tf") * F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))).cast("double").alias("weight"),
    )


def mention_only_recipes(raw: DataFrame, term: str) -> DataFrame:
    """Rows that mention ``term`` in their name or description but not in their (non-NULL)
    ingredients; lower-cased substring search."""
    t = term.lower()

    def has(col: str):
        return F.coalesce(F.lower(F.col(col)).contains(t), F.lit(False))

    return raw.where(
        F.col("ingredients").isNotNull() & ~has("ingredients") & (has("name") | has("description"))
    ).select("url", "name", "description", "ingredients")


def mention_only_terms(raw: DataFrame, term: str) -> DataFrame:
    """Per ingredient word: how many mention-only rows contain it at least once."""
    rows = mention_only_recipes(raw, term)
    return rows.select(F.explode(F.array_distinct(word_tokens(F.col("ingredients")))).alias("token")).groupBy(
        "token"
    ).agg(F.count(F.lit(1)).alias("recipes"))

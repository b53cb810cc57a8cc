"""The keyword index answers like a search of all ingredient texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mise.functions import InvalidKeywordsError, keywords_valid, parse_keywords

DAY = "2019-11-11"
SCHEMA = "url string, ingredients string, cookTime bigint, prepTime bigint"


def test_a_list_and_a_column_accept_the_same_keywords(spark):
    lists = ["beef", "beef\n", "beef,", "a|b", "|a", "", "a b", "crème", "crème", "b_2", "½", "a,,b", "a‿b", "牛肉", "a‍b", None]
    told = {r.k: r.ok for r in spark.createDataFrame([(k,) for k in lists], "k string").select("k", keywords_valid(F.col("k")).alias("ok")).collect()}
    for k in lists:
        try:
            parse_keywords(k)
            accepted = True
        except InvalidKeywordsError:
            accepted = False
        assert told[k] == accepted, k

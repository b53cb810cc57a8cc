"""Ingredient lines taken apart, with hand-written results."""

import pytest

from mise.operators.amounts import ingredient_amounts

CASES = {
    "2 cups of flour": (2.0, "cup", "flour"),
    " 1 1/2  LB Beef \r": (1.5, "lb", "beef"),
    "1½ tsp salt": (1.5, "tsp", "salt"),
    "½ pinches of  sea\tsalt": (0.5, "pinch", "sea salt"),
    "4.5 ml milk": (4.5, "ml", "milk"),
    "11/2 glass": (5.5, None, "glass"),
    "1/0 cup rice": (None, None, "1/0 cup rice"),
    "1 1/0 cup": (1.0, None, "1/0 cup"),
    "4-6 eggs": (None, None, "4-6 eggs"),
    "200g rice": (None, None, "200g rice"),
    "A pinch of salt": (None, "pinch", "salt"),
    "an Apple": (None, None, "apple"),
    "some": (None, None, None),
    "something": (None, None, "something"),
    "2": (None, None, "2"),
    "3 cans": (3.0, "can", None),
    "candy": (None, None, "candy"),
    "cup of of tea": (None, "cup", "of tea"),
    "2 of each": (2.0, None, "of each"),
    "cup offal": (None, "cup", "offal"),
}


def test_lines(spark):
    raw = spark.createDataFrame([("u", "\n".join(CASES))], "url string, ingredients string")
    got = {r.line_no: (r.quantity, r.unit, r.ingredient) for r in ingredient_amounts(raw).collect()}
    assert got == dict(enumerate(CASES.values(), 1))


@pytest.mark.parametrize("text,lines", [(None, []), ("", []), (" \n\t\n1 egg\n1 egg", [3, 4])])
def test_blank_lines_have_no_row(spark, text, lines):
    raw = spark.createDataFrame([(None, text)], "url string, ingredients string")
    assert sorted(r.line_no for r in ingredient_amounts(raw).collect()) == lines

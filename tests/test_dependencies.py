"""Column dependencies against a count of every set of columns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from mise.operators import dependencies
from mise.operators.dependencies import column_dependencies


def plain_dependencies(rows, names, most):
    rows, found = list(set(rows)), {}
    for size in range(len(names)):
        for chosen in combinations(range(len(names)), size):
            for a in set(range(len(names))) - set(chosen):
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in chosen)][r[a]] += 1
                error = 1 - sum(max(g.values()) for g in groups.values()) / len(rows)
                if error <= most + 1e-12 and not any(b == a and set(parts) < set(chosen) for parts, b in found):
                    found[chosen, a] = error
    return {(tuple(sorted(names[i] for i in chosen)), names[a]): pytest.approx(error) for (chosen, a), error in found.items()}


@pytest.mark.parametrize("most", [0.0, 0.1])
def test_equals_a_count_of_every_set(spark, most):
    rng = random.Random(int(most * 10))
    rows = []
    for _ in range(150):
        a, b = rng.randint(0, 6), rng.choice(["x", "y", "", None])
        rows.append((str(a), b, f"{a}{b}" if rng.random() > 0.04 else "odd", str(a % 2), rng.choice([None, "", "z"])))
    names = ["key", "Kind", "both", "odd", "free"]
    table = spark.createDataFrame(rows + rows[:30], ", ".join(f"{n} string" for n in names))
    got = {(tuple(r.determinants), r.dependent): r.error for r in column_dependencies(table, names, most).collect()}
    assert got == plain_dependencies(rows, names, most)


def test_constant_columns_and_empty_tables(spark):
    table = spark.createDataFrame([("a", "c"), ("b", "c")], "x string, y string")
    assert [tuple(r) for r in column_dependencies(table, ["x", "y"]).collect()] == [([], "y", 0.0)]
    assert column_dependencies(table.limit(0), ["x", "y"]).count() == 0


def test_sets_that_fail_by_far_are_not_counted_to_the_end(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(str(i), *(str(rng.randint(0, 9)) for _ in range(3))) for i in range(1000)]
    counted, errors = [], dependencies._errors

    def noted(cells, wanted, first):
        if not first:
            counted.extend((columns, a) for columns, others in wanted for a in others)
        return errors(cells, wanted, first)

    monkeypatch.setattr(dependencies, "_errors", noted)
    names = ["id", "a", "b", "c"]
    table = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    got = {(tuple(r.determinants), r.dependent): r.error for r in column_dependencies(table, names).collect()}
    assert got == plain_dependencies(rows, names, 0.01)
    # Only the empty set has a single group, which may lie outside the part counted first.
    assert {(columns, a) for columns, a in counted if columns and len(columns) > 1} == set()
    assert {(("id",), a) for a in "abc"} <= set(counted)

"""Which columns of a table determine which others, nearly always.

Sets of columns are looked at level by level, from none to all but one. A set is left out for a column as
soon as a part of it determines the column, so most of the larger sets are never counted. Most others fail
by far: a small part of their groups of rows holds more errors than the whole table may have, and the rest
is then not counted. What comes to the driver is one number per set and column.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.schemas import RECIPE_FIELDS
from mise.session import ensure_checkpoint_dir

MOST_ERROR = 0.01
# Sets that are counted in one pass over the rows.
SETS_IN_PASS = 40
# A set's groups of rows are dealt into this many parts; the first is counted before the others.
PARTS = 16


def _errors(cells: DataFrame, wanted: list[tuple[tuple[str, ...], list[str]]], first: bool) -> dict[tuple[int, str], int]:
    """For the i-th set and each of its dependent columns, the rows to delete so that only those with their
    group's commonest value stay: in the first part of the set's groups, or in all others."""
    sets = [
        F.struct(F.lit(i).alias("i"), F.xxhash64(F.lit(0), *columns).alias("key"), F.array(*others).alias("others"))
        for i, (columns, others) in enumerate(wanted)
    ]
    part = F.pmod("x.key", F.lit(PARTS))
    rows = cells.select(F.explode(F.array(*sets)).alias("x")).where(part == 0 if first else part > 0).select("x.*")
    if not first and all(columns for columns, _ in wanted):
        # What is left has few large groups. Their rows move once for all dependent columns.
        rows = rows.repartition("i", "key")
    counts = rows.select("i", "key", F.posexplode("others").alias("a", "value")).groupBy("i", "a", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    groups = counts.groupBy("i", "a", "key").agg((F.sum("n") - F.max("n")).alias("n"))
    return {(r["i"], wanted[r["i"]][1][r["a"]]): r["n"] for r in groups.groupBy("i", "a").agg(F.sum("n").alias("n")).collect()}


def _within(cells: DataFrame, wanted: list[tuple[tuple[str, ...], list[str]]], rows: int, most_error: float) -> dict[tuple[tuple[str, ...], str], float]:
    """The error of each set and dependent column where it is no more than ``most_error``."""
    wrong = {(columns, a): 0 for columns, others in wanted for a in others}
    for first in (True, False):
        for at in range(0, len(wanted), SETS_IN_PASS):
            batch = wanted[at : at + SETS_IN_PASS]
            for (i, a), n in _errors(cells, batch, first).items():
                wrong[batch[i][0], a] += n
        wrong = {one: n for one, n in wrong.items() if n / rows <= most_error}
        left = [(columns, [a for a in others if (columns, a) in wrong]) for columns, others in wanted]
        wanted = [(columns, others) for columns, others in left if others]
    return {one: n / rows for one, n in wrong.items()}


def column_dependencies(table: DataFrame, columns: list[str] = RECIPE_FIELDS, most_error: float = MOST_ERROR) -> DataFrame:
    """One row per smallest set of columns that determines another column: determinants (sorted), dependent
    and error, the least share of rows to delete so that rows equal in the set are equal in the column.

    Repeated rows count once, and NULL equals NULL. An empty table has no dependencies.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    cells = table.select(*[F.xxhash64(F.coalesce(F.md5(F.col(c).cast("string")), F.lit("-"))).alias(c) for c in columns]).distinct().checkpoint()
    rows, found = cells.count(), []
    for size in range(len(columns) if rows else 0):
        wanted = []
        for chosen in combinations(sorted(columns), size):
            known = {a for parts, a, _ in found if set(parts) <= set(chosen)}
            others = [a for a in columns if a not in chosen and a not in known]
            if others:
                wanted.append((chosen, others))
        found += [(list(chosen), a, error) for (chosen, a), error in _within(cells, wanted, rows, most_error).items()]
    return spark.createDataFrame(found, "determinants array<string>, dependent string, error double")

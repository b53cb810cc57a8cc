"""Order-insensitive comparison of Spark rows with reference rows."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    from decimal import Decimal

    if isinstance(v, Decimal):
        return ("f", round(float(v), 6))
    return ("v", v)


def normalized(rows, columns) -> list:
    out = []
    for r in rows:
        values = [r[c] for c in columns] if hasattr(r, "asDict") else list(r)
        out.append(tuple(_norm(v) for v in values))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, ref_columns, ref_rows, columns=None):
    cols = columns or spark_df.columns
    got = normalized(spark_df.collect(), cols)
    idx = [ref_columns.index(c) for c in cols]
    want = normalized([tuple(r[i] for i in idx) for r in ref_rows], cols)
    if got != want:
        missing = [w for w in want if w not in got][:5]
        extra = [g for g in got if g not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} reference rows\nmissing: {missing}\nextra: {extra}"
        )

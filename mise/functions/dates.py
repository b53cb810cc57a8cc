"""Date expressions for publication dates given as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mise.functions.text import trim_space

# yyyy-M[M]-d[d], optionally followed by 'T' or a space and anything.
_DATE_TEXT = r"(?s)^(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ].*)?$"


def publish_date(text: Column) -> Column:
    """The date named by trimmed text ``yyyy-M[M]-d[d]`` (optionally followed by 'T' or a space
    and anything); NULL for anything else, including impossible days such as 2012-02-30."""
    t = trim_space(text)
    ok = t.rlike(_DATE_TEXT)
    year = F.regexp_extract(t, _DATE_TEXT, 1)
    month = F.lpad(F.regexp_extract(t, _DATE_TEXT, 2), 2, "0")
    day = F.lpad(F.regexp_extract(t, _DATE_TEXT, 3), 2, "0")
    iso = F.concat_ws("-", year, month, day)
    return F.when(ok, F.try_to_date(iso, "yyyy-MM-dd"))

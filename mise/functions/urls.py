"""URL expressions: the host that selects a site's rules, and titles recovered from URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host of a page URL: an optional lower-case http:// or https://, an optional user@ part
# (no '/', '@' or newline in it) and an optional www. are skipped; the host is the run that
# follows, up to ':', '/', '?' or a newline. Case and other subdomains are kept.
HOST_PATTERN = r"^(?:https?://)?(?:[^@/\n]+@)?(?:www\.)?([^:/?\n]*)"


def host_of(url: Column) -> Column:
    """Host of ``url``; NULL for a NULL url, '' when nothing follows the skipped parts."""
    return F.regexp_extract(url, HOST_PATTERN, 1)


def title_from_url(url: Column) -> Column:
    """A title from the last path segment of a page or image URL.

    One trailing '/' is dropped and the text after the last '/' is kept. Digits are deleted, and
    so is everything from the first '.' with text after it. An empty rest gives NULL; otherwise
    '-' and '_' become spaces and each space-separated word is capitalised, without trimming.
    """
    no_trailing = F.when(url.endswith("/"), url.substr(F.lit(1), F.length(url) - 1)).otherwise(url)
    segment = F.substring_index(no_trailing, "/", -1)
    # Only a URL with at least one '/' has a last segment.
    segment = F.when(no_trailing.contains("/"), segment)
    stem = F.regexp_replace(segment, r"\d+|\..+", "")
    words = F.initcap(F.translate(stem, "-_", "  "))
    return F.when(stem != "", words)

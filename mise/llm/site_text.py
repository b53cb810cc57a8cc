"""Main text of web pages by site style trees.

The pages of a site share their frame and differ in what they say. Merging the element trees of a
host's pages shows, for every branch, how much its look (the sequence of child elements) and its
words vary from page to page. Both are measured as entropy: a branch that is laid out alike and says
the same everywhere carries no information, and its blocks are taken out of every page. What an
element's name, role or class declares to be frame (menus, footers, adverts, comments) goes in any case,
as a site may have too few pages to tell. So do forms, unless a form is put around the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mise.session import fresh_folder

# Least importance of a branch, outside and inside the element that holds the article; least pages
# that a branch must be on to be judged; how much each kind of child adds to the weight of the look.
LEAST_OUTSIDE = 0.5
LEAST_INSIDE = 0.1
LEAST_PAGES = 5
DAMPING = 0.9

# Elements whose content is not text of the page, those that frame it, and those that hold the article.
SILENT = set("script style noscript template head title svg math iframe object canvas audio video select option datalist textarea button".split())
FRAME = set("nav footer aside header menu dialog".split())
ARTICLE = {"article", "main"}
BLOCKS = set(
    "html body div section article main nav footer aside header form menu dialog fieldset details summary address blockquote center "
    "figure figcaption p pre h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th hr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that declare an element to be frame.
FRAME_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice gdpr popup modal overlay "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar widget complementary footer contentinfo masthead search form newsletter "
    "subscribe signup login share sharing social related recommended comment comments commentlist disqus reply replies respond".split()
)
# Words that may stand beside them in such a name; with any other word it tells something else.
PLAIN_WORDS = set("area bar block box button buttons container content footer header inner item items left link links list main panel post posts right section top wrap wrapper".split())
# The style tree tells elements apart down to this depth; deeper ones belong to the branch there.
TREE_DEPTH = 100

# An element that starts closes these, if one is open above it in the same container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
KEEPS = {"ul", "ol", "dl", "table"}

BLOCK = pa.list_(pa.struct([("path", pa.string()), ("inside", pa.bool_()), ("text", pa.string())]))
LOOK = pa.list_(pa.struct([("path", pa.string()), ("look", pa.string())]))

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*+)((?:"[^"<]*+"|'[^'<]*+'|[^'"<>])*+|[^>]*+)>""", re.DOTALL
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)


def _is_frame(name: str, labels: str, inside: bool) -> bool:
    """Whether an element's name or labels declare it to be no part of an article."""
    if name in ("html", "body"):
        return False
    named = any(_declares_frame(label) for label in labels.split())
    if name in ARTICLE:  # readers' comments may be articles of their own
        return inside and named
    return name in SILENT or name in FRAME and not (inside and name == "header") or named


def _declares_frame(label: str) -> bool:
    """Whether a class, id or role is made of words for frame alone, as ``cookie-notice`` or ``sidebar_left``,
    and not of others too, as ``theme-widget`` or ``related-work``."""
    words = {w for w in re.split("[^a-z]+", label) if w}
    return bool(words & FRAME_WORDS) and words <= FRAME_WORDS | PLAIN_WORDS


class Page:
    """The blocks of one page, with the path of the elements around each, and the look of each element."""

    def __init__(self, source: str):
        self.blocks: list[tuple[str, bool, str]] = []
        self.looks: list[tuple[str, str]] = []
        # The number of the outermost form around each block and look, or 0, and the forms with an article.
        self.block_forms: list[int] = []
        self.look_forms: list[int] = []
        self.whole: set[int] = {0}
        self.forms = 0
        # Open elements: name, path, whether text in it is dropped, whether it is in the article, children,
        # and the number of the form around it.
        self.open: list[tuple[str, str, bool, bool, list[str], int]] = [("", "", False, False, [], 0)]
        self.text: list[str] = []
        at = 0
        for tag in iter(lambda: _MARKUP.search(source, at), None):
            self.text.append(source[at : tag.start()])
            at = tag.end()
            name = (tag[2] or "").lower()
            if name and tag[1]:
                self._end(name)
            elif name:
                self._start(name, tag[3] or "")
                if name in ("script", "style", "textarea", "title"):
                    end = re.compile(f"</{name}[^>]*>?", re.IGNORECASE).search(source, at)
                    at = end.end() if end else len(source)
                    self._end(name)
        self.text.append(source[at:])
        self._close(1)
        self._drop_forms()

    def _drop_forms(self) -> None:
        """Take out forms, but for those that hold an article or most of the page's text."""
        letters = [0] * (self.forms + 1)
        for form, (_, _, text) in zip(self.block_forms, self.blocks):
            letters[form] += len(text)
        kept = self.whole | {form for form, n in enumerate(letters) if 2 * n > sum(letters)}
        self.blocks = [b for b, form in zip(self.blocks, self.block_forms) if form in kept]
        self.looks = [x for x, form in zip(self.looks, self.look_forms) if form in kept]

    def _flush(self) -> None:
        text = " ".join(html.unescape("".join(self.text)).split())
        self.text = []
        _, path, dropped, inside, _, form = self.open[-1]
        if text and not dropped:
            self.blocks.append((path, inside, text))
            self.block_forms.append(form)

    def _start(self, name: str, attributes: str) -> None:
        if name in VOID and name != "hr":
            self.text.append(" " if name == "br" else "")
            return
        if name not in BLOCKS and name not in SILENT:
            return
        self._flush()
        if name == "hr":
            return
        if self.open[-1][0] == "p":
            self._close(len(self.open) - 1)
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in KEEPS or name not in CLOSES:
                break
            if self.open[i][0] in CLOSES[name]:
                self._close(i)
                break
        given = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _NAMES.finditer(attributes)}
        label = name + "".join(f".{c}" for c in given.get("class", "").split())
        _, path, dropped, inside, children, form = self.open[-1]
        children.append(label)
        if name == "form" and not form:
            self.forms += 1
            form = self.forms
        frame = name != "form" and _is_frame(name, " ".join(given.values()), inside) or bool(_HIDDEN.search(attributes))
        if name in ARTICLE and not (dropped or frame):
            self.whole.add(form)
        if len(self.open) <= TREE_DEPTH:
            path = f"{path}/{label}"
        self.open.append((name, path, dropped or frame, inside or name in ARTICLE, [], form))

    def _end(self, name: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == name:
                self._close(i)
                return

    def _close(self, depth: int) -> None:
        self._flush()
        for _, path, dropped, _, children, form in self.open[depth:]:
            if not dropped:
                self.looks.append((path, " ".join(children)))
                self.look_forms.append(form)
        del self.open[depth:]


def read_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, host, blocks, looks): the blocks of every page outside declared frames (path,
    inside an article or not, text) and the look of its elements (path, child elements)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 200):
                batch = whole.slice(first, 200)
                found = [Page(source or "") for source in batch.column(3).to_pylist()]
                blocks = pa.array([[dict(zip(("path", "inside", "text"), b)) for b in page.blocks] for page in found], BLOCK)
                looks = pa.array([[dict(zip(("path", "look"), x)) for x in set(page.looks)] for page in found], LOOK)
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], blocks, looks], ["page_id", "url", "host", "blocks", "looks"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema.fields[:3])
    return pages.mapInArrow(read, f"{types}, blocks array<struct<path:string,inside:boolean,text:string>>, looks array<struct<path:string,look:string>>")


def _branches(path: Column) -> Column:
    """A path and those of all elements around it."""
    names = F.split(path, "/")
    return F.transform(F.sequence(F.lit(2), F.size(names)), lambda n: F.array_join(F.slice(names, F.lit(1), n), "/"))


def branch_importance(read: DataFrame) -> DataFrame:
    """(host, branch, pages, importance): the style tree of every host, from ``read_pages``.

    A text on n of a branch's m pages has the entropy log n / log m. The words of a branch are worth
    one less the mean entropy of its texts. The look of a branch is worth the entropy of its child
    sequences; it weighs the more, the more kinds of children there are.

    Pages of a host with the same content count as one, as a page stored again does not make its words
    a part of the frame.
    """
    read = read.withColumn("content", F.xxhash64("blocks", F.array_sort("looks")))
    # Written, so that Spark knows how small it is and need not move the pages to join it.
    stored = fresh_folder(read.sparkSession, "site-copies")
    read.groupBy("host", "content").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").write.parquet(stored)
    read = read.join(read.sparkSession.read.parquet(stored), ["host", "content"], "left").withColumn("share", 1 / F.coalesce("copies", F.lit(1)))
    n = F.round(F.sum("share")).alias("n")
    texts = read.select("host", "share", F.explode(F.array_distinct(F.transform("blocks", lambda b: F.struct(b["path"], F.xxhash64(b["text"]).alias("said"))))).alias("b"))
    texts = texts.groupBy("host", "b.path", "b.said").agg(n)
    said = texts.select("host", F.explode(_branches(F.col("path"))).alias("branch"), "n").groupBy("host", "branch").agg(F.avg(F.log("n")).alias("said"))
    looks = read.select("host", "share", F.explode("looks").alias("x")).groupBy("host", F.col("x.path").alias("branch"), "x.look").agg(n)
    looks = looks.groupBy("host", "branch").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn"), F.max(F.size(F.array_distinct(F.split("look", " ")))).alias("kinds")
    )
    size = F.log(F.greatest("pages", F.lit(2)))
    look = F.log("pages") - F.col("nlogn") / F.col("pages")
    own = F.when(F.col("pages") > 1, 1 - F.least(F.col("said") / size, F.lit(1.0))).otherwise(1.0)
    weight = F.pow(F.lit(DAMPING), F.col("kinds"))
    return said.join(looks, ["host", "branch"]).select("host", "branch", "pages", ((1 - weight) * look / size + weight * own).alias("importance"))


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: page_id, url and text, the blocks of its main text in order, parted
    by an empty line.

    White space inside a block becomes one space and character references are decoded. A NULL or
    empty page, and one that is all frame, has an empty text. Pages without a readable host are one
    site of their own. Repeated rows stay, and other columns are not read.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    narrow = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).alias("html"))
    stored = fresh_folder(pages.sparkSession, "site-pages")
    read_pages(narrow).write.parquet(stored)
    read = pages.sparkSession.read.parquet(stored)
    low = (F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_OUTSIDE)
    weak = branch_importance(read).groupBy("host").agg(
        F.max("importance").alias("most"), F.collect_list(F.when(low, F.struct("branch", "importance"))).alias("weak")
    )
    # Where all pages say the same, they do not tell what is frame.
    weak = weak.where((F.col("most") >= LEAST_OUTSIDE) & (F.size("weak") > 0)).select("host", "weak")
    # Written, so that Spark knows how small it is and need not move the pages to join it.
    judged = fresh_folder(pages.sparkSession, "site-frames")
    weak.write.parquet(judged)
    weak = pages.sparkSession.read.parquet(judged)

    def frame(block: Column) -> Column:
        least = F.when(block["inside"], LEAST_INSIDE).otherwise(LEAST_OUTSIDE)
        return F.exists("weak", lambda w: (w["importance"] < least) & F.startswith(F.concat(block["path"], F.lit("/")), F.concat(w["branch"], F.lit("/"))))

    kept = F.when(F.col("weak").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda b: ~frame(b)))
    return read.drop("looks").join(weak, "host", "left").select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text"))

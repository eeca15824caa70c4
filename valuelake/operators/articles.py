"""Article body extraction from stored HTML pages.

HTML parsing is the one step that needs Python on the executors. It runs as an
Arrow-batched pandas UDF over the ``html`` column only, after the pages have been
narrowed to one row per URL (and, in the news jobs, to wanted links), so the
Python side sees each page once.
"""

from __future__ import annotations

from html import unescape
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Start tags that close an open <p>, as HTML parsing rules define.
P_CLOSERS = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search "
    "section table ul xmp".split())
# Elements that never have content or an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is never markup. That of the first two is no text of the page either;
# in the last two, character references count.
HIDDEN = frozenset(["script", "style"])
WITH_REFERENCES = frozenset(["textarea", "title"])
RAW_TEXT = HIDDEN | WITH_REFERENCES | frozenset(["iframe", "noembed", "noframes", "xmp"])
# Inline markup: its end tag does not end a block that was opened inside it.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# Elements that the end tag of an unknown or inline element never reaches past.
SPECIAL = P_CLOSERS | RAW_TEXT | frozenset(
    "body button caption center colgroup dd dt head html iframe li marquee noscript object select "
    "summary tbody td template textarea tfoot th thead title tr".split())
# Elements that end tags inside them never reach past.
SCOPE = frozenset("caption html marquee object table td template th".split())
# Start tags that end an open element of the same kind, and the elements that keep them from it.
_LISTS = SPECIAL - {"address", "div", "p"}
SIBLINGS = {
    "li": ({"li"}, _LISTS - {"li"}),
    "dd": ({"dd", "dt"}, _LISTS - {"dd", "dt"}),
    "dt": ({"dd", "dt"}, _LISTS - {"dd", "dt"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot"}, {"table"}),
}


class _BodyParser(HTMLParser):
    """Collects text inside <p> elements of the first matching container."""

    #: The parser reads up to the end tag of these as one piece of data.
    CDATA_CONTENT_ELEMENTS = tuple(RAW_TEXT)

    def __init__(self, tag: str, css_class: str | None):
        super().__init__(convert_charrefs=True)
        self.want_tag, self.want_class = tag, css_class
        self.stack: list[str] = []
        self.container_depth: int | None = None
        self.done = False
        self.parts: list[str] = []

    def parse_html_declaration(self, i: int) -> int:
        # Outside embedded XML, "<![" starts a comment that ends at the next ">".
        return self.parse_bogus_comment(i) if self.rawdata[i : i + 3] == "<![" else super().parse_html_declaration(i)

    def _matches(self, tag, attrs) -> bool:
        if tag != self.want_tag:
            return False
        if self.want_class is None:
            return True
        for name, value in attrs:
            if name == "class" and value and self.want_class in value.split():
                return True
        return False

    def _find(self, tags, barriers) -> int | None:
        """Place of the innermost open element of ``tags`` that no barrier shields."""
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] in tags:
                return i
            if self.stack[i] in barriers:
                return None
        return None

    def _close(self, index: int | None) -> None:
        """End the element at ``index`` with all inside it."""
        if index is None:
            return
        del self.stack[index:]
        if self.container_depth is not None and len(self.stack) <= self.container_depth:
            self.container_depth = None
            self.done = True

    def handle_starttag(self, tag, attrs):
        if tag in SIBLINGS:
            self._close(self._find(*SIBLINGS[tag]))
        if tag in P_CLOSERS or tag in ("li", "dd", "dt"):
            self._close(self._find({"p"}, SCOPE | {"button"}))
        if tag in VOID:
            return
        if not self.done and self.container_depth is None and self._matches(tag, attrs):
            self.container_depth = len(self.stack)
        self.stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        # The slash of "<p/>" means nothing in HTML.
        self.handle_starttag(tag, attrs)
        if tag in RAW_TEXT:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        if tag in FORMATTING:
            index = self._find({tag}, SCOPE)
            if index is None or not SPECIAL.intersection(self.stack[index + 1:]):
                self._close(index)
                return
            # Blocks inside stay open; only the markup around them ends.
            del self.stack[index]
            if self.container_depth is not None and index < self.container_depth:
                self.container_depth -= 1
        elif tag == "p":
            self._close(self._find({"p"}, SCOPE | {"button"}))
        elif tag in SPECIAL:
            self._close(self._find({tag}, SCOPE - {tag}))
        else:
            self._close(self._find({tag}, SPECIAL))

    def handle_data(self, data):
        if self.container_depth is None or not self.stack:
            return
        if self.stack[-1] in HIDDEN:
            return
        if self.stack[-1] in WITH_REFERENCES:
            data = unescape(data)
        if "p" in self.stack[self.container_depth + 1:]:
            self.parts.append(data)


def extract_body(html: str | None, tag: str = "div", css_class: str | None = "caas-body") -> str:
    """Text of every <p> inside the first ``tag`` whose class list holds ``css_class``.

    Text nodes are joined with no separator, each once, in document order, with
    character references decoded and whitespace kept. An unclosed <p> ends at the
    next block start or its parent's end. No container, or no html, gives ''.
    """
    if not html:
        return ""
    parser = _BodyParser(tag, css_class)
    try:
        parser.feed(html)
        parser.close()
    except (AssertionError, ValueError):
        # The standard parser gives up on a few malformed documents; what it has
        # read until then counts.
        pass
    return "".join(parser.parts)


def body_udf(tag: str = "div", css_class: str | None = "caas-body"):
    """A pandas UDF applying ``extract_body`` to a column of HTML."""

    @F.pandas_udf("string")
    def _extract(html: pd.Series) -> pd.Series:
        return html.map(lambda h: extract_body(h if isinstance(h, str) else None, tag, css_class))

    return _extract


def latest_pages(pages: DataFrame) -> DataFrame:
    """One page per URL: the newest fetch, ties to the greatest html."""
    best = F.max(F.struct("fetched_at", "html", "status"))
    return pages.groupBy("url").agg(best.alias("p")).select("url", "p.status", "p.html")


def article_text(pages: DataFrame, tag: str = "div", css_class: str | None = "caas-body") -> DataFrame:
    """Article text per URL, with the page's status and whether it had html.

    Pages with a status other than 200, or null or empty html, give ''.
    """
    latest = latest_pages(pages)
    usable = (F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != "")
    extract = body_udf(tag, css_class)
    return latest.select(
        "url", "status", usable.alias("usable"),
        F.coalesce(extract(F.when(usable, F.col("html"))), F.lit("")).alias("text"))

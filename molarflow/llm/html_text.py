"""Main text of web pages, by minimum-cut labelling.

A page is a list of text blocks.  A small linear classifier gives each block a
cost for being called content and one for being called boilerplate; these are
its capacities to the two terminals.  Blocks that follow each other, or lie in
the same element, are joined by smoothness edges.  The minimum cut, found by
maximum flow, is the labelling with the least total cost.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text never shows, elements that end a block, and void ones.
HIDDEN = frozenset("head script style noscript template title svg math textarea select option "
                   "button iframe object audio video canvas datalist".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt "
                   "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html "
                   "legend li main menu nav ol p pre search section summary table tbody td tfoot th "
                   "thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# A start tag that closes an open element of the same group.
IMPLIED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog fieldset search".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement adsense alert banner breadcrumb breadcrumbs consent "
    "cookie cookies copyright dialog discussion footer gdpr login masthead "
    "menu modal nav navbar navigation newsletter notice notification pager pagination popup promo "
    "promoted promotion related share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar widget".split())
# Readers write long texts too, so length says nothing for these.
READER_NAMES = frozenset("comment comments disqus replies reply respond".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TAG_START = re.compile(r"<[A-Za-z/!?]")


class _Blocks(HTMLParser):
    """Collects blocks (text, characters in links, element, parent element) and
    elements (tag, number of the outer one, what its names hint at)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.elements: list[tuple[str, int, str]] = [("", 0, "")]
        # Open elements: tag, number, hidden, and the number of the block that
        # text in them belongs to.  Pages may leave any number of them open.
        self.open: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.links, self.in_link = 0, 0

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((text, self.links, self.open[-1][1], self.open[-1][3]))
            self.parts, self.links = [], 0

    def close_to(self, at: int) -> None:
        for tag, *_ in self.open[at:]:
            self.open_tags[tag] -= 1
            self.in_link -= tag == "a"
        del self.open[at:]

    def parse_marked_section(self, i, report=1):
        # Browsers take these for comments, whatever they hold.
        return self.parse_bogus_comment(i)

    def parse_comment(self, i, report=True):
        # A comment that never ends takes the rest of the page.
        at = super().parse_comment(i, report)
        return len(self.rawdata) if at < 0 else at

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in IMPLIED and any(self.open_tags[t] for t in IMPLIED[tag]):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in IMPLIED[tag]:
                    self.close_to(at)
                    break
                if self.open[at][0] in BLOCKS:
                    break
        _, outer, hidden, block = self.open[-1]
        hint = "form" if tag == "form" else ""
        if attrs:
            given = dict(attrs)
            if "hidden" in given or given.get("aria-hidden") == "true":
                hidden = True
            names = {n.lower() for k in ("class", "id", "role") if given.get(k)
                     for n in _NAME.findall(given[k])}
            if tag in ("article", "main"):
                hint = "reader" if "comment" in names else ""
            elif tag not in ("html", "body"):
                hint = ("reader" if names & READER_NAMES else "boilerplate" if names & BOILERPLATE_NAMES
                        else hint or ("content" if names & CONTENT_NAMES else ""))
        self.in_link += tag == "a"
        self.open_tags[tag] += 1
        self.open.append((tag, len(self.elements), hidden or tag in HIDDEN,
                          len(self.elements) if tag in BLOCKS and tag != "p" else block))
        self.elements.append((tag, outer, hint))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.flush()
        if self.open_tags[tag]:
            self.close_to(next(at for at in range(len(self.open) - 1, 0, -1) if self.open[at][0] == tag))

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.parts.append(data)
            if self.in_link:
                self.links += len(data.strip())


def element_scores(page: _Blocks) -> list[float]:
    """What each element's place in the page says about its text.

    Tags like nav count in full.  Hints by name, and forms, cost less the more
    unlinked text they hold, unless the page has its main article elsewhere.
    What lies around the main article, such as a layout named after its
    sidebar or a form around the whole page, is not judged by hints at all.
    """
    n = len(page.elements)
    text, place, by_readers = [0] * n, [0.0] * n, [False] * n
    for words, links, at, _ in page.blocks:
        text[at] += len(words) - links
    for at in range(n - 1, 0, -1):
        text[page.elements[at][1]] += text[at]
    for at, (tag, outer, hint) in enumerate(page.elements):
        place[at] = place[outer]
        by_readers[at] = by_readers[outer] or hint == "reader"
        if tag in BOILERPLATE_TAGS or tag == "header" and place[at] <= 0:
            place[at] -= 8
        elif tag in ("article", "main") and place[at] >= 0:
            place[at] = 3.0
        elif hint == "content" and place[at] >= 0:
            place[at] = max(place[at], 2.0)
    main = max((at for at in range(n) if page.elements[at][0] in ("article", "main") and place[at] > 0),
               key=lambda at: (not by_readers[at], text[at]), default=0)
    around, at = {main}, main
    while at:
        at = page.elements[at][1]
        around.add(at)
    cost = [0.0] * n
    for at, (_, outer, hint) in enumerate(page.elements):
        cost[at] = cost[outer]
        if at not in around and hint not in ("", "content"):
            own = 8.0
            if hint != "reader" and (place[at] >= 3 or not main):
                own = min(6.0, max(0.0, 6.0 - 6.0 * math.log10(max(text[at], 1) / 100)))
            cost[at] = max(cost[at], own)
    return [p - c for p, c in zip(place, cost)]


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling with the least cost: a node that goes against the sign of
    its score costs the score's size, an edge between two labels its weight.

    Where a score outweighs all of a node's edges, its label is certain; the
    maximum flow runs over the other nodes.  Ties go to False.
    """
    n = len(scores)
    around = [0.0] * n
    for a, b, w in edges:
        around[a] += w
        around[b] += w
    free = [abs(s) < w for s, w in zip(scores, around)]
    label, pull = [s > 0 for s in scores], list(scores)
    if not any(free):
        return label
    graph: list[dict[int, float]] = [{} for _ in range(n + 2)]
    source, sink = n, n + 1
    for a, b, w in edges:
        if free[a] and free[b]:
            graph[a][b] = graph[a].get(b, 0.0) + w
            graph[b][a] = graph[b].get(a, 0.0) + w
        elif free[a] or free[b]:
            inner, fixed = (a, b) if free[a] else (b, a)
            pull[inner] += w if label[fixed] else -w
    for i in range(n):
        if free[i]:
            a, b = (source, i) if pull[i] > 0 else (i, sink)
            graph[a][b] = abs(pull[i])
            graph[b].setdefault(a, 0.0)
    while True:
        # Breadth first: levels for a round of shortest augmenting paths.
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, c in graph[a].items():
                if c > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            break
        left, path = {a: iter(list(graph[a])) for a in level}, [source]
        while path:
            a = path[-1]
            if a == sink:
                flow = min(graph[x][y] for x, y in zip(path, path[1:]))
                for x, y in zip(path, path[1:]):
                    graph[x][y] -= flow
                    graph[y][x] += flow
                at = next(i for i, (x, y) in enumerate(zip(path, path[1:])) if graph[x][y] <= 1e-9)
                # The edge that is full now is skipped; the one before may go on.
                del path[at + 1:]
                continue
            for b in left[a]:
                if graph[a][b] > 1e-9 and level.get(b) == level[a] + 1:
                    path.append(b)
                    break
            else:
                path.pop()
    return [i in level if free[i] else label[i] for i in range(n)]


def main_text(html: str | None) -> str:
    """The blocks labelled as content, in page order, joined by newlines."""
    page, html = _Blocks(), html or ""
    # A tag that never ends shows nothing, nor does what follows it.
    unended = _TAG_START.search(html, html.rfind(">") + 1)
    page.feed(html[:unended.start()] if unended else html)
    page.close()
    page.flush()
    places = element_scores(page)
    scores, edges, last = [], [], {}
    for i, (text, links, element, parent) in enumerate(page.blocks):
        length = len(text)
        scores.append(places[element] + math.log10(length + 1) - 1.0 - 3.0 * min(1.0, links / length))
        if i:
            edges.append((i - 1, i, 0.8 if page.blocks[i - 1][3] == parent else 0.2))
        if last.get(parent, i - 1) != i - 1:
            edges.append((last[parent], i, 0.6))
        last[parent] = i
    return "\n".join(b[0] for b, good in zip(page.blocks, minimum_cut(scores, edges)) if good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page's whole HTML.

    Text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and reader comments; white space inside a block is
    one space.  A null or empty page, or one without content, has empty text.
    An empty table gives an empty result.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                texts = [main_text(h) for h in some.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")

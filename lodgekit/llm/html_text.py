"""Main text of web pages by wrapper induction.

Pages of one host come from the same template.  Their element trees are aligned by simple tree
matching and merged into a wrapper: an element whose text is the same on every page is part of
the template, one whose text varies is a slot.  The content region is where the slots are:
from the top, the wrapper is followed down as long as a single child holds varying text.  Each
page then yields the text blocks of that region, in page order.

Elements that name themselves as menus, notices, adverts, forms or reader comments are left out
wherever they stand, because their text may well vary from page to page.  Layout elements use
the same words ("has-sidebar"), so one that holds the article, or most of the text on most
pages of its host, stays.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.common import staged
from lodgekit.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
NEVER_CONTENT = set(
    "head script style noscript template svg math canvas iframe object nav footer aside "
    "button select textarea input dialog menu".split()
)
# Words in class, id or role that say an element is not part of the article.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsored promo banner popup modal cookie "
    "cookies consent notice alert nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "footer masthead comment comments disqus respond reply replies share sharing social related "
    "recommended newsletter subscribe signup login search widget pagination".split()
)
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that side words do not apply to: their names are often made from their text.
UNNAMED = {"html", "body", *ARTICLE, *HEADINGS, *INLINE}
# An element named by a side word holds the page's content if it has over so many times the
# text that stands around it, headings aside.
OUTWEIGHS = 4
# An open element of these kinds ends where the next of its group begins.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
CLOSES_P = set(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr main menu nav ol p pre section table ul".split()
)

# Nesting beyond this is flattened, so any page can be walked.
MAX_DEPTH = 150

# Partial wrappers of one host that meet in a task at first; the rest follows in a second step.
SPREAD = 64


class Element:
    __slots__ = ("tag", "label", "side", "named", "rank", "children")

    def __init__(self, tag: str, attributes: list | None = None, in_article: bool = False):
        self.tag, self.children = tag, []
        named = " ".join(v for k, v in attributes or [] if v and k in ("class", "id", "role"))
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower()) if named else []
        self.label = ".".join([tag, *words])
        self.side = tag in NEVER_CONTENT or (tag == "header" and not in_article)
        named = not SIDE_WORDS.isdisjoint(words)
        # Whether it is left out depends on what it holds.
        self.named = not self.side and (tag == "form" or (named and tag not in UNNAMED))
        # Reader comments may be articles too, but name themselves as comments.
        self.rank = 2 if tag == "main" else int(tag == "article" and not named)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("page")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in CLOSES_P:
            self._close({"p"}, {"button", "td", "th", "li", "table", "div", "section", "article"})
        elif tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], {"ul", "ol", "dl", "table", "select"})
        element = Element(tag, attributes, any(e.tag in ARTICLE for e in self.open))
        self.root.named |= element.named
        if len(self.open) >= MAX_DEPTH and not element.side:
            # Deeper elements still break blocks, but their content joins their ancestor's.
            self.open[-1].children.append(element)
            element = Element(tag)
            element.children = self.open[-1].children
        else:
            self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set())

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` shields it."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def handle_data(self, text: str) -> None:
        self.open[-1].children.append(text)


def parse(html: str | None) -> Element:
    """The element tree of a page; broken markup gives the tree browsers would roughly build."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


class _Scope:
    """What stands below an element, up to the named elements in it, which are scopes again."""

    def __init__(self, element: Element, in_article: bool = False):
        self.element, self.in_article = element, in_article
        self.text = self.free = self.rank = 0
        self.named: list[_Scope] = []
        self._add(element, False, False)
        self.text += sum(scope.text for scope in self.named)

    def _add(self, element: Element, in_article: bool, in_heading: bool) -> None:
        for child in element.children:
            if isinstance(child, str):
                size = len(child.strip())
                self.text += size
                self.free += 0 if in_heading else size
            elif child.named:
                self.named.append(_Scope(child, in_article))
            elif not child.side:
                self.rank = max(self.rank, child.rank)
                self._add(child, in_article or child.tag in ARTICLE, in_heading or child.tag in HEADINGS)

    def best_rank(self) -> int:
        return max([self.rank, *(scope.best_rank() for scope in self.named)])


def settle(root: Element, opened: set[str] | None = None) -> dict[str, list[int]]:
    """Mark the named elements of a page that are left out.

    One stays if it holds the article and nothing outside does.  Others stay if their label is
    in ``opened``; without that, if they outweigh the text around them.  Returns for each label
    whether the page has it (1), and whether it stayed anywhere.
    """
    votes: dict[str, list[int]] = {}
    scopes = [_Scope(root)] if root.named else []
    while scopes:
        around = scopes.pop()
        heaviest = _heaviest(around) if opened is None else None
        for scope in around.named:
            label = scope.element.label
            stays = scope.best_rank() > around.rank or label == heaviest or label in (opened or ())
            scope.element.side = not stays
            vote = votes.setdefault(label, [1, 0])
            vote[1] = max(vote[1], int(stays))
            if stays:
                scopes.append(scope)
    return votes


def _heaviest(around: _Scope) -> str | None:
    """The label whose elements outweigh all text before them and around them, if any does."""
    sizes: dict[str, int] = {}
    for scope in around.named:
        if scope.in_article or not around.best_rank():
            sizes[scope.element.label] = sizes.get(scope.element.label, 0) + scope.text
    heaviest, known = None, around.free
    for label, size in sizes.items():
        if size > OUTWEIGHS * known:
            heaviest = label
        known += size
    return heaviest


def text_blocks(element: Element) -> list[str]:
    """Non-empty text blocks below an element, white space collapsed, side elements left out."""
    blocks: list[list[str]] = [[]]
    stack: list = [element]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            blocks[-1].append(item)
        elif item is None:
            blocks.append([])
        elif item is element or not item.side:
            inline = item.tag in INLINE
            if item.tag == "br":
                blocks[-1].append(" ")
            stack.extend([] if inline else [None])
            stack.extend(reversed(item.children))
            stack.extend([] if inline else [None])
    texts = (" ".join("".join(parts).split()) for parts in blocks)
    return [text for text in texts if text]


# A wrapper node: [label, text length, digest of the text or None where it varies, children].
def skeleton(element: Element) -> list:
    """A page's own wrapper: block elements that may hold content, like neighbours merged."""
    children: list[list] = []
    own: list[str] = []
    stack = element.children[::-1]
    while stack:
        child = stack.pop()
        if isinstance(child, str):
            own.append(child)
        elif child.side:
            continue
        elif child.tag in INLINE:
            stack.extend(reversed(child.children))
        else:
            node = skeleton(child)
            if children and children[-1][0] == node[0]:
                children[-1] = merged(children[-1], node)
            else:
                children.append(node)
    text = " ".join("".join(own).split())
    return [element.label, len(text), crc32(text.encode("utf-8", "surrogatepass")), children]


def matching(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: size of the largest ordered match, and the matched children."""
    if a[0] != b[0]:
        return 0, []
    left, right = a[3], b[3]
    sizes = [[matching(x, y)[0] for y in right] for x in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, row in enumerate(sizes):
        for j, size in enumerate(row):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size)
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return 1 + best[-1][-1], pairs[::-1]


def merged(a: list, b: list) -> list:
    """One wrapper for both trees: matched children merged, the others kept side by side.

    An unmatched child that repeats a label already there joins it, so a wrapper has one child
    per label and stays small however many pages it describes.
    """
    pairs = matching(a, b)[1]
    children, i, j = [], 0, 0
    for x, y in [*pairs, (len(a[3]), len(b[3]))]:
        children += [*a[3][i:x], *b[3][j:y]]
        if x < len(a[3]):
            children.append(merged(a[3][x], b[3][y]))
        i, j = x + 1, y + 1
    by_label: dict[str, list] = {}
    for child in children:
        known = by_label.get(child[0])
        by_label[child[0]] = merged(known, child) if known else child
    same = a[2] is not None and a[2] == b[2]
    return [a[0], a[1] + b[1], a[2] if same else None, list(by_label.values())]


def _varying(node: list) -> int:
    return (node[1] if node[2] is None else 0) + sum(map(_varying, node[3]))


def content_path(wrapper: list) -> list[str]:
    """Labels from the top of the wrapper down to the content region."""
    path: list[str] = []
    while True:
        slots = [child for child in wrapper[3] if _varying(child)]
        articles = [child for child in slots or wrapper[3] if child[0].split(".")[0] in ARTICLE]
        within = articles if len(articles) == 1 else slots
        holds_text = wrapper[1] and wrapper[2] is None
        in_article = any(label.split(".")[0] in ARTICLE for label in path)
        if len(within) != 1 or holds_text or not within[0][3] or in_article:
            return path
        wrapper = within[0]
        path.append(wrapper[0])


def opened_labels(wrapper: list, votes: dict[str, list[int]]) -> list[str]:
    """Labels of named elements that hold content: they mostly stayed, and their text varies."""
    varies, labels, stack = _varying(wrapper) > 0, set(), [wrapper]
    while stack:
        node = stack.pop()
        met, stayed = votes.get(node[0], (0, 0))
        if 2 * stayed > met and (_varying(node) or not varies):
            labels.add(node[0])
        stack += node[3]
    return sorted(labels)


def without(wrapper: list, labels: set[str]) -> list:
    """The wrapper without the elements of these labels."""
    return [*wrapper[:3], [without(child, labels) for child in wrapper[3] if child[0] not in labels]]


def region(root: Element, path: list[str]) -> Element:
    """The element a path leads to; where a page lacks a step, its nearest ancestor."""
    for label in path:
        nodes = [c for c in root.children if isinstance(c, Element)]
        step = [c for c in nodes if c.label == label]
        if len(step) != 1:
            return root
        root = step[0]
    return root


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``path``, where each host's pages keep their content.

    ``path`` holds the labels down to the content region, then those of the named elements that
    hold content.

    All pages count.  Tasks merge the pages they read into one small wrapper per host first,
    so even a host with most of the pages sends few rows.
    """

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for host, html in zip(batch["host"], batch["html"]):
                root = parse(html)
                votes = settle(root)
                page = [skeleton(root), votes]
                wrappers[host] = both(wrappers[host], page) if host in wrappers else page
        spread = TaskContext.get().partitionId() % SPREAD
        rows = [(host, spread, json.dumps(wrapper)) for host, wrapper in wrappers.items()]
        yield pd.DataFrame(rows, columns=["host", "spread", "wrapper"])

    def both(a: list, b: list) -> list:
        votes = dict(a[1])
        for label, (met, stayed) in b[1].items():
            known = votes.get(label, (0, 0))
            votes[label] = [known[0] + met, known[1] + stayed]
        return [merged(a[0], b[0]), votes]

    def merge(rows: pd.DataFrame) -> list:
        return reduce(both, map(json.loads, rows["wrapper"]))

    def combine(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "wrapper": [json.dumps(merge(rows))]})

    def locate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        wrapper, votes = merge(rows)
        opened = opened_labels(wrapper, votes)
        path = content_path(without(wrapper, votes.keys() - set(opened)))
        return pd.DataFrame({"host": [key[0]], "path": [[path, opened]]})

    partial = pages.select("host", "html").mapInPandas(read, "host string, spread int, wrapper string")
    combined = partial.groupBy("host", "spread").applyInPandas(combine, "host string, wrapper string")
    return combined.groupBy("host").applyInPandas(locate, "host string, path array<array<string>>")


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html``) with ``text`` in place of ``html``.

    Blocks are joined by an empty line.  Missing or empty pages have an empty text.  Pages
    without a URL share the empty host.  One row in, one row out.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))
    pages = pages.withColumn("host", host)
    wrappers = staged(host_wrappers(pages), "host-wrappers")
    others = [c for c in pages.columns if c not in ("host", "html", "text", "path")]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, (path, opened) in zip(batch["html"], batch["path"]):
                root = parse(html)
                settle(root, set(opened))
                texts.append("\n\n".join(text_blocks(region(root, list(path)))))
            yield batch[others].assign(text=texts)

    fields = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others] + ["text string"]
    joined = pages.select(*others, "host", "html").join(wrappers, "host")
    return joined.select(*others, "html", "path").mapInPandas(read, ", ".join(fields))


def html_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.char_length("text").cast("bigint"))

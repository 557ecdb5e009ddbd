"""Main text of web pages by wrapper induction.

Pages of one host are aligned by simple tree matching. A slot of the aligned trees that always holds the same text
belongs to the host's template; slots that vary hold content. Templates come from a first pass over all pages, grouped by
host and summed up by slot, and a second pass extracts each page's article without them. What names itself as page
furniture (menus, adverts, comments and the like) is left out even where it varies, unless its text shows that it holds
the article: wrappers around a whole article often have such names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator, Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import words as w
from pitchside.llm.store import Workspace

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
# Elements that are never part of an article's text.
FURNITURE = frozenset(
    "aside button canvas dialog embed fieldset footer form head iframe input menu nav noscript object option script "
    "select style svg template textarea title".split()
)
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in a class or id that hint at page furniture, and those that hint at texts beside the article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs consent cookie cookies disclaimer "
    "footer form masthead menu modal nav navbar navigation newsletter notice notices popup share sharing sidebar signup "
    "social subscribe subscription toolbar widget".split()
)
OTHER_TEXTS = frozenset(
    "comment comments disqus promo promotion recommended related replies reply respond sponsor sponsored teaser".split()
)
PLAIN, MARKED, OTHER = 0, 1, 2
# A page with fewer words than this outside other texts may have its article in one of them.
FEW_WORDS = 20
# A start tag of these closes an open paragraph; list items, cells and rows close their own kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
# A slot is template if it has one text in at least this many pages, and this share of the host's.
MIN_PAGES, MIN_SHARE = 5, 0.5
# Pages of a larger host are aligned in several groups, whose slots are then summed up.
GROUP_BYTES = 1 << 20
ROOT_SLOT = "page"
_WORD = re.compile(r"[a-z]+")
# White space by code point; the last entry stands for all higher ones.
_SPACES = np.array([chr(i).isspace() for i in range(0x3002)])


class Node:
    """An element: its children are elements and strings in page order."""

    __slots__ = ("tag", "attributes", "children", "slot", "mark", "kind", "words", "holds_article")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children, self.slot, self.mark = tag, attributes, [], "", None
        self.kind, self.words, self.holds_article = PLAIN, (0, 0, 0), False

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    @property
    def is_furniture(self) -> bool:
        return self.tag in FURNITURE or ("role" in self.attributes and (self.attributes["role"] or "").lower() in ROLES)

    @property
    def is_article(self) -> bool:
        return self.tag == "article" or self.attributes.get("itemprop") == "articleBody"

    @property
    def is_main(self) -> bool:
        return self.tag == "main" or self.attributes.get("role") == "main"


class TreeBuilder(HTMLParser):
    """Builds a tree from any HTML: unknown end tags are ignored, open elements end with their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open = [self.root]
        self.open_tags = Counter()

    def updatepos(self, i: int, j: int) -> int:
        # Nobody asks for line numbers, and counting them takes time.
        return j

    def end_from(self, i: int) -> None:
        for node in self.open[i:]:
            self.open_tags[node.tag] -= 1
        del self.open[i:]

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        ends = CLOSES.get(tag, {"p"} if tag in BLOCKS else None)
        if ends and any(self.open_tags[t] for t in ends):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in ends:
                    self.end_from(i)
                elif self.open[i].tag in BLOCKS:
                    break
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not self.open_tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.end_from(i)
                return
            if tag not in BLOCKS and self.open[i].tag in BLOCKS:
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _runs(node: Node) -> list[list[Node]]:
    """Child elements, with neighbours of one tag as one repeated slot."""
    runs: list[list[Node]] = []
    for child in node.elements():
        if runs and runs[-1][0].tag == child.tag and runs[-1][0].attributes.get("class") == child.attributes.get("class"):
            runs[-1].append(child)
        else:
            runs.append([child])
    return runs


def _matched(a: Node, b: Node) -> Generator[tuple[Node, Node], tuple, tuple]:
    """Match two trees with equal roots. Yields pairs of children to match first and is sent their results.

    A result is the size of the match, both roots, and for each matched slot its elements in both trees and its result.
    """
    left, right = _runs(a), _runs(b)
    best = [[(0, None)] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left, 1):
        for j, y in enumerate(right, 1):
            options = [(best[i - 1][j][0], None), (best[i][j - 1][0], None)]
            if x[0].tag == y[0].tag:
                inner = yield x[0], y[0]
                options.append((best[i - 1][j - 1][0] + inner[0], inner))
            best[i][j] = max(options, key=lambda o: o[0])
    slots, i, j = [], len(left), len(right)
    while i and j:
        size, inner = best[i][j]
        if inner:
            slots.append((left[i - 1][0], right[j - 1], inner))
            i, j = i - 1, j - 1
        elif size == best[i - 1][j][0]:
            i -= 1
        else:
            j -= 1
    return best[-1][-1][0] + 1, a, b, slots


def match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the largest order-preserving match of two trees with equal roots, and its pairs."""
    if a.tag != b.tag:
        return 0, []
    # Pages may nest deeper than Python calls can.
    running, result = [_matched(a, b)], None
    while running:
        try:
            inner = running[-1].send(result)
        except StopIteration as done:
            running.pop()
            result = done.value
        else:
            running.append(_matched(*inner))
            result = None
    pairs, found = [], [result]
    while found:
        _, x, y, slots = found.pop()
        pairs.append((x, y))
        for first, others, inner in slots:
            # All elements of a repeated slot share the slot of its first.
            pairs += [(first, other) for other in others[1:]]
            found.append(inner)
    return result[0], pairs


def name_slots(root: Node) -> None:
    """Name every element of a reference page by a digest of its path of tags and classes, without digits."""
    root.slot = ROOT_SLOT
    stack = [root]
    while stack:
        node = stack.pop()
        for child in node.elements():
            name = re.sub("[0-9]+", "", child.attributes.get("class") or "")
            child.slot = xxhash.xxh3_128_hexdigest(f"{node.slot}/{child.tag}.{name}".encode("utf-8", "replace"))
            stack.append(child)


def mark_texts(root: Node) -> None:
    """Give every element that has text a number for it, equal for texts that differ in white space only.

    All numbers come from running sums over the page's text, so nesting does not multiply the work.
    """
    parts: list[str] = []
    nodes: list[Node] = []
    start: list[int] = []
    end: list[int] = []
    length = 0
    stack: list[Node | str | int] = [root]
    while stack:
        at = stack.pop()
        if isinstance(at, str):
            parts.append(at)
            length += len(at)
        elif isinstance(at, int):
            end[at] = length
        else:
            stack.append(len(nodes))
            nodes.append(at)
            start.append(length)
            end.append(length)
            stack.extend(reversed(at.children))
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    space = _SPACES[np.minimum(codes, len(_SPACES) - 1)]
    # Each run of white space counts as one space.
    kept = ~space
    kept[:1] = True
    kept[1:] |= ~space[:-1]
    place = w.prefix_sums(kept)
    codes, space = np.where(space, 32, codes)[kept].astype(np.uint64), np.append(space[kept], False)
    sums = w.prefix_sums(w.mixed(codes + np.uint64(1)) * w.powers(len(codes), w.BASE))
    first, last = place[start], place[end]
    first = first + (space[first] & (first < last))
    last = last - (space[last - 1] & (first < last))
    marks = w.span_hashes(sums, first, last).view(np.int64).tolist()
    for node, mark, has_text in zip(nodes, marks, (first < last).tolist()):
        node.mark = mark if has_text else None


def _slot_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group of pages and slot: in how many pages it has text, and its least and greatest text mark.

    The pages of a group follow one another; its first page is the one that the others are aligned with.
    """
    names = ["host", "slot", "pages", "low", "high"]
    group: tuple[str, int] | None = None
    reference = Node("html", {})
    seen: dict[str, list[int]] = {}

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*((group[0], slot, *total) for slot, total in seen.items()))], names)

    for batch in batches:
        for host, part, html in zip(*(batch.column(c) for c in ("host", "part", "html"))):
            page = parse((html.as_py() or b"").decode("utf-8", "replace"))
            mark_texts(page)
            if group != (at := (host.as_py(), part.as_py())):
                if seen:
                    yield rows()
                group, reference, seen = at, page, {}
                name_slots(page)
            in_page: dict[str, tuple[int, int]] = {}
            for slot, node in match(reference, page)[1]:
                if (mark := node.mark) is not None:
                    low, high = in_page.get(slot.slot, (mark, mark))
                    in_page[slot.slot] = (min(low, mark), max(high, mark))
            for slot, (low, high) in in_page.items():
                total = seen.setdefault(slot, [0, low, high])
                total[:] = total[0] + 1, min(total[1], low), max(total[2], high)
    if seen:
        yield rows()


def grouped_by_host(space: Workspace, pages: DataFrame) -> DataFrame:
    """``host, part, html`` with the pages of a host side by side, in groups of about ``GROUP_BYTES`` each.

    Groups and their order depend on the pages alone, not on how they were partitioned.
    """
    size = F.sum(F.coalesce(F.length("html"), F.lit(0)))
    large = space.saved(pages.groupBy("host").agg(F.ceil(size / GROUP_BYTES).alias("parts")).where("parts > 1"))
    digest = F.xxhash64("html")
    part = F.pmod(digest, F.coalesce("parts", F.lit(1)))
    parted = pages.join(large, "host", "left").select("host", part.alias("part"), digest.alias("digest"), "html")
    # Equal pages share a digest, so the first page of a group is always the same.
    return parted.repartition("host", "part").sortWithinPartitions("host", "part", "digest").select("host", "part", "html")


def induce_templates(space: Workspace, pages: DataFrame) -> DataFrame:
    """``host, template``: for each host the marks of the texts that its slots always hold.

    A host whose pages are all alike, or that has under ``MIN_PAGES`` pages, has no template.
    """
    slots = (
        grouped_by_host(space, pages).mapInArrow(_slot_texts, "host string, slot string, pages long, low long, high long")
        .groupBy("host", "slot")
        .agg(F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high"))
    )
    slots = space.saved(slots)
    # The root slot is the whole page: it counts the host's pages and tells whether they differ.
    whole = slots.where(F.col("slot") == ROOT_SLOT).where("low < high").select("host", F.col("pages").alias("of"))
    fixed = slots.where(f"low = high and pages >= {MIN_PAGES}").join(whole, "host").where(F.col("pages") >= MIN_SHARE * F.col("of"))
    return space.saved(fixed.groupBy("host").agg(F.collect_set("low").alias("template")))


def _named_kind(node: Node) -> int:
    """What the class and id of an element hint at."""
    if not node.attributes or node.tag in ("html", "body") or node.is_article or node.is_main:
        return PLAIN
    names = _WORD.findall(f"{node.attributes.get('class') or ''} {node.attributes.get('id') or ''}".lower())
    return PLAIN if not names else MARKED if not MARKS.isdisjoint(names) else OTHER if not OTHER_TEXTS.isdisjoint(names) else PLAIN


def weigh(root: Node, template: frozenset[int]) -> None:
    """Set each element's kind, its words by kind (without links, furniture and template) and whether it holds an article."""
    nodes = [root]
    for node in nodes:
        nodes.extend(node.elements())
    for node in reversed(nodes):
        node.kind = _named_kind(node)
        if node.is_furniture or (node.mark in template and node.tag in BLOCKS):
            continue
        words = [0, 0, 0]
        for child in node.children:
            if isinstance(child, str):
                words[PLAIN] += len(child.split())
            else:
                for kind, count in enumerate(child.words):
                    words[max(kind, child.kind)] += count
                if child.kind != OTHER:
                    node.holds_article |= child.is_article or child.is_main or child.holds_article
        if node.tag != "a":
            node.words = tuple(words)


def _belongs(child: Node, around: tuple[int, int, int]) -> bool:
    """Whether an element is part of the article that has ``around`` words by kind, for all its name may say."""
    if child.kind == PLAIN:
        return True
    plain, marked, other = around
    in_other = other > plain + marked and plain + marked < FEW_WORDS
    if child.kind == OTHER:
        return in_other
    return child.holds_article or (marked > plain and not in_other and sum(child.words) > 0)


def _articles(root: Node) -> list[Node]:
    """The outermost article elements; else the main elements; else the whole page.

    Those in marked elements count if they have more words than those outside, or than the page's plain text if there are
    none outside.
    """
    for is_wanted in (lambda n: n.is_article, lambda n: n.is_main):
        found, stack = [], [(root, PLAIN)]
        while stack:
            node, kind = stack.pop()
            if node.is_furniture:
                continue
            kind = max(kind, node.kind)
            if is_wanted(node):
                found.append((kind, node))
            elif kind != OTHER:
                stack.extend((child, kind) for child in reversed(node.elements()))
        plain = [node for kind, node in found if kind == PLAIN]
        outside = sum(sum(n.words) for n in plain) if plain else root.words[PLAIN]
        if sum(sum(n.words) for kind, n in found if kind == MARKED) > outside:
            return [node for _, node in found]
        if plain:
            return plain
    return [root]


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The article's text blocks in page order, joined by blank lines; ``template`` holds marks of texts to skip."""
    blocks: list[str] = []
    held: list[str] = []

    def end_block() -> None:
        if text := " ".join("".join(held).split()):
            blocks.append(text)
        held.clear()

    root = parse(html)
    if template:
        mark_texts(root)
    weigh(root, template)
    for article in _articles(root):
        # Each entry comes with the words around it; None stands for the end of a block.
        stack: list[tuple[Node | str | None, tuple[int, int, int]]] = [(None, article.words)]
        stack.extend((c, article.words) for c in reversed(article.children))
        while stack:
            child, around = stack.pop()
            if child is None:
                end_block()
                continue
            if isinstance(child, str):
                held.append(child)
                continue
            if child.tag == "br":
                held.append(" ")
                continue
            is_block = child.tag in BLOCKS
            if is_block:
                end_block()
            # Only whole blocks are template: a word that every page stresses belongs to its sentence.
            if child.is_furniture or not _belongs(child, around) or (is_block and child.mark in template):
                continue
            if is_block:
                stack.append((None, around))
            # What lies in a named element is judged by what else is in that element.
            inner = around if child.kind == PLAIN else child.words
            stack.extend((c, inner) for c in reversed(child.children))
    return "\n\n".join(blocks)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in w.slices(batches, "html"):
        columns = (batch.column(c).to_pylist() for c in ("html", "template"))
        texts = [main_text((h or b"").decode("utf-8", "replace"), frozenset(t or ())) for h, t in zip(*columns)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded and white space inside a block becomes one space. Null and empty pages, and pages
    without an article, have an empty text. Pages without a host in their URL share one template. Repeated rows get
    equal answers.
    """
    space = Workspace(spark, "main-text")
    host = F.lower(F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))
    plain = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        host.alias("host"),
        F.col("html").cast("binary").alias("html"),
    )
    templates = induce_templates(space, plain.select("host", "html"))
    return (
        plain.join(templates, "host", "left")
        .select("page_id", "url", "html", "template")
        .mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
    )

"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks.  What a block's surroundings, links and length
say about it becomes the capacity of its edge to the content side or to the
boilerplate side.  Blocks that follow each other and blocks of one parent are
joined by edges as well, so a short paragraph goes with the long ones around it.
The minimum cut is the labelling that contradicts the least evidence.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmill.llm.batches import map_columns

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("head title script style noscript template svg math iframe object canvas audio video "
                   "select textarea button".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt "
                   "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main "
                   "menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Blocks that hold text alone and belong to the element around them.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre summary".split())
#: Elements that may stand in a head; any other, and text, ends a head that was left open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Open elements that a new one of the same kind ends, if no other block lies between but these.
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}
LOOSE = frozenset("address div p".split())
#: Evidence of element names, for content if positive.
ELEMENTS = {"article": 4.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0,
            "menu": -12.0, "dialog": -12.0, "search": -12.0}
#: Words in class, id and role that mark boilerplate, by how they begin or as a whole.
BOILERPLATE_WORD = re.compile(
    r"(advert|sponsor|promo|banner|cookie|consent|comment|disqus|repl(y|ies)|sidebar|menu|navig|breadcrumb|foot|"
    r"masthead|notice|newsletter|subscri|share|sharing|social|related|widget|popup|modal|pagina|login|signup).*|"
    r"ads?|nav|header|alert|gdpr|toolbar|complementary|contentinfo|search")
#: Those of them that also name wrappers of an article, such as its share of a page or its header image.
VAGUE_WORD = re.compile(r"shar(e|ing)|social|header|banner|widget|related|search")
#: Words in class, id and role that mark content.
CONTENT_WORD = re.compile(r"article.*|content|main|post|entry|story|prose")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: What a boilerplate word in an element's name counts.
NAMED = 12.0
#: Cost of parting a block from the one before it, and from the one before it under the same parent.
NEXT_EDGE, SIBLING_EDGE = 1.0, 0.5


@dataclass
class Block:
    text: str
    evidence: float  # for content if positive
    parent: int
    vague: tuple[int, ...] = ()  # elements around it that count as boilerplate for a vague word alone


class _Reader(HTMLParser):
    """Cuts a page into blocks and sums up the evidence of the elements around each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements: name, evidence so far, number, whether hidden, whether a link.
        self.open = [("", 0.0, 0, False, False)]
        self.words = [0.0]  # for each open element, the part of its evidence that comes from class words
        self.names = Counter()  # of the open elements, so that an end tag without a start costs nothing
        self.vague: list[int] = []
        self.elements, self.parts, self.linked, self.kind = 0, [], 0, ""

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            evidence = self.container[1]
            size = len(text)
            evidence += min(size / 80, 2.5) - 1.0 - 4.0 * min(1.0, self.linked / size)
            evidence += 0.5 * (self.kind in ("p", "h1", "h2", "h3", "blockquote", "pre"))
            self.blocks.append(Block(text, evidence, self.parent, tuple(self.vague)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.close_open("head")
        if tag == "br":
            self.parts.append("\n")
        if tag in BLOCKS:
            self.end_block()
            self.close_nearest(("p",), frozenset())  # no block lies inside a paragraph
            if tag in ITEMS:
                self.close_nearest(ITEMS[tag], LOOSE)
        if tag in VOID:
            return
        _, evidence, _, hidden, link = self.open[-1]
        from_words = self.words[-1]
        # What a wrapper is called says little about the content it holds; articles in an article may be comments.
        if tag in ("article", "main") and not self.names["article"] + self.names["main"]:
            evidence, from_words = evidence - from_words, 0.0
        if tag == "header":  # the head of an article may hold its title; the head of a page does not
            evidence -= 1.0 if self.names["article"] else 12.0
        evidence += ELEMENTS.get(tag, 0.0)
        before = evidence
        words = {w.lower() for k, v in attrs if v and k in ("class", "id", "role") for w in _WORDS.findall(v)}
        self.elements += 1
        if words and tag not in ("html", "body"):
            marks = [w for w in words if BOILERPLATE_WORD.fullmatch(w)]
            vague, content = all(map(VAGUE_WORD.fullmatch, marks)), any(map(CONTENT_WORD.fullmatch, words))
            if marks and not (vague and content):
                evidence -= NAMED
                if vague:
                    self.vague.append(self.elements)
            elif content and not marks:
                evidence += 2.0
        self.words.append(from_words + evidence - before)
        self.names[tag] += 1
        self.open.append((tag, evidence, self.elements, hidden or tag in HIDDEN, link or tag == "a"))
        if tag in BLOCKS:
            self.kind = tag

    def close_from(self, i: int) -> None:
        """Close the open element ``i`` and all inside it."""
        for element in self.open[i:]:
            self.names[element[0]] -= 1
        while self.vague and self.vague[-1] >= self.open[i][2]:
            self.vague.pop()
        del self.open[i:], self.words[i:]

    def close_open(self, tag: str) -> None:
        if self.names[tag]:
            self.close_from(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag))

    def close_nearest(self, tags: tuple[str, ...], through: frozenset) -> None:
        """Close the innermost open element of ``tags``, unless a block not in ``through`` lies between."""
        if any(self.names[tag] for tag in tags):
            for i in range(len(self.open) - 1, 0, -1):
                name = self.open[i][0]
                if name in tags:
                    return self.close_from(i)
                if name in BLOCKS and name not in through:
                    return None

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        self.close_open(tag)

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self.close_open("head")
        _, _, _, hidden, link = self.open[-1]
        if hidden:
            return
        if not self.parts:
            # The innermost element that forms a block is the container.
            around = (e for e in reversed(self.open) if e[0] in BLOCKS or not e[0])
            self.container = next(around)
            # Paragraphs, headings and items of one element are siblings.
            self.parent = next(around, self.container)[2] if self.container[0] in LEAVES else self.container[2]
        self.parts.append(data)
        if link:
            self.linked += len(data.strip())


def read_blocks(html: str) -> list[Block]:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return _without_vague_names(reader.blocks)


def _without_vague_names(blocks: list[Block]) -> list[Block]:
    """Takes back what a vague name says about an element that holds most of the page's text."""
    sizes = Counter()
    for block in blocks:
        for element in block.vague:
            sizes[element] += len(block.text)
    half = sum(len(b.text) for b in blocks) / 2
    for block in blocks:
        block.evidence += NAMED * sum(sizes[element] > half for element in block.vague)
    return blocks


def min_cut(evidence: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes lie on the content side of the minimum cut.

    A node whose own evidence outweighs all its edges has a certain side; its
    edges then count as evidence for its neighbours.  Maximum flow is needed
    only between the nodes that are left.
    """
    near: list[dict[int, float]] = [{} for _ in evidence]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    own, side = list(evidence), [None] * len(evidence)
    todo = deque(range(len(own)))
    while todo:
        i = todo.popleft()
        if side[i] is None and abs(own[i]) >= sum(near[i].values()):
            side[i] = own[i] > 0
            for j, weight in near[i].items():
                own[j] += weight if side[i] else -weight
                del near[j][i]
                todo.append(j)
            near[i] = {}
    rest = [i for i, s in enumerate(side) if s is None]
    if rest:
        inside = _reached_after_max_flow(rest, own, near)
        for i in rest:
            side[i] = i in inside
    return side


def _reached_after_max_flow(nodes: list[int], own: list[float], near: list[dict[int, float]]) -> set:
    """The nodes that the content terminal still reaches once the flow is greatest (Dinic's algorithm)."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in nodes}
    room[source], room[sink] = {}, {}
    for i in nodes:
        a, b = (source, i) if own[i] > 0 else (i, sink)
        room[a][b], room[b][a] = abs(own[i]), 0.0
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, r in room[a].items():
                if r > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return set(level)
        untried = {a: iter(list(room[a])) for a in level}
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[a][b] for a, b in steps)
                for a, b in steps:
                    room[a][b] -= flow
                    room[b][a] += flow
                # Go on from before the first edge that is now full.
                full = next(i for i, (a, b) in enumerate(steps) if room[a][b] <= 1e-9)
                untried[path[full]] = iter(list(room[path[full]]))
                del path[full + 1:]
                continue
            b = next((b for b in untried[a] if room[a][b] > 1e-9 and level.get(b) == level[a] + 1), None)
            if b is None:
                path.pop()
                level[a] = -1
            else:
                path.append(b)


def main_text(html: str | None) -> str:
    """The page's content blocks in order, one a line; empty for null, empty and textless pages."""
    blocks = read_blocks(html) if html else []
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT_EDGE
        if block.parent in last:
            pair = last[block.parent], i
            edges[pair] = edges.get(pair, 0.0) + SIBLING_EDGE
        last[block.parent] = i
    side = min_cut([b.evidence for b in blocks], edges)
    return "\n".join(b.text for b, content in zip(blocks, side) if content)


def extract_texts(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The ``keep`` columns of every row and ``text``, the main text of its whole page.

    Null and empty pages have an empty text; repeated rows each give their own.
    """
    def make():
        return lambda html, *others: (*others, [main_text(h) for h in html.to_pylist()])

    kept = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in keep)
    return map_columns(pages, [html_col, *keep], f"{kept}text string", make)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract_texts(spark.read.parquet(f"{root}/pages.parquet"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))

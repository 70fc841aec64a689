"""The main text of web pages, found with a wrapper induced for each layout of a host.

Pages of one host come from a few templates, told apart by where their
containers stand. A bounded sample of each layout's pages is parsed and their
trees are aligned by simple tree matching. Nodes with the same
text on all sampled pages are the template, nodes whose text varies are slots,
and the element that holds the slots of the article is where every page of the
host keeps its content. Menus and adverts vary too, so elements that HTML marks
as such are never content, nor are small ones with a class name that says so. A
host with a single page, or a page built differently, falls back on the article
or main element, and then on the whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgate.llm.columns import free_name, stored

#: Pages of a layout that its wrapper is induced from.
SAMPLE_PAGES = 12

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z|[^<]+|<",
    re.S,
)
ATTRIBUTE = re.compile(r"([a-zA-Z-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dd dt figcaption b i em strong a code".split())
#: Elements whose places make up a page's layout.
CONTAINERS = frozenset("html body main article section div".split())
#: An element of these ends an open element of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_PARAGRAPH = frozenset(["p"])
NEVER_CONTENT = RAW | frozenset("head nav aside footer form button select svg dialog menu object canvas".split())
#: Words in class names, ids and roles of reader comments.
READERS = frozenset("comment comments commentlist commentform disqus respond replies reply".split())
#: The same for other elements that aren't part of an article, unless they hold most of it.
MARKED = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice alert popup modal overlay newsletter subscribe subscription signup login search share sharing social "
    "sidebar related recommended breadcrumb breadcrumbs menu nav navbar navigation "
    "footer masthead toolbar pagination pager complementary contentinfo".split()
)
#: Elements below this depth are aligned as one text; the page's text is taken from any depth.
DEEPEST = 60
#: What a piece of text is: part of the article, constant on a layout's pages, or inside an inline element with a marked class.
PLAIN, TEMPLATE, ASIDE = range(3)


@dataclass(eq=False, slots=True)
class Node:
    tag: str
    marks: frozenset[str] = frozenset()
    parts: list = field(default_factory=list)
    hidden: bool = False
    #: Whether an article or main element is inside.
    holds_article: bool = False
    #: Characters of text and first-level headings inside, without what is never content; headers add no text.
    size: int = 0
    titles: int = 0
    boilerplate: bool = False

    @property
    def children(self) -> list[Node]:
        return [part for part in self.parts if isinstance(part, Node)]


@lru_cache(10_000)
def _marks(attributes: str) -> tuple[frozenset[str], bool]:
    """Words of the class, id and role, and whether the element is hidden."""
    values = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)}
    marks = re.findall("[a-z0-9]+", " ".join(values.get(name, "") for name in ("class", "id", "role")))
    style = values.get("style", "").replace(" ", "")
    hidden = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in style
    return frozenset(marks), hidden


def parse(page: str) -> Node:
    """The page as a tree, with the closing tags that HTML allows to leave out. An unfinished tag at the end is dropped."""
    root = Node("")
    stack, placed, at = [root], [], 0
    is_open: Counter[str] = Counter()

    def close(depth: int) -> None:
        for node in stack[depth:]:
            is_open[node.tag] -= 1
        del stack[depth:]

    while at < len(page):
        m = TOKEN.match(page, at)
        start, at = at, m.end()
        end_mark, tag, attributes = m.groups()
        if tag is None:
            if page[start] != "<" or at == start + 1:
                stack[-1].parts.append(m[0])
                stack[-1].size += len(m[0].strip())
            continue
        tag = tag.lower()
        if end_mark:
            if is_open[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        else:
            ends = SIBLINGS.get(tag, ENDS_PARAGRAPH if tag in BLOCKS else ())
            if ends and any(is_open[end] for end in ends):
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag in ends:
                        close(i)
                        break
                    if stack[i].tag in BLOCKS:
                        break
            marks, hidden = _marks(attributes) if attributes else (frozenset(), False)
            node = Node(tag, marks, hidden=hidden)
            stack[-1].parts.append(node)
            placed.append((node, stack[-1]))
            if tag in ("article", "main") and not node.marks & READERS:
                if not (root.holds_article and any(above.marks & READERS for above in stack)):
                    for above in stack:
                        above.holds_article = True
            if tag in RAW:
                end = re.compile(f"</{tag}", re.I).search(page, at)
                at = end.start() if end else len(page)
            if tag not in VOID and not attributes.endswith("/"):
                stack.append(node)
                is_open[tag] += 1
    _mark_boilerplate(root, placed)
    return root


def _mark_boilerplate(root: Node, placed: list[tuple[Node, Node]]) -> None:
    """Set `boilerplate` on the nodes `placed` under their parents, which are listed in page order.

    Class names only tell what a small part of the page is: an element that
    holds most of the article, or most of a page without one, is content
    whatever it is called. Inline elements are judged with the sentence they
    stand in. A page's first header is the site's if it stands directly in the
    body, has no heading, or leaves the page's title to others.
    """
    for node, parent in reversed(placed):
        node.titles += node.tag == "h1"
        if node.tag not in NEVER_CONTENT and not node.hidden and not (node.marks & READERS and not node.titles):
            parent.size += node.size if node.tag != "header" else 0
            parent.titles += node.titles
    articles = {id(root): None if root.holds_article else root}
    headers = 0
    for node, parent in placed:
        article = articles[id(parent)]
        articles[id(node)] = node if node.tag in ("article", "main") and article in (None, root) else article
        headers += node.tag == "header"
        if node.tag in NEVER_CONTENT or node.hidden:
            node.boilerplate = True
        elif node.holds_article or node.tag not in BLOCKS or node.tag in ("body", "main"):
            continue
        elif node.marks & READERS:
            node.boilerplate = not node.titles
        elif node.tag == "header" and headers == 1 and article in (None, root):
            headed = node.titles or any(child.tag == "h2" for child in node.children)
            node.boilerplate = parent.tag in ("", "html", "body") or not headed or root.titles > node.titles
        elif node.marks & MARKED:
            node.boilerplate = article is None or 2 * node.size <= article.size


def layout(page: str | None) -> str:
    """The paths of all containers that can hold content; equal for pages of one layout."""
    paths, todo = set(), [(parse(page or ""), "", 0)]
    while todo:
        node, path, depth = todo.pop()
        for child in node.children if depth < DEEPEST else ():
            if child.tag in CONTAINERS and not child.boilerplate:
                paths.add(f"{path}/{child.tag}")
                todo.append((child, f"{path}/{child.tag}", depth + 1))
    return " ".join(sorted(paths))


def _text(parts: Iterable[str]) -> str:
    return " ".join(html.unescape("".join(parts)).split())


def _own_text(node: Node) -> str:
    """What a node holds outside its children."""
    return _text(part if isinstance(part, str) else " " for part in node.parts)


@dataclass(eq=False, slots=True)
class Shape:
    """A node for alignment: siblings of one kind are one node, `texts` are what each holds outside its children."""

    path: str
    tag: str
    texts: set[str]
    children: list[Shape]

    def walk(self) -> Iterator[Shape]:
        todo = [self]
        while todo:
            node = todo.pop()
            yield node
            todo.extend(reversed(node.children))


def shape(nodes: list[Node], path: str = "", depth: int = 0) -> Shape:
    tag = nodes[0].tag
    path = f"{path}/{tag}" if path or tag else ""
    if depth == DEEPEST:
        return Shape(path, tag, {text for node in nodes for text, _ in _blocks(node, "", frozenset())}, [])
    kinds: dict[tuple, list[Node]] = {}
    for child in (c for node in nodes for c in node.children if not c.boilerplate):
        kinds.setdefault((child.tag, frozenset(mark for mark in child.marks if mark.isalpha())), []).append(child)
    texts = {text for node in nodes if (text := _own_text(node))}
    return Shape(path, tag, texts, [shape(kind, path, depth + 1) for kind in kinds.values()])


Scores = dict[tuple[int, int], int]


def _matched(a: Shape, b: Shape, scores: Scores) -> int:
    """How many nodes the largest order-preserving match of two trees has, if its roots match."""
    if a.tag != b.tag:
        return 0
    if (id(a), id(b)) not in scores:
        scores[id(a), id(b)] = 1 + _best(a, b, scores)[-1][-1]
    return scores[id(a), id(b)]


def _best(a: Shape, b: Shape, scores: Scores) -> list[list[int]]:
    """The most nodes matched between the first i children of `a` and the first j of `b`."""
    best = [[0] * (len(b.children) + 1)]
    for left in a.children:
        above, row = best[-1], [0]
        for j, right in enumerate(b.children):
            row.append(max(above[j + 1], row[j], above[j] + _matched(left, right, scores)))
        best.append(row)
    return best


def align(a: Shape, b: Shape) -> list[tuple[Shape, Shape]]:
    """Simple tree matching: the pairs of the largest order-preserving match of two trees whose roots match."""
    scores: Scores = {}
    pairs, todo = [], [(a, b)] if a.tag == b.tag else []
    while todo:
        a, b = todo.pop()
        pairs.append((a, b))
        best = _best(a, b, scores)
        i, j = len(a.children), len(b.children)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((a.children[i], b.children[j]))
    return pairs


def induce(pages: list[str]) -> tuple[str, list[str]]:
    """A layout's wrapper: the path of its content, and the template texts inside it as `path text`."""
    shapes = [shape([parse(page)]) for page in dict.fromkeys(pages)]
    reference, others = shapes[0], shapes[1:]
    varying: Counter[int] = Counter()
    constant: dict[int, set[str]] | None = None
    for other in others:
        pairs = [(a, b) for a, b in align(reference, other) if a.texts or b.texts]
        for a, b in pairs:
            changed = max(sum(map(len, a.texts - b.texts)), sum(map(len, b.texts - a.texts)))
            varying[id(a)] = max(varying[id(a)], changed)
        if 2 * sum(a.texts == b.texts for a, b in pairs) <= len(pairs):
            same = {id(a): a.texts & b.texts for a, b in pairs}
            constant = same if constant is None else {key: texts & same.get(key, set()) for key, texts in constant.items()}

    slots: dict[int, int] = {}
    for node in reversed([*reference.walk()]):
        slots[id(node)] = varying[id(node)] + sum(slots[id(child)] for child in node.children)
    at, total = reference, slots[id(reference)]
    while total and at.tag not in ("article", "main"):
        inner = max(at.children, key=lambda child: slots[id(child)], default=None)
        outside = (x for c in at.children if c is not inner for x in c.walk())
        headed = any(x.tag in ("h1", "h2") and varying[id(x)] for x in outside)
        if inner is None or inner.tag in PROSE or headed or slots[id(inner)] < 0.9 * total:
            break
        at = inner
    if not total:
        return "", []
    template = [f"{x.path} {text}" for x in at.walk() if x.tag not in PROSE for text in sorted((constant or {}).get(id(x), ()))]
    return at.path, template


def _outermost(tree: Node, wanted: Callable[[Node, str], bool], within: str | None = None) -> list[Node]:
    """The outermost nodes that are `wanted` by themselves and their path, in page order, outside boilerplate.

    With `within`, only its ancestors are searched.
    """
    found, todo = [], [(tree, "")]
    while todo:
        node, path = todo.pop()
        if wanted(node, path):
            found.append(node)
        elif within is None or within.startswith(path):
            deeper = [(child, f"{path}/{child.tag}" if within is not None else "") for child in node.children if not child.boilerplate]
            todo.extend(reversed(deeper))
    return found


def _blocks(root: Node, path: str, template: frozenset[str]) -> list[tuple[str, int]]:
    """The texts of the blocks under `root`, each with what the most telling of its pieces is."""
    blocks: list[tuple[str, int]] = []
    pieces: list[tuple[str, int]] = []

    def end_block() -> None:
        if text := _text(piece for piece, _ in pieces):
            blocks.append((text, min(kind for piece, kind in pieces if piece.strip())))
        pieces.clear()

    def inside(node: Node, path: str, kind: int) -> list[tuple]:
        if kind != ASIDE:
            kind = TEMPLATE if template and f"{path} {_own_text(node)}" in template else PLAIN
        return [(part, path, kind) for part in reversed(node.parts)]

    todo = inside(root, path, PLAIN)
    while todo:
        part, path, kind = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            pieces.append((part, kind))
        elif not part.boilerplate:
            deeper = f"{path}/{part.tag}" if template else ""
            if part.tag in BLOCKS:
                end_block()
                todo.append((None, path, kind))
            else:
                kind = ASIDE if part.marks & (MARKED | READERS) else kind
                if part.tag in ("br", "td", "th"):
                    pieces.append((" ", kind))
                    todo.append((" ", path, kind))
            todo.extend(inside(part, deeper, kind))
    end_block()
    return blocks


def _article(root: Node, path: str, template: frozenset[str]) -> list[str]:
    """The lines of `root` without blocks that are links to share, menus and the like alone.

    Template text before the first and after the last line that varies belongs
    to the site; between them it belongs to the article, as does all text of
    an article element.
    """
    lines = [(text, kind) for text, kind in _blocks(root, path, template) if kind != ASIDE]
    if root.tag != "article":
        plain = [i for i, (_, kind) in enumerate(lines) if kind == PLAIN]
        lines = lines[plain[0] : plain[-1] + 1] if plain else []
    return [text for text, _ in lines]


def extract(page: str | None, content: str | None = None, template: list[str] | None = None) -> str:
    """The blocks of a page's main text, one a line."""
    tree = parse(page or "")
    known = frozenset(template if template is not None else ())
    places = [
        lambda: _outermost(tree, lambda _, path: path == content, content) if content else [],
        lambda: _outermost(tree, lambda node, _: node.tag in ("article", "main")),
        lambda: [tree],
    ]
    for place in places:
        if lines := [line for root in place() for line in _article(root, content or "", known)]:
            return "\n".join(lines)
    return ""


def induce_wrappers(pages: DataFrame, host: str, page_id: str = "page_id", page: str = "html") -> DataFrame:
    """(host, content, template) for every host, from at most SAMPLE_PAGES of its pages."""
    slot = F.pmod(F.xxhash64(page_id), F.lit(SAMPLE_PAGES))
    chosen = pages.where(F.col(host) != "").groupBy(host, slot.alias("slot")).agg(F.min(page_id).alias(page_id))
    chosen = stored(chosen.select(page_id), "sampled-pages")

    def wrapper(group: pd.DataFrame) -> pd.DataFrame:
        content, template = induce([p or "" for p in group.sort_values(page_id)[page]])
        return pd.DataFrame({host: [group[host].iloc[0]], "content": [content], "template": [template]})

    sample = pages.select(host, page_id, page).join(chosen, page_id)
    return sample.groupBy(host).applyInPandas(wrapper, f"`{host}` string, content string, template array<string>")


def with_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """`pages` with a column `text`: the main text of the whole page, empty if there is none or the page is null.

    Hosts are taken from the urls; pages without one have no wrapper. Others use
    the wrapper of the pages of their host that have the same layout. Repeated
    rows stay, and an existing column `text` is replaced.
    """
    host = free_name([*pages.columns, "content", "template"], "host")
    hosted = pages.withColumn(host, F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://([^/:?#]+)", 1)))

    @F.pandas_udf("string")
    def layouts(texts: pd.Series) -> pd.Series:
        return pd.Series([layout(text) for text in texts], dtype=object)

    hosted = hosted.withColumn(host, F.when(F.col(host) != "", F.concat_ws(" ", host, F.md5(layouts(page)))))
    wrappers = stored(induce_wrappers(hosted, host, page_id, page), "wrappers")
    wrapper = free_name(hosted.columns, "wrapper")
    wrappers = wrappers.select(host, F.struct("content", "template").alias(wrapper))

    @F.pandas_udf("string")
    def main_text(texts: pd.Series, wraps: pd.DataFrame) -> pd.Series:
        return pd.Series([extract(*row) for row in zip(texts, wraps["content"], wraps["template"])], dtype=object)

    joined = hosted.join(wrappers, host, "left")
    names = [name for name in pages.columns if name != "text"]
    return joined.select(*names, main_text(F.col(page), F.col(wrapper)).alias("text"))

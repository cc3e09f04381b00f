"""Main text of web pages, with a wrapper inferred for each host.

A host's pages are aligned one after another into one regular expression without
unions: what only some pages have is optional, neighbours of the same shape are one
repeated group, and texts that differ are slots.  What stays constant, and groups of
nothing but links, belong to the template.  The article is where most of the differing
text lies; blocks that nearly all pages have around it, with little text, go even if
their text differs.  Names of elements are only a hint, and only on blocks that don't
hold most of a page's text.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saletide.llm.batches import text_slices
from saletide.llm.components import broadcast_if_small
from saletide.session import materialize_table
from saletide.sources.tables import read_table

# A text is template if so many different pages have its place and nearly all of them agree on it.
LEAST_PAGES = 5
AGREEING = 0.8
# A place with this share of the differing text of the element around it holds the article,
MAIN_SHARE = 0.6
# and a block beside it surrounds the article if it holds no more than this share of the article's text.
LITTLE = 0.1
# Longer texts are held in wrappers by their digest.
LONG_TEXT = 64
# Groups in which a host's partial wrappers are merged before the last step.
MERGES = 64

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*(?:>|\Z)|<(?=/?[a-z])[^>]*\Z""", re.I | re.S | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# Elements that have no content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that only format text inside a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements that end when the next of their kind begins.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
            "option": {"option"}}
# Elements that a page's head may hold; any other one, or text, ends it.
IN_HEAD = {"head", "title", "base", "link", "meta", "script", "style", "noscript", "template"}
# Elements nested more deeply count as part of the one at this depth.
MOST_NESTED = 100
# Elements of what surrounds an article, and names (classes, ids, roles) that hint at it.
ASIDE = {"nav", "aside", "footer", "head", "button", "select", "menu", "dialog"}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "promotion", "nav", "navbar",
               "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "contentinfo", "complementary", "comment", "comments",
               "respond", "replies", "cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "share",
               "sharing", "social", "related", "widget", "login", "search", "toolbar", "pagination", "pager"}
# Elements that no hint removes; their names say something about the page, not about the element.
ARTICLES = {"article", "main"}
KEPT = {"html", "body"} | ARTICLES
# Blocks of text, which belong to the article they stand beside.
PROSE = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "blockquote", "pre", "figure", "table", "dl"}
# Beside an article, a block with a hint and fewer characters is removed even if the article is shorter.
SMALL = 300


@dataclass
class Node:
    """An element, or a text if it has one; in a wrapper also how it varies over the pages."""
    kind: str
    children: list[Node] = field(default_factory=list)
    text: str | None = None
    # On how many pages it is nothing but links.
    linked: int = 0
    aside: bool = False
    hint: bool = False
    pages: int = 1
    # How many more pages have this text than have others, at least.
    votes: int = 1
    # Characters of a text, over all pages.
    size: int = 0
    optional: bool = False
    repeated: bool = False


def parse(page: str) -> Node:
    """The page as a tree of blocks; each text has its references decoded and its white space joined."""
    root = Node("page")
    stack, words, links, deeper, at, in_head = [root], [], 0, 0, 0, False

    def flush() -> None:
        text = " ".join(html.unescape("".join(part for part, _ in words)).split())
        if text:
            stack[-1].children.append(Node("#text", text=text, linked=int(all(linked or not part.strip() for part, linked in words))))
        words.clear()

    def leave_head() -> None:
        nonlocal in_head
        in_head, head = False, next((i for i, n in enumerate(stack) if n.kind.split(".")[0] == "head"), None)
        if head:
            flush()
            del stack[head:]

    for token in TOKEN.finditer(page):
        if in_head and stack[-1].kind.split(".")[0] in ("head", "html") and page[at:token.start()].strip():
            leave_head()
        words.append((page[at:token.start()], links > 0))
        at = token.end()
        name = (token[3] or "").lower()
        if in_head and name and not token[2] and name not in IN_HEAD:
            leave_head()
        in_head = in_head or name == "head" and not token[2]
        if not name:
            continue
        if name == "a":
            links = max(0, links + (-1 if token[2] else 1))
        names = {w for m in NAMES.finditer(token[4]) for w in re.split(r"[^a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", m[1] or m[2] or m[3] or "").lower())} if token[4] else set()
        aside = name in ASIDE
        hint = name not in KEPT and (name == "form" or bool(names & ASIDE_NAMES) or bool(token[4] and HIDDEN.search(token[4])))
        if name in ("br", "hr", "wbr", "img"):
            words.append((" " if name != "wbr" else "", True))
            if name == "hr":
                flush()
        elif name in VOID or name in INLINE and not hint and all(n.kind.split(".")[0] != name for n in stack[1:]):
            continue
        elif token[2] and deeper:
            deeper -= 1
            flush()
        elif token[2]:
            open_ = [i for i, n in enumerate(stack) if i and n.kind.split(".")[0] == name]
            if open_ or name not in INLINE:
                flush()
            if open_:
                del stack[open_[-1]:]
        else:
            flush()
            if name in ENDED_BY and stack[-1].kind.split(".")[0] in ENDED_BY[name]:
                stack.pop()
            # A header inside an article holds its title; any other is the page's.
            inside = any(n.kind.split(".")[0] in ARTICLES for n in stack)
            hint = hint or name not in KEPT and not inside and (name == "header" or "header" in names or "masthead" in names)
            if len(stack) < MOST_NESTED:
                stack[-1].children.append(node := Node(name if name in KEPT else ".".join([name, *sorted(names - {""})]), aside=aside, hint=hint))
                stack.append(node)
            else:
                deeper += 1
    if in_head and stack[-1].kind.split(".")[0] == "head" and page[at:].strip():
        leave_head()
    words.append((page[at:], links > 0))
    flush()
    return root


def _held(text: str | None) -> str | None:
    """A text as wrappers hold it."""
    return text if text is None or len(text) <= LONG_TEXT else "#" + hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=16).hexdigest()


def _once(node: Node) -> None:
    """Count a group as one page, however many neighbours it has."""
    node.linked, node.pages, node.votes = int(node.linked == node.pages), 1, int(node.text is not None)
    for child in node.children:
        _once(child)


def folded(node: Node) -> Node:
    """Neighbours of the same kind become one repeated group."""
    children: list[Node] = []
    for child in map(folded, node.children):
        if children and children[-1].kind == child.kind:
            children[-1] = aligned(children[-1], child)
            children[-1].repeated = True
        else:
            children.append(child)
    for child in children:
        if child.repeated:
            _once(child)
    return Node(node.kind, children, _held(node.text), node.linked, size=len(node.text or ""))


def aligned(one: Node, other: Node) -> Node:
    """The wrapper that fits both: differing texts become slots, what only one has becomes optional."""
    votes = one.votes + other.votes if one.text == other.text else abs(one.votes - other.votes)
    text = (one if one.votes >= other.votes else other).text if votes else None
    merged = Node(one.kind, [], text, one.linked + other.linked, pages=one.pages + other.pages, votes=votes if text is not None else 0,
                  size=one.size + other.size, optional=one.optional or other.optional, repeated=one.repeated or other.repeated)
    a, b = one.children, other.children

    def skip(nodes: list[Node]) -> None:
        for node in nodes:
            node.optional = True
        merged.children.extend(nodes)

    i = j = 0
    while i < len(a) and j < len(b):
        if a[i].kind == b[j].kind:
            merged.children.append(aligned(a[i], b[j]))
            i, j = i + 1, j + 1
            continue
        ahead = next((k for k in range(i, len(a)) if a[k].kind == b[j].kind), None)
        if ahead is not None:
            skip(a[i:ahead])
            i = ahead
        else:
            skip([b[j]])
            j += 1
    skip(a[i:] + b[j:])
    return merged


def template(wrapper: Node, path: str = "") -> dict[str, list[str | None]]:
    """Places that belong to the template, with their constant texts; None stands for groups of links."""
    found: dict[str, list[str | None]] = {}
    for child in wrapper.children:
        place = f"{path}/{child.kind}"
        if child.kind == "#text":
            if _constant(child):
                found.setdefault(place, []).append(child.text)
        else:
            if child.repeated and _only_links(child):
                found.setdefault(place, []).append(None)
            for inner, texts in template(child, place).items():
                found.setdefault(inner, []).extend(texts)
    return found


def _constant(node: Node) -> bool:
    return node.text is not None and node.pages >= LEAST_PAGES and node.votes >= AGREEING * node.pages and not node.repeated


def _differing(node: Node) -> int:
    """Characters of the texts that differ between pages, without groups of links."""
    if node.kind == "#text":
        return 0 if _constant(node) else node.size
    return 0 if _only_links(node) else sum(map(_differing, node.children))


def surroundings(wrapper: Node) -> tuple[str, list[str]]:
    """The place of the article, and the places that surround it on nearly all pages."""
    place, node, around = "", wrapper, []
    while wrapper.pages >= LEAST_PAGES and node.kind not in ARTICLES:
        blocks: dict[str, list[Node]] = {}
        for child in node.children:
            blocks.setdefault(child.kind, []).append(child)
        held = {kind: sum(map(_differing, same)) for kind, same in blocks.items()}
        most = max(held, key=held.get, default="#text")
        inner = [child for same in blocks.get(most, ()) for child in same.children]
        if held.get(most, 0) <= MAIN_SHARE * sum(held.values()) or any(n.repeated for n in blocks[most]) or all(n.kind == "#text" for n in inner):
            break
        around += [f"{place}/{kind}" for kind, same in blocks.items()
                   if kind != most and kind != "#text" and kind.split(".")[0] not in PROSE and held[kind] <= LITTLE * held[most]
                   and sum(n.pages for n in same) >= AGREEING * wrapper.pages]
        place, node = f"{place}/{most}", Node(most, inner)
    return place, around


def _only_links(node: Node) -> bool:
    return bool(node.children) and all(n.kind == "#text" and 2 * n.linked > n.pages for n in node.children)


def _sizes(node: Node, sizes: dict[int, tuple[int, int]], article: bool = False) -> tuple[int, int]:
    """Characters in each element, and how many of them lie in articles."""
    article = article or node.kind in ARTICLES
    own = len(node.text or "")
    inner = [_sizes(child, sizes, article) for child in node.children if not child.aside]
    sizes[id(node)] = own + sum(n for n, _ in inner), own * article + sum(n for _, n in inner)
    return sizes[id(node)]


def main_text(page: str, fixed: dict[str, list[str | None]], article: str = "", around: Collection[str] = ()) -> str:
    """The page's blocks without its template and what surrounds the article, two line breaks apart.

    ``article`` and ``around`` are the host's ``surroundings``.  Where one of these holds as
    much text as the article does on this page, only names tell them apart.
    """
    blocks: list[str] = []
    root, sizes = parse(page), {}
    characters, in_articles = _sizes(root, sizes)
    found = [root]
    for kind in article.split("/")[1:]:
        found = [child for node in found for child in node.children if child.kind == kind and id(child) in sizes]
    in_article = sum(sizes[id(node)][0] for node in found)

    def surrounds(node: Node, place: str) -> bool:
        if place in around and id(node) in sizes and sizes[id(node)][0] < in_article:
            return True
        if node.aside or not node.hint:
            return node.aside
        own, own_articles = sizes[id(node)]
        return 2 * own <= characters or own < SMALL and in_articles > own_articles

    def walk(node: Node, path: str) -> None:
        # A place for links may hold an ordinary list on this page.
        mixed = {child.kind for child in node.children if not _only_links(child)}
        for child in node.children:
            place = f"{path}/{child.kind}"
            texts = fixed.get(place, ())
            if child.kind == "#text":
                if _held(child.text) not in texts:
                    blocks.append(child.text)
            elif not surrounds(child, place) and (None not in texts or child.kind in mixed):
                walk(child, place)

    walk(root, "")
    return "\n\n".join(blocks)


def _packed(node: Node) -> list:
    return [node.kind, node.text, node.linked, node.pages, node.votes, node.size, node.optional, node.repeated, [*map(_packed, node.children)]]


def _unpacked(values: list) -> Node:
    kind, text, linked, pages, votes, size, optional, repeated, children = values
    return Node(kind, [*map(_unpacked, children)], text, linked, pages=pages, votes=votes, size=size, optional=optional, repeated=repeated)


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each run of pages of the same host."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([host], pa.string()), pa.array([json.dumps(_packed(wrapper))])], names=["host", "wrapper"])

    host, wrapper = None, None
    for batch in text_slices(batches, "html"):
        for of, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            if wrapper is not None and of != host:
                yield row()
                wrapper = None
            shape = folded(parse(page))
            host, wrapper = of, shape if wrapper is None else aligned(wrapper, shape)
    if wrapper is not None:
        yield row()


def _merged(table: pa.Table) -> pa.Table:
    wrappers = (_unpacked(json.loads(w)) for w in sorted(table.column("wrapper").to_pylist()))
    return pa.table({"host": table.column("host")[:1], "wrapper": [json.dumps(_packed(reduce(aligned, wrappers)))]})


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers = [_unpacked(json.loads(w)) for w in batch.column("wrapper").to_pylist()]
        found = [json.dumps([template(w), *surroundings(w)]) for w in wrappers]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.string())], names=["host", "template"])


def host_templates(pages: DataFrame) -> DataFrame:
    """The template and surroundings of each host's wrapper, as JSON; ``pages`` has ``host`` and ``html``.

    All pages take part: each task aligns those it holds, then the partial wrappers are
    aligned in two steps.  So a task holds wrappers, never a host's pages.
    """
    # Copies count once, so they never make an article look like a template.
    distinct = pages.where("html <> ''").select("host", "html").dropDuplicates()
    partial = (distinct.sortWithinPartitions("host", F.xxhash64("html")).mapInArrow(_partial_wrappers, "host string, wrapper string")
               .withColumn("_merge", F.pmod(F.xxhash64("wrapper"), F.lit(MERGES))))
    merged = partial.groupBy("host", "_merge").applyInArrow(_merged, "host string, wrapper string")
    return (merged.groupBy("host").applyInArrow(_merged, "host string, wrapper string")
            .mapInArrow(_templates, "host string, template string"))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parsed: dict[str | None, list] = {}
    for batch in text_slices(batches, "html"):
        texts = []
        for page, fixed in zip(batch.column("html").to_pylist(), batch.column("_template").to_pylist()):
            if fixed not in parsed:
                parsed = parsed if len(parsed) < 1000 else {}
                parsed[fixed] = json.loads(fixed or "[{}]")
            texts.append(main_text(page or "", *parsed[fixed]))
        kept = [c for c in batch.schema.names if c not in ("html", "_template")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the article without what surrounds it.

    White space inside a block is one space; blocks are two line breaks apart.  Null and
    empty pages have an empty text.  Pages without a host in ``url`` share a wrapper; an
    older column ``text`` is replaced, all others stay.
    """
    pages = pages.drop("text").withColumns({"html": F.col("html").cast("string"), "_host": F.lower(F.regexp_extract(
        F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))})
    templates = materialize_table(host_templates(pages.select(F.col("_host").alias("host"), "html")), "templates")
    fixed = templates.select(F.col("host").alias("_host"), F.col("template").alias("_template"))
    # Templates take some kilobytes each.
    joined = pages.join(broadcast_if_small(fixed, 2_000), "_host", "left").drop("_host")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema.fields if f.name not in ("html", "_template"))
    return joined.mapInArrow(_extracted, f"{schema}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

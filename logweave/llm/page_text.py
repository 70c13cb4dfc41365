"""Main text of web pages, with a wrapper induced for each host.

Every page becomes a tree of its block elements.  The most frequent trees of a
host are its layouts; simple tree matching aligns each page's tree with its
layout, so that blocks of different pages fall into the same slots.  A text that
most pages of a layout show in the same slot belongs to the template; what
varies is content.  Element names and roles are further signs.  Counting over
slots is an aggregation, so a host may have any number of pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored

# A text is template if this share of a layout's pages show it in one slot, copies of a page counting once.
TEMPLATE_SHARE = 0.6
TEMPLATE_PAGES = 5
# Besides a host's most frequent tree, those of this share of its pages are layouts of their own.
LAYOUT_SHARE = 0.1
# Inside an article, pages that share at least this much of their text are taken for revisions of it, and keep it all.
REVISION_SHARE = 0.5

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title svg math iframe object".split())
LEFT_OUT = frozenset("nav footer aside button select dialog menu head".split())
ROLES = frozenset("navigation banner contentinfo complementary search alert dialog".split())
NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|menu|nav\w*|breadcrumbs?|cookies?|consent|notices?|pop-?up|modal|"
    r"comments?|replies|share|social|related|newsletter|subscribe|footer|masthead|site-?header|page-?header)(?:$|[^a-z])")
ENDS = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",), "p": ("",)}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]{0,4000}\"|'[^']{0,4000}')*+>|[^>]*>)|<[!?][^>]*>", re.DOTALL)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Element:
    label: str
    left_out: bool = False
    article: bool = False
    # The elements around it, and itself, whose names tell of something else than content; and those around the main element it is in.
    named: tuple[int, ...] = ()
    around_main: tuple[int, ...] = ()
    # The innermost article around it.
    within: Element | None = None
    children: list[Element] = field(default_factory=list)
    place: Place | None = None


@dataclass(eq=False)
class Place:
    """A place in a page's outline: what equal elements side by side, such as the rows of a table, have in common."""
    label: str
    shape: int
    children: dict[int, Place] = field(default_factory=dict)
    size: int = 1
    number: int = 0
    slot: int = -1


def parsed(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The block elements, parents first, and the text blocks with the element each stands in."""
    stack, tags, blocks, text, at, number = [Element("")], [""], [], [], 0, 0
    elements = stack[:]
    # Where in the stack the open elements of each tag are.
    places: dict[str, list[int]] = {"": [0]}
    # Nothing after the last closing bracket can be a tag.
    end_of_tags = page.rfind(">") + 1

    def close(size: int) -> None:
        for tag in tags[size:]:
            places[tag].pop()
        del tags[size:], stack[size:]

    def innermost(kinds: tuple[str, ...]) -> int:
        return max((places[k][-1] for k in kinds if places.get(k)), default=0)

    def close_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append((stack[-1], words))
        text.clear()

    while m := _TOKEN.search(page, at, end_of_tags):
        text.append(page[at : m.start()])
        at = m.end()
        if at == end_of_tags and m[0].startswith("<!--") and not m[0].endswith("-->"):
            at = len(page)
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in RAW and not m[1]:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            text.append(" ")
        elif tag in INLINE:
            continue
        elif m[1]:
            if places.get(tag):
                close_block()
                close(places[tag][-1])
        else:
            close_block()
            # Some end tags may be missing: a new block ends a paragraph, a new item the one before it.
            own = innermost((tag,)) if tag in ENDS and tag != "p" else 0
            if own > innermost(ENDS.get(tag, ())):
                close(own)
            elif tags[-1] == "p":
                close(len(tags) - 1)
            if tag not in VOID:
                names = {k.lower(): (a or b or c).lower() for k, a, b, c in _NAMED.findall(m[3])}
                above = stack[-1]
                element = Element(tag + "." + re.sub("[0-9()]+", "", names.get("class", "")), above.left_out, above.article or tag in ("article", "main"),
                                  above.named, above.named if tag == "main" else above.around_main, above.within)
                named = names.get("class", "") + " " + names.get("id", "")
                element.left_out |= (tag in LEFT_OUT or names.get("role") in ROLES or tag == "header" and not above.article)
                if tag in ("article", "main"):
                    element.within = element
                elif tag == "form" or names.get("role") == "form" or tag not in ("html", "body") and NAMES.search(named):
                    number += 1
                    element.named += (number,)
                above.children.append(element)
                elements.append(element)
                places.setdefault(tag, []).append(len(stack))
                stack.append(element)
                tags.append(tag)
    text.append(page[at:])
    close_block()
    return elements, blocks


def content(blocks: list[tuple[Element, str]]) -> list[tuple[Element, str]]:
    """The blocks that are not left out; only those in articles if any of them is.

    A name such as "has-sidebar" may also stand on an element around the whole
    text, and so may a form.  So such an element is opened, and only named ones inside it stay
    shut, if it holds the main element, or an article or block longer than all
    text outside of shut elements.
    """
    kept = [(e, t) for e, t in blocks if not e.left_out]
    opened = {n for e, _ in kept for n in e.around_main}
    while any(e.named for e, _ in kept):
        outside, pieces = 0, {}
        for k, (e, t) in enumerate(kept):
            shut = next((n for n in e.named if n not in opened), None)
            if shut is None:
                outside += len(t)
            else:
                piece = shut, id(e.within) if e.within and shut in e.within.named else k
                pieces[piece] = pieces.get(piece, 0) + len(t)
        longest = max(pieces, key=pieces.get, default=None)
        if longest is None or pieces[longest] <= outside:
            break
        opened.add(longest[0])
    kept = [(e, t) for e, t in kept if opened.issuperset(e.named)]
    article = any(e.article for e, _ in kept)
    return [(e, t) for e, t in kept if e.article == article]


def outline(elements: list[Element], shapes: dict) -> tuple[Place, str]:
    """The tree of places of all elements (parents first), and that tree as labels in brackets.

    shapes numbers trees: two with the same number are equal, repeated
    children counted once.
    """
    shape = {}
    for e in reversed(elements):
        own = tuple(dict.fromkeys(shape[id(c)] for c in e.children))
        shape[id(e)] = shapes.setdefault((e.label, own), len(shapes))
    root = elements[0].place = Place(elements[0].label, shape[id(elements[0])])
    for e in elements:
        for c in e.children:
            k = shape[id(c)]
            c.place = e.place.children.get(k) or e.place.children.setdefault(k, Place(c.label, k))
    text, order, waiting = [], [], [root]
    while waiting:
        place = waiting.pop()
        if place is None:
            text.append(")")
            continue
        place.number = len(order)
        order.append(place)
        text.append(place.label + "(")
        waiting += [None, *reversed(place.children.values())]
    for place in reversed(order):
        place.size = 1 + sum(c.size for c in place.children.values())
    return root, "".join(text)


def from_outline(text: str) -> list[Element]:
    """The elements that give this outline."""
    elements, stack = [], []
    for label, bracket in re.findall(r"([^()]*)([()])", text):
        if bracket == ")":
            stack.pop()
        else:
            element = Element(label)
            elements.append(element)
            if stack:
                stack[-1].children.append(element)
            stack.append(element)
    return elements


def align(page: Place, layout: Place) -> None:
    """Simple tree matching: give the places of a page the numbers of their partners in the layout as slots.

    Two trees match if their roots do, by as many places as the best ordered
    matching of their children has.
    """
    sizes: dict[tuple[int, int], int] = {}
    waiting = [(page, layout)]
    while waiting:
        a, b = waiting.pop()
        a.slot = b.number
        if a.shape == b.shape:
            waiting += zip(a.children.values(), b.children.values())
        else:
            for x, y in _unlike(a, b)[1]:
                _measure(x, y, sizes)
            waiting += _partners(a, b, sizes)[1]


def _measure(a: Place, b: Place, sizes: dict[tuple[int, int], int]) -> None:
    """Note by how many places two trees with equal roots match, each distinct pair of subtrees once."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting[-1]
        inner = [(x, y) for x, y in _unlike(a, b)[1] if (x.shape, y.shape) not in sizes] if a.shape != b.shape and (a.shape, b.shape) not in sizes else []
        if inner:
            waiting += inner
            continue
        waiting.pop()
        if (a.shape, b.shape) not in sizes:
            sizes[a.shape, b.shape] = a.size if a.shape == b.shape else 1 + _partners(a, b, sizes)[0]


def _unlike(a: Place, b: Place) -> tuple[tuple[int, int], list[tuple[Place, Place]]]:
    """How many children are equal at the start and at the end, and the pairs with equal roots among the others."""
    ours, theirs = list(a.children.values()), list(b.children.values())
    most = min(len(ours), len(theirs))
    start = next((k for k in range(most) if ours[k].shape != theirs[k].shape), most)
    end = next((k for k in range(most - start) if ours[-1 - k].shape != theirs[-1 - k].shape), most - start)
    same: dict[str, list[Place]] = {}
    for y in theirs[start : len(theirs) - end]:
        same.setdefault(y.label, []).append(y)
    return (start, end), [(x, y) for x in ours[start : len(ours) - end] for y in same.get(x.label, ())]


def _partners(a: Place, b: Place, sizes: dict[tuple[int, int], int]) -> tuple[int, list[tuple[Place, Place]]]:
    """The best ordered matching of the children of two places: its size and its pairs."""
    ours, theirs = list(a.children.values()), list(b.children.values())
    (start, end), _ = _unlike(a, b)
    pairs = [*zip(ours[:start], theirs[:start]), *zip(ours[len(ours) - end :], theirs[len(theirs) - end :])]
    total = sum(x.size for x, _ in pairs)
    ours, theirs = ours[start : len(ours) - end], theirs[start : len(theirs) - end]
    if ours and theirs:
        size = [[sizes.get((x.shape, y.shape), 0) if x.label == y.label else 0 for y in theirs] for x in ours]
        best = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
        for i in range(len(ours) - 1, -1, -1):
            for j in range(len(theirs) - 1, -1, -1):
                best[i][j] = max(best[i + 1][j], best[i][j + 1], size[i][j] and size[i][j] + best[i + 1][j + 1])
        total += best[0][0]
        i = j = 0
        while i < len(ours) and j < len(theirs):
            if size[i][j] and best[i][j] == size[i][j] + best[i + 1][j + 1]:
                pairs.append((ours[i], theirs[j]))
                i, j = i + 1, j + 1
            elif best[i][j] == best[i + 1][j]:
                i += 1
            else:
                j += 1
    return total, pairs


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per row of pages: page_id, url, text.

    text joins the content blocks by two line feeds, in page order; character
    references are decoded and white space inside a block is one space.  On pages
    with an article or main element only blocks inside count.  Navigation, footers,
    sidebars, adverts, notices, forms and comments are left out by element, role or
    name, unless an element so named holds the main text, and so are template texts,
    except in articles that share most of their text: those are revisions.  text is
    empty for null or empty pages and where nothing remains.  Pages without a host
    share one.  Other columns are ignored.
    """
    own = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(page), F.lit("")).alias("html")).withColumn("host", _host(F.col("url")))
    outlines = stored(own.select("host", "html").mapInArrow(_outlines, "host string, outline string, page long").groupBy("host", "outline").agg(F.count_distinct("page").alias("pages")), "outlines")
    rank = F.struct("pages", F.length("outline").alias("length"), "outline")
    hosts = outlines.groupBy("host").agg(F.max(rank).alias("first"), F.sum("pages").alias("all_pages"))
    frequent = (F.col("pages") >= TEMPLATE_PAGES) & (F.col("pages") >= LAYOUT_SHARE * F.col("all_pages"))
    # At most 1 / LAYOUT_SHARE a host, the most frequent first.
    layouts = outlines.join(hosts, "host").filter(frequent | (F.col("outline") == F.col("first.outline"))).groupBy("host").agg(
        F.transform(F.sort_array(F.collect_list(rank), asc=False), lambda o: o.outline).alias("layouts"))
    aligned = stored(own.join(stored(layouts, "layouts"), "host").mapInArrow(_aligned, ALIGNED), "aligned-pages")
    places = aligned.select("host", "layout", "page", F.explode(F.array_distinct(F.arrays_zip("slots", "words"))).alias("p")).filter("p.slots >= 0")
    sizes = aligned.groupBy("host", "layout").agg(F.count_distinct("page").alias("pages"))
    constant = (places.groupBy("host", "layout", "p").agg(F.count_distinct("page").alias("count")).join(sizes, ["host", "layout"])
                .filter((F.col("count") >= TEMPLATE_PAGES) & (F.col("count") >= TEMPLATE_SHARE * F.col("pages"))))
    # A page has few blocks more than a layout's template, so the lists stay short.
    template = stored(constant.groupBy("host", "layout").agg(F.collect_list("p").alias("template")), "templates")
    blocks = F.arrays_zip("slots", "words", "texts")
    varying = F.filter(blocks, lambda b: ~F.array_contains("template", F.struct(b.slots.alias("slots"), b.words.alias("words"))))
    length = lambda bs: F.aggregate(bs, F.lit(0).cast("long"), lambda n, b: n + F.length(b.texts))
    revision = F.col("article") & (length(varying) <= (1 - REVISION_SHARE) * length(blocks))
    kept = F.when(F.col("template").isNull() | revision, F.col("texts")).otherwise(varying.texts)
    return aligned.join(template, ["host", "layout"], "left").select("page_id", "url", F.array_join(kept, "\n\n").alias("text"))


ALIGNED = "page_id long, url string, host string, layout int, page long, article boolean, slots array<int>, words array<long>, texts array<string>"


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def _hash(text: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every page's outline and a hash of the page."""
    for batch in batches:
        pages = batch["html"].to_pylist()
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array([outline(parsed(p)[0], {})[1] for p in pages], pa.string()), pa.array(map(_hash, pages), pa.int64())],
                                         ["host", "outline", "page"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of every page that may be content, with their slots in the page's layout and a hash of each text.

    A page whose own outline is no layout is aligned with the first one.
    """
    for batch in batches:
        rows = []
        for page, layouts in zip(batch["html"].to_pylist(), batch["layouts"].to_pylist()):
            elements, blocks = parsed(page)
            shapes: dict = {}
            root, own = outline(elements, shapes)
            layout = layouts.index(own) if own in layouts else 0
            align(root, root if own == layouts[layout] else outline(from_outline(layouts[layout]), shapes)[0])
            found = content(blocks)
            texts = [t for _, t in found]
            rows.append((layout, _hash("\n".join(texts)), bool(found) and found[0][0].article, [e.place.slot for e, _ in found], [_hash(t) for t in texts], texts))
        types = (pa.int32(), pa.int64(), pa.bool_(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.string()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["host"], *columns], ["page_id", "url", "host", "layout", "page", "article", "slots", "words", "texts"])

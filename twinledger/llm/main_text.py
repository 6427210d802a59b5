"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Their element trees are aligned with the
host's most common one by simple tree matching.  Texts that many pages have at
one place belong to the template, unless most pages have a text of their own
there: then it is content.  What elements and their names say (navigation,
adverts, comments, ...) is used as well, and alone for hosts with few pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinledger.llm.storage import stored
from twinledger.llm.url_filter import host_of

# Deeper elements don't tell templates apart, and pages may nest without end.
MAX_DEPTH = 100
# How many different pages must agree before a text counts as template.
MIN_AGREEING_PAGES = 8

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+)>|</?[a-zA-Z][^>]*>|<[!?][^>]*>", re.DOTALL
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

UNSEEN = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "object", "select", "button"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "header", "head"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br img input meta link base source track area embed param picture audio video canvas map ruby rt rp".split()
)
VOID = {"hr", "col"}
# An element of the key ends open elements of the value when it starts.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|complementary|footer|contentinfo|"
    r"cookies?|consent|gdpr|notice|alert|popup|modal|overlay|comments?|disqus\w*|respond|replies|related|recommended|share|sharing|"
    r"social|newsletter|subscribe|signup|login|search|pagination|pager|toolbar|widget)(?:[^a-z]|$)",
    re.IGNORECASE,
)
WHOLE = {"html", "body", "main"}
CONTENT = {"article", "main"}


class Element:
    """A block-level element.  Neighbours of the same kind are one element with several texts."""

    __slots__ = ("label", "children", "parent", "depth", "aside", "content", "named", "shape")

    def __init__(self, label: str, parent: Element | None, aside: bool, content: bool):
        self.label, self.parent, self.aside, self.content = label, parent, aside, content
        self.depth = parent.depth + 1 if parent else 0
        # Where the tags stand that set this element aside by their names alone.
        self.named: tuple[int, ...] = ()
        self.children: list[Element] = []
        self.shape = None


def _is_aside(tag: str, attributes: str, parent: Element) -> bool:
    return bool((tag in ASIDE and not (tag == "header" and parent.content)) or (tag not in WHOLE and HIDDEN.search(attributes)))


def _is_named_aside(tag: str, attributes: str) -> bool:
    return tag not in WHOLE and any(BOILERPLATE_NAMES.search(names.strip("\"'")) for names in NAMES.findall(attributes))


@cache
def _end_of(tag: str) -> re.Pattern:
    return re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.IGNORECASE)


def parse(html: str, trusted: frozenset[int] = frozenset()) -> tuple[Element, list[tuple[Element, str]]]:
    """The page's element tree, and its texts in page order with their elements.

    Names don't count against the tags at the places ``trusted``.  If names set
    aside all that a page has in its article, it is read again without those
    names.  Elements below ``MAX_DEPTH`` others are part of the last of them.
    """
    root = at = Element("", None, False, False)
    texts: list[tuple[Element, str]] = []
    line: list[str] = []
    too_deep: list[str] = []
    doubtful: set[int] = set()
    position = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            texts.append((at, text))
        line.clear()

    while found := TAG.search(html, position):
        line.append(html[position : found.start()])
        position = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag in INLINE:
            if tag in ("br", "img"):
                line.append(" ")
            continue
        if found[1]:
            end_block()
            if tag in too_deep:
                while too_deep.pop() != tag:
                    pass
                continue
            up = at
            while up.parent and up.label.partition(".")[0] != tag:
                up = up.parent
            if up.parent:
                at = up.parent
                too_deep.clear()
            continue
        if tag in UNSEEN:
            if not found[3].endswith("/"):
                # What is inside needn't be markup, so nothing but the end tag is looked for.
                end = _end_of(tag).search(html, position)
                position = end.end() if end else len(html)
            continue
        end_block()
        if not too_deep:
            ended = ENDS.get(tag, {"p"})
            while at.parent and at.label.partition(".")[0] in ended:
                at = at.parent
        if tag in VOID:
            continue
        if at.depth >= MAX_DEPTH:
            too_deep.append(tag)
            continue
        by_tag = _is_aside(tag, found[3], at)
        named = at.named + ((found.start(),) if found.start() not in trusted and _is_named_aside(tag, found[3]) else ())
        if tag in CONTENT and named and not by_tag:
            doubtful.update(named)
        aside = at.aside or by_tag or bool(named)
        label = f"{tag}.aside" if aside else tag
        if not (at.children and at.children[-1].label == label):
            at.children.append(Element(label, at, aside, at.content or tag in CONTENT))
        at = at.children[-1]
        at.named = named
    line.append(html[position:])
    end_block()
    if doubtful and not any(element.content and not element.aside for element, _ in texts):
        return parse(html, trusted | doubtful)
    return root, texts


def shape(element: Element) -> tuple:
    """The element's label and its children's shapes."""
    if element.shape is None:
        element.shape = (element.label, tuple(shape(child) for child in element.children))
    return element.shape


def matched(a: tuple, b: tuple, known: dict) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: how many elements of two shapes can be paired in order, and which children are."""
    if a[0] != b[0]:
        return 0, []
    if (a, b) in known:
        return known[a, b]
    rows, columns = len(a[1]), len(b[1])
    best = [[0] * (columns + 1) for _ in range(rows + 1)]
    for i in range(rows):
        for j in range(columns):
            both = matched(a[1][i], b[1][j], known)[0]
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + both if both else 0)
    pairs, i, j = [], rows, columns
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    known[a, b] = best[rows][columns] + 1, pairs
    return known[a, b]


def places(page: tuple, model: tuple, known: dict) -> list[str]:
    """The place of every element of a page, in page order.

    It is the number of the model's element that the alignment pairs with it,
    or else the place of the element around it and its own label.
    """
    out: list[str] = []

    def size(element: tuple) -> int:
        return 1 + sum(map(size, element[1]))

    def place(element: tuple, paired: tuple | None, number: int, name: str) -> None:
        out.append(name)
        pairs = dict(matched(element, paired, known)[1]) if paired else {}
        numbers = [number + 1]
        for child in paired[1] if paired else ():
            numbers.append(numbers[-1] + size(child))
        for i, child in enumerate(element[1]):
            if i in pairs:
                place(child, paired[1][pairs[i]], numbers[pairs[i]], str(numbers[pairs[i]]))
            else:
                place(child, None, 0, f"{name}/{child[0]}")

    place(page, model, 0, "0")
    return out


def _hash(*parts: str) -> int:
    return int.from_bytes(blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _written(element: tuple, depth: int = 0) -> Iterator[str]:
    yield f"{depth} {element[0]}"
    for child in element[1]:
        yield from _written(child, depth + 1)


def _read_shape(written: str) -> tuple:
    """The shape that ``_written`` gave line by line."""
    open_elements: list[tuple[str, list]] = []

    def close(depth: int) -> tuple:
        while len(open_elements) > depth:
            label, children = open_elements.pop()
            done = label, tuple(children)
            if open_elements:
                open_elements[-1][1].append(done)
        return done

    for line in written.split("\n"):
        depth, _, label = line.partition(" ")
        if int(depth) < len(open_elements):
            close(int(depth))
        open_elements.append((label, []))
    return close(0)


def _numbered(root: Element) -> dict[int, int]:
    """The number of every element in page order, by its identity."""
    numbers, waiting = {}, [root]
    while waiting:
        element = waiting.pop()
        numbers[id(element)] = len(numbers)
        waiting += reversed(element.children)
    return numbers


def _parse_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for html in batch["html"]:
            root, texts = parse(html or "")
            numbers = _numbered(root)
            kept = [(numbers[id(element)], element.content, text) for element, text in texts if not element.aside]
            rows.append(("\n".join(_written(shape(root))), _hash(*[text for _, text in texts]), *([k[i] for k in kept] for i in range(3))))
        parsed = pd.DataFrame(rows, columns=["shape", "whole", "elements", "inside", "texts"], index=batch.index)
        yield pd.concat([batch[["row", "page_id", "url", "host"]], parsed], axis=1)


def _place_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, known, placed = [], {}, {}
        for row, host, written, whole, elements, texts, model in batch.itertuples(index=False):
            if (written, model) not in placed:
                placed[written, model] = places(_read_shape(written), _read_shape(model), known)
            own: dict[int, list[str]] = {}
            for element, text in zip(elements, texts):
                own.setdefault(int(element), []).append(text)
            rows += [(row, e, _hash(host or "", placed[written, model][e]), _hash(*parts), whole) for e, parts in own.items()]
        yield pd.DataFrame(rows, columns=["row", "element", "place", "text", "whole"])


def content_of(texts: list[tuple[Element, str]], template: set[int]) -> str:
    """The page's content: what varies and isn't set aside, inside its article if it has one."""
    kept = [(element, text) for element, text in texts if not element.aside and id(element) not in template]
    inside = [text for element, text in kept if element.content]
    return "\n".join(inside or [text for _, text in kept])


def extract_together(pages: list[str]) -> list[str]:
    """The main texts of a few pages of one host, by the rules of ``extract_main_text``."""
    parsed = [parse(html) for html in pages]
    shapes = [shape(root) for root, _ in parsed]
    model = max(shapes, key=lambda s: (shapes.count(s), len(str(s))), default=None)
    known: dict = {}
    placed, seen = [], set()
    for (root, texts), own_shape in zip(parsed, shapes):
        numbers, at = _numbered(root), places(own_shape, model, known)
        own: dict[int, tuple] = {}
        for element, text in texts:
            own[id(element)] = (*own.get(id(element), (at[numbers[id(element)]],)), text)
        placed.append(own)
        seen |= {(key, tuple(text for _, text in texts)) for key in own.values()}
    agreeing = Counter(key for key, _ in seen)
    total, shared = Counter(), Counter()
    for key, n in agreeing.items():
        total[key[0]] += n
        shared[key[0]] += n if n >= MIN_AGREEING_PAGES else 0
    fixed = {key for key, n in agreeing.items() if n >= MIN_AGREEING_PAGES and 2 * shared[key[0]] > total[key[0]]}
    return [content_of(texts, {e for e, key in own.items() if key in fixed}) for (_, texts), own in zip(parsed, placed)]


def _template(placed: DataFrame) -> DataFrame:
    """``place, text`` of the template's texts, learned from all pages of each host."""
    agreeing = placed.select("place", "text", "whole").distinct().groupBy("place", "text").agg(F.count("*").alias("n"))
    shared = F.sum(F.when(F.col("n") >= MIN_AGREEING_PAGES, F.col("n")))
    fixed = agreeing.groupBy("place").agg(shared.alias("shared"), F.sum("n").alias("total")).where("2 * shared > total")
    return agreeing.where(F.col("n") >= MIN_AGREEING_PAGES).join(fixed, "place", "left_semi").select("place", "text")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page; blocks are joined by line breaks.

    Null and empty pages have an empty text; pages with a null or odd address
    count as pages of one unnamed host.  Repeated pages are all returned and
    count once where a template is learned.  Templates are learned from all
    pages of a host, however they are partitioned; only hashes of their texts
    are shuffled for that.
    """
    rows = pages.select("page_id", "url", "html", F.coalesce(host_of(), F.lit("")).alias("host"))
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    columns = "row bigint, page_id bigint, url string, host string, shape string, whole bigint"
    parsed = stored(
        rows.mapInPandas(_parse_pages, f"{columns}, elements array<int>, inside array<boolean>, texts array<string>"), "parsed-pages"
    )
    shapes = parsed.groupBy("host", "shape").agg(F.count("*").alias("n"))
    models = stored(shapes.groupBy("host").agg(F.max_by("shape", F.struct("n", F.length("shape"), "shape")).alias("model")), "model-pages")
    aligned = parsed.select("row", "host", "shape", "whole", "elements", "texts").join(models, "host")
    aligned = aligned.select("row", "host", "shape", "whole", "elements", "texts", "model")
    placed = stored(aligned.mapInPandas(_place_texts, "row bigint, element int, place bigint, text bigint, whole bigint"), "placed-texts")
    template = placed.join(stored(_template(placed), "template-texts"), ["place", "text"], "left_semi")
    template = stored(template.groupBy("row").agg(F.collect_list("element").alias("template")), "template-elements")

    blocks = F.arrays_zip("elements", "inside", "texts")
    kept = F.filter(blocks, lambda b: ~F.array_contains(F.coalesce("template", F.array().cast("array<int>")), b["elements"]))
    found = parsed.join(template, "row", "left").select("page_id", "url", kept.alias("kept"))
    inside = F.filter("kept", lambda b: b["inside"])
    chosen = F.when(F.size(inside) > 0, inside).otherwise(F.col("kept"))
    return found.select("page_id", "url", F.array_join(F.transform(chosen, lambda b: b["texts"]), "\n").alias("text"))

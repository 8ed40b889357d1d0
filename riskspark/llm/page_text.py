"""Main text of web pages, by a wrapper learned for each host.

The block elements of a page form a tree, in which neighbouring elements of one
kind (paragraphs, list items) count as one. Every page's tree is aligned with
the most common one of its host by simple tree matching. A node that says the same
on all of the host's different pages belongs to the template; a node whose text
varies is a slot. The article is made of the slots, less those that their
element, class or density of links marks as menus, adverts, comments and the like.
Where an article element names the article, its text counts as it is, also what
all pages share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.arrow_text import text_array, text_slices
from riskspark.llm.storage import stored
from riskspark.llm.url_filter import url_host

# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody
    td tfoot th thead tr ul""".split())
# Elements whose content is no text of the page.
HIDDEN = frozenset("script style title template textarea select noscript iframe object svg annotation annotation-xml button".split())
# Elements that end where the next of their kind begins, and the elements that this doesn't reach beyond.
ENDS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}
ASIDE_ELEMENTS = frozenset("nav footer aside form dialog menu search".split())
# Words in an element's class, id or role that say it isn't part of the article.
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer form gdpr masthead menu modal nav navbar navigation newsletter
    notice notices notification popup promo promoted promotion related search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split())
# Words before such a word that say something about it, and after it that still name the same part.
ABOUT = frozenset("has no not with without is show hide".split())
PARTS = frozenset("area bar block box container content inner item items left link links list main outer right section slot top bottom wrap wrapper".split())
# Elements that hold the article whatever they are called.
NEVER_ASIDE = frozenset("html body main article".split())
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"
                 r"((?:(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>|[^>]*(?:>|\Z)))", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Names that number an element don't tell its kind.
NUMBERED = re.compile(r" \S*\d\S*(?= |$)")
# Beyond so many children, like ones count as one wherever they stand, so that long pages align in little time.
TOLD_APART = 64


@dataclass
class Page:
    """Elements in page order with their parents, and the blocks of text with their elements."""

    labels: list[str]
    parents: list[int]
    blocks: list[tuple[int, str, float]]


def parse(html: str) -> Page:
    """Block elements and texts; unclosed, truncated and stray tags are tolerated."""
    page = Page(["#page"], [-1], [])
    path, pieces, linked, in_link, at = [0], [], 0, False, 0

    def end_block() -> None:
        nonlocal linked
        raw = "".join(pieces)
        text = " ".join(unescape(raw).split())
        if text:
            page.blocks.append((path[-1], text, linked / max(1, len(raw))))
        pieces.clear()
        linked = 0

    kind = lambda node: page.labels[node].partition(" ")[0]
    for tag in TAG.finditer(html):
        if tag.start() < at:
            continue
        if tag.start() > at:
            pieces.append(html[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name in HIDDEN and not closing and not tag[3].endswith("/>"):
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
            at = end.start() if end else len(html)
        elif name == "br":
            pieces.append(" ")
        elif name == "a":
            in_link = not closing
        elif name in BLOCKS:
            end_block()
            if closing:
                found = next((i for i in range(len(path) - 1, 0, -1) if kind(path[i]) == name), 0)
                if found:
                    del path[found:]
                continue
            if kind(path[-1]) == "p":
                path.pop()
            for i in range(len(path) - 1, 0, -1) if name in ENDS else ():
                if kind(path[i]) in ENDS[name]:
                    break
                if kind(path[i]) == name or {name, kind(path[i])} in ({"dt", "dd"}, {"td", "th"}):
                    del path[i:]
                    break
            names = " ".join(x for found in NAMES.findall(tag[3]) for x in found if x).lower() if "=" in tag[3] else ""
            page.labels.append(f"{name} {names}" if names else name)
            page.parents.append(path[-1])
            if name != "hr":
                path.append(len(page.labels) - 1)
    pieces.append(html[at:])
    end_block()
    return page


def skeleton(page: Page) -> tuple[str, list[int], list[str]]:
    """The page's tree with runs of like siblings as one: its shape, each element's node, each node's text."""
    labels, depth, node_of, last, runs, children = [page.labels[0]], [0], [0], {0: None}, {}, Counter()
    for label, parent in zip(page.labels[1:], page.parents[1:]):
        above, label = node_of[parent], NUMBERED.sub("", label)
        if last.get(above) is not None and labels[last[above]] == label:
            node = last[above]
        elif (above, label) in runs and (
                children[above] >= TOLD_APART or label.partition(" ")[0] in ("p", "li", "tr", "td", "h2", "h3")):
            node = runs[above, label]
        else:
            node = len(labels)
            labels.append(label)
            depth.append(depth[above] + 1)
            children[above] += 1
        last[above] = runs[above, label] = node
        node_of.append(node)
    texts = [[] for _ in labels]
    for element, text, _ in page.blocks:
        texts[node_of[element]].append(text)
    order = _preorder(node_of, page.parents, len(labels))
    shape = "\n".join(f"{depth[i]}\t{labels[i]}" for i in order)
    place = {node: i for i, node in enumerate(order)}
    return shape, [place[n] for n in node_of], ["\n".join(texts[i]) for i in order]


def _preorder(node_of: list[int], parents: list[int], count: int) -> list[int]:
    children: dict[int, list[int]] = {i: [] for i in range(count)}
    seen = {0}
    for element, parent in enumerate(parents[1:], 1):
        node = node_of[element]
        if node not in seen:
            seen.add(node)
            children[node_of[parent]].append(node)
    order, waiting = [], [0]
    while waiting:
        node = waiting.pop()
        order.append(node)
        waiting += reversed(children[node])
    return order


@lru_cache(maxsize=4096)
def align(shape: str, model: str) -> tuple[int, ...]:
    """For each node of ``shape`` its partner in ``model``, or -1, by simple tree matching.

    Two trees match if their roots carry the same label; their children are then
    paired in order so that the number of matching nodes is largest.
    """
    trees = []
    for text in (shape, model):
        labels, children, path = [], [], []
        for i, line in enumerate(text.split("\n")):
            depth, _, label = line.partition("\t")
            del path[int(depth):]
            labels.append(label)
            children.append([])
            if path:
                children[path[-1]].append(i)
            path.append(i)
        trees.append((labels, children))
    (labels, below), (model_labels, model_below) = trees
    if labels[0] != model_labels[0]:
        return (-1,) * len(labels)
    # Pairs that can meet, parents before children; sizes are then found from the last pair back.
    pairs, known = [(0, 0)], {(0, 0)}
    for a, b in pairs:
        new = [(x, y) for x in below[a] for y in model_below[b] if labels[x] == model_labels[y] and (x, y) not in known]
        pairs += new
        known.update(new)
    size: dict[tuple[int, int], int] = {}
    for a, b in reversed(pairs):
        size[a, b] = 1 + _sizes(below[a], model_below[b], size)[-1][-1]
    partner, waiting = [-1] * len(labels), [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        partner[a] = b
        best = _sizes(below[a], model_below[b], size)
        i, j = len(below[a]), len(model_below[b])
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((below[a][i], model_below[b][j]))
    return tuple(partner)


def _sizes(left: list[int], right: list[int], size: dict[tuple[int, int], int]) -> list[list[int]]:
    """Most matching nodes below the first i and the first j children, for all i and j."""
    best = [[0] * (len(right) + 1)]
    for x in left:
        row = [0]
        for j, y in enumerate(right):
            row.append(max(best[-1][j + 1], row[j], best[-1][j] + size.get((x, y), 0)))
        best.append(row)
    return best


def _named_aside(names: str) -> bool:
    """Whether a name says that an element isn't part of the article: ``site-footer`` or ``ad-slot``, not ``has-sidebar``."""
    for name in names.split():
        words = re.split("[_-]+", name)
        while len(words) > 1 and words[-1] in PARTS:
            words.pop()
        if words[-1] in ASIDE_WORDS and not ABOUT & set(words):
            return True
    return False


def article_blocks(page: Page, nodes: list[int], template: frozenset[int]) -> list[str]:
    """Texts of the page's article, in order, given the nodes that belong to the host's template."""
    inside, aside = [False], [False]
    for label, parent in zip(page.labels[1:], page.parents[1:]):
        name, _, names = label.partition(" ")
        inside.append(inside[parent] or name in ("article", "main") or "main" in names.split())
        aside.append(aside[parent] or name in ASIDE_ELEMENTS or name == "header" and not inside[parent]
                     or name not in NEVER_ASIDE and _named_aside(names))
    articles = [False]
    for label, parent in zip(page.labels[1:], page.parents[1:]):
        articles.append(articles[parent] or label.partition(" ")[0] == "article")
    own = [(e, t, links) for e, t, links in page.blocks if not aside[e]]
    if any(articles[e] for e, _, _ in own):
        return [t for e, t, _ in own if articles[e]]
    slots = [(e, t, links) for e, t, links in own if nodes[e] not in template]
    if any(inside[e] for e, _, _ in slots):
        return [t for e, t, _ in slots if inside[e]]
    # Without an element that names the article, blocks that are mostly links are menus.
    return [t for _, t, links in slots if links < 0.5]


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Id, url and ``text`` of each page: the blocks of its article joined by an empty line.

    A null html or one without an article gives the empty text. Pages without a
    host are treated as one host. Repeated rows each give a row, and copies of a
    page count once when the template is learned. What two or more different pages
    of a host share, and none says otherwise, is its template.
    """
    narrow = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].alias("html"),
                          url_host(pages[url_col]).alias("host"))

    def outline(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            found = [skeleton(parse(html)) for html in text_array(part.column("html")).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("host"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([[_digest(t) for t in f[2]] for f in found], pa.list_(pa.int64()))], names=["host", "shape", "texts"])

    outlines = stored(narrow.select("host", "html").mapInArrow(outline, "host string, shape string, texts array<long>")
                      .withColumn("page", F.xxhash64("shape", "texts")), "outlines")
    # The shape that most of the host's different pages have, so that an odd page is no model.
    shapes = outlines.select("host", "shape", "page").distinct().groupBy("host", "shape").agg(F.count(F.lit(1)).alias("pages"))
    models = stored(shapes.groupBy("host").agg(F.max(F.struct("pages", "shape")).alias("first"))
                    .select("host", F.col("first.shape").alias("model")), "models")

    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, page, node, text) for host, page, shape, texts, model in zip(*(c.to_pylist() for c in batch.columns))
                    for node, text in zip(align(shape, model), texts) if node >= 0]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int32(), pa.int64()))],
                                                 names=["host", "page", "node", "text"])

    aligned = (outlines.join(models, "host").select("host", "page", "shape", "texts", "model")
               .mapInArrow(slots, "host string, page long, node int, text long"))
    constant = (aligned.groupBy("host", "node").agg(F.min("text").alias("low"), F.max("text").alias("high"),
                                                    F.approx_count_distinct("page").alias("pages"))
                .filter((F.col("low") == F.col("high")) & (F.col("pages") > 1)))
    wrappers = stored(models.join(constant.groupBy("host").agg(F.collect_list("node").alias("template")), "host", "left"), "wrappers")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = []
            for html, model, template in zip(text_array(part.column("html")).to_pylist(), part.column("model").to_pylist(),
                                             part.column("template").to_pylist()):
                page = parse(html)
                shape, nodes, _ = skeleton(page)
                partner = align(shape, model or "0\t")
                texts.append("\n\n".join(article_blocks(page, [partner[n] for n in nodes], frozenset(template or ()))))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())],
                                             names=["id", "url", "text"])

    kind = narrow.schema["id"].dataType.simpleString()
    return (narrow.join(wrappers, "host", "left").select("id", "url", "html", "model", "template")
            .mapInArrow(extract, f"id {kind}, url string, text string")
            .withColumnsRenamed({"id": id_col, "url": url_col}))


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)

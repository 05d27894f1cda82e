"""The main text of web pages, found by tag-path ratios.

Text blocks that share a path of elements from the page's root look alike to a reader: paragraphs hold long, punctuated
text, menus hold short links. So text length and punctuation are summed up per path, smoothed along the page, fused and
cut at a threshold. The paths above it name the part of the page that holds the article, which is then taken whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.sources.tables import read_table

# A comment, a declaration, or a tag with its attributes. What is left open at the end of the page runs to that end.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"?|'[^']*+'?|[^\s>\"'][^\s>]*+)?+)*+)>?",
    re.DOTALL,
)
LABELS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)

#: Elements whose content is not markup.
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
#: Elements that never hold content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article.
OUTSIDE = frozenset(
    "head nav footer aside button select menu dialog template noscript object canvas svg audio video "
    "script style title textarea xmp iframe noembed noframes".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
#: Words in class names and ids that mark menus, adverts, notices, sidebars and the like.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation "
    "breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer sidebar widget widgets related "
    "recommended share sharing social cookie cookies consent gdpr notice notification alert popup modal overlay "
    "newsletter subscribe signup login search paywall".split()
)
READERS = frozenset("comment comments commentlist disqus replies respond".split())
NEGATIONS = frozenset("has with no not without hide".split())
#: Words beside "header" that make it an article's own, which carries the title.
OWN = frozenset("article content entry post story".split())
#: A new element of the key closes an open one of the values, unless a container of the last set is in between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？।؟،]")
#: How many blocks the smoothing reaches to either side.
REACH = 3
#: Elements nested deeper than this count as part of the one around them, as in browsers.
DEEPEST = 512


@dataclass
class Element:
    name: str
    path: tuple[str, ...]
    outside: bool
    form: bool
    landmark: bool


@dataclass
class Block:
    """A run of text between two block borders, with the open elements around it."""

    text: str
    linked: int
    path: tuple[str, ...]
    around: tuple[int, ...]
    form: bool
    landmark: bool


def _outside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is a menu, header, footer, sidebar, notice, advert, form or a part for reader comments."""
    if name in OUTSIDE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    if HIDDEN.search(attributes):
        return True
    marks = READERS if name == "article" else MARKS | READERS
    for label, *values in LABELS.findall(attributes):
        value = html.unescape("".join(values))
        if label.lower() == "role":
            if value.strip().lower() in ROLES:
                return True
            continue
        for token in value.split():
            words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", token)]
            found = marks.intersection(words)
            if found == {"header"} and (in_article or not OWN.isdisjoint(words)):
                continue
            if found and words[0] not in NEGATIONS:
                return True
    return False


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, without those that are outside of any article by their element or its labels.

    Elements left open are closed as browsers do: a paragraph by the next block, a list item by the next item.
    """
    blocks: list[Block] = []
    stack, numbers, made = [Element("", (), False, False, False)], [0], 0
    parts: list[str] = []  # the text of the block so far
    linked = link = 0  # its characters in links; how deep the stack was where the open link began
    skipped, skips = "", 0  # an inline element whose text is left out, and how many of its name are open
    deep: dict[str, int] = {}

    def close(depth: int) -> None:
        """End the block, and the elements from ``depth`` on."""
        nonlocal linked, link, skips
        top = stack[-1]
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, linked, top.path, tuple(numbers), top.form, top.landmark))
        parts.clear()
        del stack[depth:], numbers[depth:]
        linked = skips = 0
        link = link if link <= depth else 0

    at = 0
    while at < len(page):
        found = MARKUP.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text and not skips and not stack[-1].outside:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) if link else 0
        if not found:
            break
        at = found.end()
        if found["name"] is None:
            continue
        name, ends, attributes = found["name"].lower(), bool(found["end"]), found["attributes"]
        if name in RAW and not ends:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        elif name == "br":
            parts.append(" ")
        elif name in INLINE:
            if name == "a":
                link = 0 if ends else len(stack)
            if skips and name == skipped:
                skips += -1 if ends else 1
            elif not skips and not ends and name not in VOID and _outside(name, attributes, True):
                skipped, skips = name, 1
        elif ends and deep.get(name):
            deep[name] -= 1
        elif ends:
            close(next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), len(stack)))
        elif name in VOID:
            close(len(stack))
        elif len(stack) > DEEPEST:
            close(len(stack))
            deep[name] = deep.get(name, 0) + 1
        else:
            close(len(stack) - (stack[-1].name in ("p", "head")))
            closed, limits = CLOSES.get(name, ((), ()))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name in limits:
                    break
                if stack[i].name in closed:
                    close(i)
            top = stack[-1]
            made += 1
            numbers.append(made)
            main = name in ("article", "main") or re.search(r"role\s*=\s*[\"']?main\b", attributes, re.IGNORECASE)
            outside = top.outside or _outside(name, attributes, top.landmark)
            stack.append(Element(name, (*top.path, name), outside, top.form or name == "form", top.landmark or bool(main)))
    close(len(stack))
    return blocks


def path_scores(blocks: list[Block]) -> np.ndarray:
    """Each block's tag-path ratio, smoothed along the page and fused with the plain one.

    A path's ratio is its unlinked text a block, times its punctuation marks a block plus one: both are high for
    paragraphs and low for lists of links.
    """
    paths: dict[tuple[str, ...], int] = {}
    of = np.array([paths.setdefault(b.path, len(paths)) for b in blocks])
    length = np.array([max(0, len(b.text) - b.linked) for b in blocks], dtype=float)
    marks = np.array([len(PUNCTUATION.findall(b.text)) if n else 0 for b, n in zip(blocks, length)], dtype=float)
    count = np.bincount(of)
    ratio = (np.bincount(of, length) / count * (1 + np.bincount(of, marks) / count))[of]
    kernel = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / (REACH / 2)) ** 2)
    near = np.convolve(ratio, kernel, "full")[REACH:-REACH] / np.convolve(np.ones(len(ratio)), kernel, "full")[REACH:-REACH]
    fused = np.sqrt(ratio * near)
    # All blocks of a path share one score, so that a path is taken or left as a whole.
    return (np.bincount(of, fused) / count)[of]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, one a line; empty for null and for pages without text.

    Forms are left out, unless a form holds all of the page. Where the page marks its article or main part, only that is
    searched. The paths that score at least the mean of all
    text, by length, are content. The innermost element that holds nine tenths of their text is the article: it is
    taken whole, without blocks that are all links on paths below the threshold, and with the page's title before it.
    """
    blocks = text_blocks(page or "")
    blocks = [b for b in blocks if not b.form] or blocks
    marked = [b for b in blocks if b.landmark]
    blocks = marked or blocks
    if not blocks:
        return ""
    scores = path_scores(blocks)
    size = np.array([len(b.text) for b in blocks], dtype=float)
    content = scores >= min(float(scores @ size / size.sum()), float(scores.max())) * (1 - 1e-9)
    if marked:
        inside = np.ones(len(blocks), dtype=bool)
    else:
        weight: dict[int, float] = {}
        for b, n, good in zip(blocks, size, content):
            for element in b.around if good else ():
                weight[element] = weight.get(element, 0.0) + n
        whole = float(size[content].sum())
        article = max(e for e, w in weight.items() if w >= 0.9 * whole)  # elements are numbered from the outside in
        inside = np.array([article in b.around for b in blocks])
        first = int(np.argmax(inside))
        inside |= np.array([i < first and b.path[-1:] == ("h1",) for i, b in enumerate(blocks)])
    links = np.array([b.linked >= len(b.text) for b in blocks])
    return "\n".join(b.text for b, take in zip(blocks, inside & (content | ~links)) if take)


def with_main_text(pages: DataFrame, column: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of ``column`` as ``output``, which takes the place of a column of that name.

    Null and empty pages give an empty text; other columns, repeated rows and nulls in them pass through.
    """
    if column not in pages.columns:
        raise ValueError(f"no column {column}")
    kept = [c for c in pages.columns if c not in (column, output)]
    schema = pages.select(*[F.col(f"`{c}`") for c in kept], F.lit("").alias(output)).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py()) for p in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], texts], [*kept, output])

    return pages.select(*[F.col(f"`{c}`") for c in [*kept, column]]).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in the folder, and its length in code points."""
    return with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )

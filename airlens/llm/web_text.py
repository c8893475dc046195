"""Main text of web pages from shallow features of flat text blocks.

A page is cut into blocks of text at block-level tags. Each block is described
by its number of words and its link density, by those of the blocks around it,
and by what the elements that enclose it say about their content. A decision
tree, trained on a small labelled table, tells article text from the rest:
where the enclosing elements say it, by them, else by words and links.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a tag up to its name, or a declaration.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/<>]*+)|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
#: The rest of a tag, where a quoted value may hold any character, and where quotes mean nothing.
_ATTRIBUTES = re.compile(r"(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+")
_UNQUOTED = re.compile(r"[^<>]*+")
#: The ends of elements whose content is no text of the page.
_ENDS = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE)
    for tag in "script style noscript template iframe svg title textarea select object".split()
}
#: Elements whose start or end separates blocks.
_BLOCKS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol option p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
#: Elements that enclose blocks and tell something about all of them.
_ENCLOSING = frozenset(
    "article aside blockquote button details dialog div dl fieldset figure footer form header main nav ol section table ul".split()
)
_ASIDE = frozenset("aside button dialog fieldset footer form nav".split())
#: Those of them that never enclose the article; a form or a layout's class can enclose the whole page.
_NEVER_AROUND = _ASIDE - {"fieldset", "form"}
#: Words in class, id and role that name parts of a page beside its article.
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disclaimer discussion disqus footer gdpr login menu modal nav navbar navigation newsletter"
    " notice notification pagination popup promo promotion recommended related replies search share sharing sidebar signup"
    " social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words in class and id that name the article itself.
_ARTICLE_WORDS = frozenset("article content entry post story".split())
#: Words that make the name of such a part that of a layout around the article, as in has-sidebar.
_LAYOUT_WORDS = frozenset("has no with without".split())
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|(\S++)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_WORD_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    #: 1 inside an article, -1 inside a part beside it, 0 if no element tells.
    place: int


def _place(tag: str, attributes: str, around: int) -> int:
    """What an element says about its content, given the place it is in.

    -1 gives way to an article further inside. -2 does not: it stands for parts
    that lie within an article, or that cannot enclose one.
    """
    values = {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    if around == -2 or "hidden" in values or _NOT_SHOWN.search(values.get("style", "")):
        return -2
    words = {w.lower() for name in ("class", "id", "role") for w in _WORD_PARTS.findall(values.get(name, ""))}
    if words & _LAYOUT_WORDS:
        words.clear()
    if tag == "main":
        return 1
    if tag in _ASIDE or (tag == "header" and around == 0) or words & _ASIDE_WORDS:
        return -2 if around > 0 or tag in _NEVER_AROUND else -1
    if tag == "article" or (words & _ARTICLE_WORDS and around == 0):
        return 1
    return around


def _markup(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it is an end tag, name and attributes of each piece of markup.

    An element whose content is no text is one piece. Without its end tag only
    a script or style reaches to the end of the page; of others the tag goes.
    Where the quotes of a tag don't work out, it and the tags up to there are
    read without regard to quotes, so no part of a page is read again and again.
    """
    at = tangled = 0
    unclosed = set()
    while found := _MARKUP.search(page, at):
        start, at = found.span()
        closing, tag, attributes = bool(found[1]), (found[2] or "").lower(), ""
        if tag:
            rest = (_ATTRIBUTES if start >= tangled else _UNQUOTED).match(page, at)
            if not page.startswith(">", rest.end()):
                tangled = max(tangled, rest.end())
                rest = _UNQUOTED.match(page, at)
                if not page.startswith(">", rest.end()):
                    continue
            attributes, at = rest[0], rest.end() + 1
        if tag in _ENDS and not closing and tag not in unclosed and not (tag == "svg" and attributes.endswith("/")):
            if end := _ENDS[tag].search(page, at):
                at = end.end()
            elif tag in ("script", "style"):
                at = len(page)
            else:
                unclosed.add(tag)
        yield start, at, closing, tag, attributes


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order; those without text are left out."""
    found: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    enclosing: list[tuple[str, int]] = []
    own: int | None = None
    in_link = False

    def finish() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            place = own if own is not None else enclosing[-1][1] if enclosing else 0
            density = len(html.unescape("".join(linked)).split()) / len(words)
            found.append(Block(" ".join(words), len(words), min(1.0, density), max(-1, place)))
        parts.clear()
        linked.clear()

    at = 0
    for start, end, closing, tag, attributes in _markup(page):
        text = page[at:start]
        at = end
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)
        if tag == "a":
            in_link = not closing
            linked.append(" ")
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            finish()
            own = None
            around = enclosing[-1][1] if enclosing else 0
            if tag not in _ENCLOSING:
                if not closing:
                    own = _place(tag, attributes, around)
            elif not closing:
                enclosing.append((tag, _place(tag, attributes, around)))
            elif any(tag == t for t, _ in enclosing):
                while enclosing.pop()[0] != tag:
                    pass
    parts.append(page[at:])
    finish()
    return found


#: Labelled blocks: words and link density of the block before, the block and the one after; place; 1 for article text.
LABELLED = """
0 0 6 1 5 1 -1 0        6 1 1 1 1 1 -1 0        1 1 1 1 9 0 -1 0        1 1 8 0 10 0 -1 0       40 0 7 0 0 0 -1 0
60 0 35 0 20 0 -1 0     25 0 60 0 30 0 -1 0     12 0 25 0.2 9 0 -1 0    0 0 90 0 12 0 -1 0      80 0 12 0.5 3 1 -1 0
5 1 8 0 90 0 -1 0       30 0 50 0 60 0 -1 0     90 0 80 0 120 0 -1 0    0 0 12 0 300 0 -1 0     6 0 40 0 55 0.1 -1 0
55 0 30 0 40 0 -1 0     58 0 25 0 0 0 -1 0      60 0 12 0 0 0 -1 0      45 0 70 0 55 0 -1 0     57 0 99 0 62 0 -1 0
3 0 45 0 90 0 -1 0      80 0 33 0.1 5 0 -1 0    2 1 150 0 70 0 -1 0     99 0 20 0 80 0 -1 0     40 0 9 0 200 0 -1 0
8 0 10 0 50 0 1 1       10 0 80 0 60 0 1 1      60 0 1 0 70 0 1 1       70 0 2 0 7 0 1 1        0 0 12 0 1 0 1 1
5 1 9 0 40 0 1 1        90 0 45 0.1 30 0 1 1    30 0 4 1 50 0 1 1       45 0 30 0.4 8 0 1 1     1 0 1 0 1 0 1 1
20 0 6 0.5 30 0 1 1     3 1 150 0 5 1 1 1       0 0 3 0 0 0 1 1         2 0 300 0.05 2 0 1 1    9 0 3 1 4 1 1 1
0 0 3 1 4 1 0 0         4 1 2 1 3 1 0 0         3 1 5 0 2 1 0 0         50 0 6 0.8 4 1 0 0      12 1 30 0.9 8 1 0 0
4 1 6 0 60 0 0 0        1 1 3 1 90 0 0 0        70 0 6 0 2 1 0 0        6 1 2 0 45 0 0 0        8 0 5 1 70 0 0 0
2 1 4 0 3 0 0 0         4 0 3 0 2 1 0 0         70 0 5 1 6 1 0 0        5 1 20 0.7 40 0 0 0     3 0 7 0 0 0 0 0
4 1 60 0 45 0 0 1       60 0 45 0 70 0 0 1      45 0 70 0.1 5 1 0 1     80 0 20 0 65 0 0 1      3 0 35 0 50 0 0 1
4 1 5 1 3 1 1 1         2 1 7 1 6 1 1 1         6 1 3 1 0 0 1 1         5 1 7 1 3 0 1 1         60 0 5 1 4 1 1 1
5 1 7 1 45 0 1 1        80 0 6 1 70 0 1 1       3 0 5 1 60 0 1 1        90 0 8 1 30 0 1 1       0 0 6 1 40 0 1 1
4 1 3 0 40 0 1 1        2 1 2 0 5 0 1 1         30 0 40 0 5 1 1 1       6 0 3 0 4 1 1 1         5 1 2 0 4 1 1 1
6 1 4 0 3 1 1 1         90 0 5 0 6 1 1 1        3 1 5 0 0 0 1 1         5 1 12 0.2 6 1 1 1      70 0 8 0.3 4 1 1 1
0 0 6 1 4 0 1 1         80 0 5 1 6 0 1 1        5 1 3 1 12 1 1 1        40 0 4 1 25 1 1 1       7 1 6 1 0 0 1 1
55 0 4 0 60 0 0 1       70 0 9 0 40 0 0 1       2 1 110 0 3 1 0 1       0 0 25 0 0 0 0 1        40 0 25 0.2 30 0 0 1
"""
_FEATURES = 7


def train_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree by Gini impurity: a label, or (feature, bound, tree up to the bound, tree above it)."""
    if labels.min() == labels.max():
        return int(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= bound
            impurity = sum(len(x) * x.mean() * (1 - x.mean()) for x in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(bound), low
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, bound, low = best
    return feature, bound, train_tree(rows[low], labels[low]), train_tree(rows[~low], labels[~low])


@lru_cache
def default_tree():
    """The tree trained on the labelled table."""
    table = np.array(LABELLED.split(), float).reshape(-1, _FEATURES + 1)
    return train_tree(table[:, :-1], table[:, -1].astype(int))


def main_text(page: str | None, tree=None) -> str:
    """The article's blocks, one in a line."""
    tree = tree or default_tree()
    found = blocks(page or "")
    sizes = [(0, 0.0), *((b.words, b.link_density) for b in found), (0, 0.0)]
    kept = []
    for i, block in enumerate(found):
        features = (*sizes[i], *sizes[i + 1], *sizes[i + 2], block.place)
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """Columns (page_id, url, text), a row for each row of ``pages(page_id, url, html)``.

    ``text`` is the whole main text: character references decoded, white space
    within a block made one space, blocks in page order joined by line breaks.
    It is empty for a NULL or empty page and for one without article text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id bigint, url string, text string"
    )

"""Main text of web pages: flat text blocks, judged by a small decision tree.

A page is read as a flat list of text blocks. Each has its word count and link density, those of its
two neighbours, and what the surrounding tags say. A decision tree, trained on the labelled pages in
``labelled_pages.html``, tells article text from menus, notices, adverts and other page furniture.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.tables import table_path

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*'|["'])*)>?""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|style|data-main|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""",
                       re.I)

# Elements whose content is never shown as text.
UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "title", "select", "object",
          "canvas", "video", "audio", "math", "datalist"}
# Elements that stay within a line of text; any other tag ends the block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that hold page furniture, and the words by which class, id and role names tell it.
FURNITURE = {"nav", "aside", "footer", "form", "button", "dialog", "menu", "header"}
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|adsense|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|"
    r"dialog|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notifications?|alert|"
    r"pager|pagination|popup|promos?|promoted|related|replies|reply|respond|search|share|sharing|sidebar|signup|skip|"
    r"social|sponsor|sponsored|subscribe|tags|toc|toolbar|widget|complementary)(?:$|[\s_-]|\d)", re.I)
# Names of page wrappers that only tell which parts the page has, and those that may mean a part or its wrapper.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:\S*[_-])?(?:has|no|with|without)[_-]\S*", re.I)
PARTS = re.compile(
    r"(?:^|(?<=\s))(?:\S+[_-](?:ads?|banner|footer|menu|nav|navbar|navigation|sidebar|toc|toolbar)(?:[_-]\S*)?|"
    r"(?:ads?|banner|footer|menu|nav|navbar|navigation|sidebar|toc|toolbar)[_-]\S+)(?=\s|$)", re.I)
# How surely an element is furniture: an article ends the first mark for what is in it, a main element the second too.
MAYBE, SURE, UNSHOWN = 1, 2, 3
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

MEASURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "furniture",
            "in_article")


class Block:
    """One stretch of text between block-level tags."""

    __slots__ = ("text", "words", "linked", "furniture", "article", "main")

    def __init__(self, text, linked, furniture, article, main):
        self.text, self.words, self.linked = text, text.count(" ") + 1, linked
        self.furniture, self.article, self.main = furniture, article, main


def _says(name: str, attributes: str, in_article: bool) -> tuple[int, bool]:
    """How surely a tag marks furniture, 0 if not at all, and whether it marks labelled main text."""
    furniture, main = SURE * (name in FURNITURE and not (name == "header" and in_article)), False
    for key, value in ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        key, value = key.lower(), value.strip("\"'")
        main |= key == "data-main"
        if key in ("class", "id", "role") and name not in ("body", "html", "article", "main"):
            value = LAYOUT.sub("", value)
            if NAMES.search(value):
                furniture = max(furniture, SURE if NAMES.search(PARTS.sub("", value)) else MAYBE)
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and HIDDEN.search(value)):
            furniture = UNSHOWN
    return furniture, main


def read_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, white space joined and character references decoded."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, bool, bool]] = []  # open elements: name, furniture, article, labelled main
    furniture, article, main = 0, False, False
    buffer: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block():
        nonlocal linked
        text = " ".join(html.unescape("".join(buffer)).split())
        if text:
            blocks.append(Block(text, linked, furniture > 0, article, main))
        buffer.clear()
        linked = 0

    def add(text):
        nonlocal linked
        buffer.append(text)
        linked += len(text.split()) if in_link else 0

    while match := TOKEN.search(page, at):
        if match.start() > at:
            add(page[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        closing, name = match[1], match[2].lower()
        if name == "a":
            in_link = not closing
        if name in UNSEEN:
            if not closing and not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>?", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if name == "br":
                buffer.append(" ")
            continue
        end_block()
        if name in VOID:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name != "p" or match[3].strip():
            if name in ("p", "li", "tr", "td", "th", "dt", "dd") and stack and stack[-1][0] == name:
                stack.pop()
            _, f, a, m = stack[-1] if stack else ("", 0, False, False)
            marks, labelled = _says(name, match[3], a)
            if f <= {"article": MAYBE, "main": SURE}.get(name, 0):
                f = 0
            stack.append((name, max(f, marks), a or name in ("article", "main"), m or labelled))
        elif stack and stack[-1][0] == "p":
            stack.pop()
        in_link = False
        _, furniture, article, main = stack[-1] if stack else ("", 0, False, False)
    add(page[at:])
    end_block()
    return blocks


def measure(blocks: list[Block]) -> np.ndarray:
    """One row of :data:`MEASURES` per block; beyond the page's ends a neighbour has no words.

    ``in_article`` is 1 inside an article or main element, 0 outside of one, and 0.5 on pages without.
    """
    words = np.array([0, *(b.words for b in blocks), 0], float)
    density = np.array([0, *(min(1.0, b.linked / b.words) for b in blocks), 0])
    told = any(b.article for b in blocks)
    inside = [float(b.article) if told else 0.5 for b in blocks]
    return np.column_stack([words[1:-1], density[1:-1], words[:-2], density[:-2], words[2:], density[2:],
                            [float(b.furniture) for b in blocks], inside])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6, least: int = 2):
    """A classification tree by Gini impurity: ``(feature, cut, below, above)``, or a leaf's majority label."""
    if depth == 0 or y.all() or not y.any():
        return bool(2 * y.sum() > len(y))
    best = None
    for feature in range(x.shape[1]):
        order = np.argsort(x[:, feature], kind="stable")
        values, good = x[order, feature], np.cumsum(y[order])
        left = np.arange(1, len(y))
        right = len(y) - left
        a, b = good[:-1], good[-1] - good[:-1]
        impurity = a * (left - a) / left + b * (right - b) / right
        impurity[(values[1:] == values[:-1]) | (left < least) | (right < least)] = np.inf
        at = int(np.argmin(impurity))
        if np.isfinite(impurity[at]) and (best is None or impurity[at] < best[0] - 1e-9):
            best = impurity[at], feature, (values[at] + values[at + 1]) / 2
    if best is None:
        return bool(2 * y.sum() > len(y))
    _, feature, cut = best
    below = x[:, feature] < cut
    return (feature, float(cut), grow_tree(x[below], y[below], depth - 1, least),
            grow_tree(x[~below], y[~below], depth - 1, least))


def decide(tree, x: np.ndarray) -> np.ndarray:
    """The tree's label for every row."""
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    feature, cut, below, above = tree
    return np.where(x[:, feature] < cut, decide(below, x), decide(above, x))


@lru_cache(maxsize=1)
def trained_tree():
    """The tree fitted to the labelled pages that come with this module, split at ``<hr class="page">``."""
    pages = files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8").split('<hr class="page">')
    read = [b for b in map(read_blocks, pages) if b]
    return grow_tree(np.vstack([measure(b) for b in read]), np.array([x.main for b in read for x in b]))


def main_text(page: str | None, tree=None) -> str:
    """The page's main text: its blocks in order, one per line; empty for a null or textless page."""
    blocks = read_blocks(page or "")
    if not blocks:
        return ""
    chosen = decide(tree if tree is not None else trained_tree(), measure(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, chosen) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``, its length in code points.

    Pages are read whole, one by one, without a shuffle. Repeated rows give repeated results, a null
    page an empty text; further columns are ignored.
    """
    tree = trained_tree()

    def extract(batches):
        for batch in batches:
            texts = [main_text(page, tree) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of all pages below ``root``."""
    return extract_pages(spark.read.parquet(table_path(root, "pages")))

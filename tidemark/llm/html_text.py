"""Main text of web pages by two-pass block rules.

The page is cut into blocks of text at block-level tags. The first pass decides the clear blocks:
by the elements around them (an article, a menu, an advert), and otherwise by length, link density
and stop-word density. Stop words only speak for a block, as other languages have other ones. The
second pass lets each open block take the label of the nearest decided block, counted in steps
through the page's tree of elements. Blocks labelled as content make up the text.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das der die ein eine für ist mit nicht sich und von zu "
    "au avec dans de des du en est et la le les pas pour que qui sur un une "
    "al con del el las los no para por se su y".split()
)
LONG_WORDS = 20
SHORT_WORDS = 8
STOP_HIGH = 0.3
LINKS_HIGH, LINKS_LOW = 0.5, 0.2

# Letters of scripts written without spaces, about two to a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")

INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr object "
    "math annotation maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt "
    "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
# Elements whose content is no text of the page.
SILENT_TAGS = "script style noscript template textarea title iframe svg select".split()
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
ARTICLE_TAGS = frozenset(("article", "main"))
TEXT_TAGS = frozenset("p li dt dd td th blockquote pre figcaption caption".split())
ASIDE_TAGS = frozenset("nav footer aside form menu dialog button fieldset".split())
# Words in an element's class, id or role that mark boilerplate.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"comments?|disqus|respond|replies|sidebar|widget|related|share|sharing|social|nav|navbar|navigation|menu|breadcrumbs?|"
    r"footer|header|masthead|toolbar|login|search|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
_WHOLE_NAMES = re.compile(_ASIDE_NAMES.pattern.replace(r"[\s_-]", r"\s"), re.I)
# Sections that may hold articles of their own, none of which is the page's.
_FOREIGN_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond|replies|related)(?:$|[\s_-])", re.I)
# has-sidebar, with-nav, no-ads: the name of an element beside or inside this one.
_MODIFIERS = re.compile(r"(?<![^\s_-])(?:has|with|without|no)[_-]\S*", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PIECE = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<svg(?=[\s/])(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    r"|<(?P<silent>" + "|".join(SILENT_TAGS) + r")(?=[\s/>])[^>]*>(?:.*?</(?P=silent)\s*>|.*)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|$)"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    hint: int  # 1 inside an article, -1 or -2 inside boilerplate (see _hint), 0 otherwise
    heading: bool = False
    element: int = 0  # number of the element that holds the text


def split_blocks(page: str) -> tuple[list[Block], list[int]]:
    """Text blocks in page order, and for each element the number of the one around it.

    White space and character references are resolved, and empty blocks left out. Element 0 is the page.
    """
    blocks: list[Block] = []
    outer = [0]
    open_tags: list[tuple[str, int, int]] = [("", 0, 0)]
    parts: list[str] = []
    linked = in_link = 0
    # Inline elements marked as boilerplate that are open, and how many of the same tag are open inside them.
    marked: dict[str, int] = {}

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, hint, element = open_tags[-1]
            blocks.append(Block(text, linked, hint, tag in HEADING_TAGS, element))
        parts.clear()
        linked = 0

    def close(tag: str) -> None:
        depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), None)
        if depth is not None:
            for closed, _, _ in open_tags[depth:]:
                marked.pop(closed, None)
            del open_tags[depth:]

    for piece in _PIECE.finditer(page):
        text, tag = piece["text"], (piece["tag"] or "").lower()
        if text is not None:
            parts.append(text)
            linked += len(text) if in_link else 0
        elif not tag:
            continue
        elif tag in INLINE_TAGS and (piece["close"] or tag in marked or not _marks_aside(piece["rest"])):
            if tag in marked and not piece["rest"].endswith("/"):
                marked[tag] += -1 if piece["close"] else 1
                if marked[tag] < 0:
                    end_block()
                    close(tag)
            in_link = (not piece["close"]) if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
        else:
            end_block()
            if piece["close"]:
                close(tag)
            elif tag not in VOID_TAGS and not piece["rest"].endswith("/"):
                if tag in ("p", "li") and next(t for t, _, _ in reversed(open_tags) if t not in INLINE_TAGS) == tag:
                    close(tag)
                if tag in INLINE_TAGS:
                    marked[tag] = 0
                outer.append(open_tags[-1][2])
                open_tags.append((tag, _hint(tag, piece["rest"], open_tags[-1][1]), len(outer) - 1))
    end_block()
    return blocks, outer


def _marks_aside(attributes: str, names: re.Pattern[str] = _ASIDE_NAMES) -> bool:
    return "=" in attributes and any(
        names.search(_MODIFIERS.sub("", "".join(filter(None, m.groups())))) for m in _NAMES.finditer(attributes)
    )


def _hint(tag: str, attributes: str, outer: int) -> int:
    """Hint for the text of an element: -1 if only a name marks it as boilerplate, so that an article in it
    counts as content again, and -2 if nothing in it does.

    Headings and an article's own header aren't judged by their names, which often repeat their words. Nor is
    other running text of an article, unless the name is a boilerplate word and nothing else.
    """
    if outer == -2 or tag in ASIDE_TAGS:
        return -2
    if tag in ARTICLE_TAGS:
        return 1
    if tag in HEADING_TAGS or outer == 1 and (tag == "header" or tag in TEXT_TAGS and not _marks_aside(attributes, _WHOLE_NAMES)):
        return outer
    if tag != "body" and _marks_aside(attributes, _FOREIGN_NAMES):
        return -2
    if outer < 0 or tag == "header" and outer == 0 or tag != "body" and _marks_aside(attributes):
        return -1
    return outer


def first_label(block: Block) -> int:
    """1 for content, -1 for boilerplate, 0 for blocks that the rules leave open."""
    if block.hint:
        return block.hint
    words = block.text.lower().split()
    length = len(words) + len(_UNSPACED.findall(block.text)) // 2
    links = block.linked / max(1, len(block.text))
    if links > LINKS_HIGH:
        return -1
    if links >= LINKS_LOW or length < SHORT_WORDS:
        return 0
    stops = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
    return int(length >= LONG_WORDS or stops >= STOP_HIGH)


def _steps(outer: list[int], elements: set[int]) -> list[float]:
    """For each element of the page, the steps through the tree to the nearest of ``elements``."""
    steps = [0 if i in elements else math.inf for i in range(len(outer))]
    for i in range(len(outer) - 1, 0, -1):
        steps[outer[i]] = min(steps[outer[i]], steps[i] + 1)
    for i in range(1, len(outer)):
        steps[i] = min(steps[i], steps[outer[i]] + 1)
    return steps


def label_blocks(blocks: list[Block], outer: list[int]) -> list[bool]:
    """True for content. An open heading takes the label of the next decided block, other open blocks that
    of the nearest one and stay at equal distance. On pages without decided content, all with a letter or digit stay.

    Elements marked as boilerplate say nothing about the text around them.
    """
    labels = [first_label(b) for b in blocks]
    if all(labels):
        return [label > 0 for label in labels]
    spread = [0 if b.hint < 0 else label for b, label in zip(blocks, labels, strict=True)]
    if 1 not in spread:
        return [label > 0 or label == 0 and any(map(str.isalnum, b.text)) for b, label in zip(blocks, labels, strict=True)]
    content, rest = (_steps(outer, {b.element for b, label in zip(blocks, spread, strict=True) if label == k}) for k in (1, -1))
    following = 0
    for i in range(len(blocks) - 1, -1, -1):
        following = spread[i] or following
        if not labels[i]:
            at = blocks[i].element
            labels[i] = following if blocks[i].heading and following else 1 if content[at] <= rest[at] else -1
    return [label > 0 for label in labels]


def main_text(page: str | None) -> str:
    """Content blocks of a page joined by newlines; empty for NULL, empty and contentless pages."""
    blocks, outer = split_blocks(page or "")
    return "\n".join(b.text for b, keep in zip(blocks, label_blocks(blocks, outer), strict=True) if keep)


def _extract_all(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(p) for p in pages], dtype=object)


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Add the main text of each page; a column named like ``out_col`` is replaced."""
    return pages.withColumn(out_col, F.pandas_udf(_extract_all, "string")(F.col(html_col)))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = extract_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

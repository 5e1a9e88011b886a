"""The main text of web pages, by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides each block by itself: by its share
of function words, its length and the share of its text in links. In an article, fewer function words are
enough; on a page where no long text has them, its language is none of those known, and length and links
decide. Blocks that this leaves open, such as short ones, take the label of the nearest decided blocks in the
second pass, and headings that of the text below them; blocks in an article and others are not compared.
Elements that by their tag, role or class are menus, notices, adverts, forms, comments and the like are left
out before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    """
    a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their they this to was we were which with you
    aber als am auch auf aus bei das dem den der des die du ein eine einer er es für hat ich im ist man mit nicht noch nur oder sich sie sind und von war wie wird zu zum zur
    au aux avec ce cette dans de elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui sa se ses son sur un une vous
    al como con del el ella ha lo los las más me mi muy no nos o para pero por porque si sin su sus también te tu y ya
    """.split()
)

BLOCKS = frozenset(
    """
    address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
    header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A block of so many characters is decided by its share of function words: outside of an article, and in one.
LONG, COMMON, COMMON_INSIDE = 80, 0.15, 0.05
#: Elements whose text is never read as such, and elements that are left out.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|object|xmp"
LEFT_OUT = frozenset("nav aside form button select option dialog menu label fieldset map audio video canvas".split())
#: Words in a class, an id or a role that mark what surrounds an article, anywhere and outside of it.
MARKS = frozenset(
    """
    ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion promoted sidebar sidebars menu nav navbar navigation breadcrumb breadcrumbs
    cookie cookies consent gdpr notice notices alert newsletter subscribe subscription signup login comment comments disqus reply replies respond
    related recommended recommendations share sharing social popup modal overlay widget widgets pagination pager toolbar complementary contentinfo search
    """.split()
)
OUTER_MARKS = frozenset("header footer masthead topbar bottombar copyright legal".split())
#: What a name may have besides such a word: `comment-list` is one of them; `with-sidebar` and `share-price` are not.
BESIDE = frozenset(
    """
    area article articles bar block body bottom box button buttons container content dialog entry form global icon icons inner item items latest left links list main mobile
    more news outer page panel policy post posts primary reader readers recent right row secondary section site slot stories text thread top unit user users wrap wrapper
    """.split()
)
KNOWN = MARKS | OUTER_MARKS | BESIDE
#: A name that ends in `comments` marks them, whatever stands before; with one of these it only says how a page looks.
SWITCHES = frozenset("with without has no hide show allow".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^<>\"']+|\"[^\"]*\"|'[^']*')*+)>?",
    re.S | re.I,
)
_MARK = re.compile(r"\b(class|id|role|style|hidden|aria-hidden)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_LETTERS = re.compile(r"[a-z]+")
_WORDS = re.compile(r"[^\W\d_]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _surrounds(tag: str, rest: str, inside: bool) -> bool:
    """Whether an element is no part of the main text; `inside` an article, headers and footers are."""
    if tag in LEFT_OUT or (tag in ("header", "footer") and not inside):
        return True
    if not rest or tag in ("html", "body", "main"):
        return False
    words: set[str] = set()
    for name, a, b, c in _MARK.findall(rest):
        value = (a or b or c).lower()
        if name.lower() in ("hidden", "aria-hidden"):
            if value != "false":
                return True
        elif name.lower() == "style":
            if _HIDDEN.search(value):
                return True
        else:
            # Of an article, only single words count: `post post-comments` is still one.
            for whole in value.split():
                parts = {whole} if tag == "article" else set(_LETTERS.findall(whole))
                if parts <= KNOWN:
                    words |= parts
                elif tag != "article" and whole.endswith("comments") and not parts & SWITCHES:
                    return True
    return bool(words & MARKS) or (not inside and tag != "article" and bool(words & OUTER_MARKS))


def blocks(html: str) -> Iterator[tuple[str, int, bool, bool]]:
    """Each block's text, how many of its characters are in links, and whether it stands in an article and is a heading."""
    text: list[str] = []
    linked = links = articles = depth = 0
    out_tag = ""
    heading = False
    at = 0
    found: list[tuple[str, int, bool, bool]] = []

    def close() -> None:
        nonlocal linked
        block = " ".join("".join(text).split())
        if block:
            found.append((block, linked, articles > 0, heading))
        text.clear()
        linked = 0

    def read(piece: str) -> None:
        nonlocal linked
        if piece and not out_tag:
            piece = unescape(piece) if "&" in piece else piece
            text.append(piece)
            if links:
                linked += len(piece)

    for token in _TOKEN.finditer(html):
        read(html[at : token.start()])
        at = token.end()
        if not token["tag"]:
            continue
        tag, closing, rest = token["tag"].lower(), bool(token["close"]), token["rest"]
        if out_tag:
            if tag == out_tag and not rest.endswith("/"):
                depth += -1 if closing else 1
            # An unclosed paragraph ends with the next block; an unclosed element ends where the article begins.
            over = depth == 0 or (out_tag in ("p", "li") and tag in BLOCKS and tag != "br") or (tag in ("article", "main") and not closing and not _surrounds(tag, rest, False) and not articles)
            if not over:
                continue
            ended, out_tag = depth == 0, ""
            if ended:
                continue
        if tag in BLOCKS:
            close()
            heading = tag in HEADINGS and not closing
        if closing:
            links = max(0, links - (tag == "a"))
            articles = max(0, articles - (tag in ("article", "main")))
        elif tag not in VOID and _surrounds(tag, rest, articles > 0):
            close()
            out_tag, depth = tag, 1
        else:
            links = 1 if tag == "a" else links
            articles += tag in ("article", "main")
    read(html[at:])
    close()
    return iter(found)


def _common(text: str) -> float:
    """Share of function words."""
    words = _WORDS.findall(text.lower())
    return sum(w in FUNCTION_WORDS for w in words) / max(1, len(words))


def _first_pass(text: str, linked: int, inside: bool, heading: bool, foreign: bool) -> bool | None:
    """Whether a block is main text, as far as it tells by itself. In a `foreign` language its function words are not
    known, and long texts outside of links are main text."""
    if linked > 0.5 * len(text) and not (inside and len(text.split()) > 20):
        return None if heading else False
    if len(text) < LONG:
        return None
    if foreign:
        return True
    if inside:
        return True if _common(text) >= COMMON_INSIDE else None
    return _common(text) >= COMMON


def _second_pass(found: list[tuple[str, int, bool, bool]], labels: list[bool | None]) -> list[bool]:
    """The labels of blocks that all stand in an article, or all outside; open ones get those of their neighbours."""
    decided = [i for i, label in enumerate(labels) if label is not None]
    below: list[bool | None] = []  # the label of the next text that is no link
    label = None
    for (text, linked, _, _), own in zip(reversed(found), reversed(labels), strict=True):
        below.append(label)
        label = own if own is not None and linked <= 0.5 * len(text) else label
    below.reverse()
    out, k = [], 0
    for i, (text, linked, _, heading) in enumerate(found):
        own = labels[i]
        if own is None and heading:
            own = below[i] if below[i] is not None or linked <= 0.5 * len(text) else False
        if own is None and decided:
            while k + 1 < len(decided) and decided[k + 1] < i:
                k += 1
            near = decided[k : k + 2]
            least = min(abs(d - i) for d in near)
            own = any(labels[d] for d in near if abs(d - i) == least)
        out.append(bool(own))
    return out


def main_text(html: str) -> str:
    """The text of the page's main blocks, joined by spaces."""
    found = list(blocks(html))
    long = [text for text, linked, _, _ in found if len(text) >= LONG and linked <= 0.5 * len(text)]
    foreign = all(_common(text) < COMMON for text in long)
    labels = [_first_pass(*block, foreign) for block in found]
    sides = [[i for i, block in enumerate(found) if block[2] == inside] for inside in (True, False)]
    kept: list[int] = []
    if any(labels):
        for side in sides:
            kept += [i for i, label in zip(side, _second_pass([found[i] for i in side], [labels[i] for i in side]), strict=True) if label]
    else:  # a page of short blocks only: those of its article, or else all, without links
        for side in sides:
            unlinked = [i for i in side if labels[i] is None and found[i][1] <= 0.5 * len(found[i][0])]
            if unlinked:
                kept = [i for i in side if labels[i] is None] if found[side[0]][2] else unlinked  # with an article's linked headings
                break
    return " ".join(found[i][0] for i in sorted(kept))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])


def page_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """`key`, `url`, `text` (the page's main text) and `n_chars` for each row.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by one
    space in page order. A null or empty page has an empty text. Broken markup is read as far as it goes; nothing is
    cut for length. Other columns are ignored.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    read = rows.mapInArrow(_extract, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string")
    return read.select(F.col("id").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))

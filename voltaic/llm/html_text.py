"""Main text of web pages by rules for blocks, in two passes.

A page is cut at its block-level tags. The first pass judges each block alone,
by the density of stop words and of links and by its length. Blocks that are
short, or partly links, take the label of the nearest decided neighbours in the
second pass. Standing in an ``<article>`` or ``<main>`` counts as much as many
stop words, since tables and code have few; lists of links are no text there either.
Where a page's language has other stop words, length and links alone decide.
Elements that never hold an article, such as menus and forms, are left out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.storage import small_slices

#: The most frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a about after all also an and any are as at be been but by can do for from had has have he her his how i if in into is it its more no not
of on or our out she so that the their them there they this to up was we were what when which who will with would you
au aux avec ce ces dans de des du elle en est et il je la le les leur lui mais ne nous on ou par pas pour qu que qui sa se ses son sont
sur un une vous
als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich im ist mit nach nicht noch nur
oder sich sie sind so um und von vor war wie wird zu zum zur über
al como con del el ella en entre era es esta este ha hay las lo los más me mi muy no para pero por que se si sin sobre su sus también
una uno y ya
che da di e gli ha i il nel non o per più sono um uma com não os dos das no na het een van dat voor zijn
""".split())

_BLOCK = frozenset("""
address article aside blockquote body caption center col colgroup dd details dialog div dl dt fieldset figcaption figure footer form frameset
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav noscript ol optgroup option p pre section select summary table tbody td textarea
tfoot th thead title tr ul
""".split())
#: Elements whose content is no text at all, read up to their end tag.
_RAW = frozenset(("script", "style", "template", "noscript", "svg", "iframe", "object", "textarea", "title"))
#: Elements that never hold the article.
_OUTSIDE = frozenset(("aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select"))
_VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
#: Names of classes and ids, or roles, of parts around an article: whole names or their first part.
#: Names such as ``has-sidebar`` or ``comments-open`` only say what a page has.
_AROUND = re.compile(
    r"(?:^|\s)(?:(?:site|main|post|entry|global|primary|secondary|top|bottom)[_-]+)?(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary"
    r"|contentinfo|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing"
    r"|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![_-](?:open|closed|on|off|enabled|disabled|left|right|none)(?:$|\s))(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|$)""", re.S)
_HIDDEN = re.compile(r"""\shidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

SHORT, LONG = 70, 200  # characters
FEW_STOP_WORDS, MANY_STOP_WORDS = 0.3, 0.32
#: Share of letters within links above which the neighbours decide, and above which a block is no text.
MOST_LINKS, ALL_LINKS = 0.2, 0.95
#: Share of stop words in a page's longer blocks below which it is in another language.
FOREIGN = 0.2
#: Signs that say about as much as three letters.
_DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")


@dataclass
class Block:
    """One block of a page: its pieces of text, those within links, and which share of its letters these hold."""

    article: bool
    pieces: list[str] = field(default_factory=list)
    links: list[str] = field(default_factory=list)
    linked: float = 0.0
    text: str = ""


def _holds_article(page: str, name: str, at: int) -> bool:
    """Whether an article or main element begins before the end of the element ``name`` whose content starts at ``at``."""
    depth = 1
    for tag in re.compile(rf"<(/?)(article|main|{re.escape(name)})(?=[\s/>])", re.I).finditer(page, at):
        if not tag[1] and tag[2].lower() in ("article", "main"):
            return True
        if tag[2].lower() == name:
            depth += -1 if tag[1] else 1
            if not depth:
                return False
    return False


def _letters(text: str) -> int:
    """Letters and digits of a text."""
    return sum(map(str.isalnum, text))


def _blocks(page: str) -> list[Block]:
    """The page's blocks with text, in order, without the parts around an article."""
    out: list[Block] = []
    stack: list[tuple[str, bool, bool]] = []  # name, left out, within an article
    block = Block(False)
    links = at = 0

    def close(article: bool) -> Block:
        block.text = " ".join(html.unescape("".join(block.pieces)).split())
        if block.text:
            # Bars and dots between the links of a menu are no text beside them.
            block.linked = _letters(html.unescape("".join(block.links))) / max(1, _letters(block.text)) if block.links else 0.0
            out.append(block)
        return Block(article)

    while at < len(page):
        found = _MARKUP.search(page, at)
        end = found.start() if found else len(page)
        left_out, article = stack[-1][1:] if stack else (False, False)
        if end > at and not left_out:
            block.pieces.append(page[at:end])
            if links:
                block.links.append(page[at:end])
        if not found:
            break
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name in _BLOCK:
            block = close(article)
            links = 0
        elif name == "br":
            block.pieces.append(" ")
        if found[1]:
            if name == "a":
                links = max(0, links - 1)
            open_ = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if open_ is not None:
                del stack[open_:]
        elif name in _RAW:
            ending = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = ending.end() if ending else len(page)
        elif name == "a":
            links += 1
        elif name not in _VOID and not found[3].rstrip().endswith("/"):
            body = name in ("article", "main")
            named = " ".join(next(filter(None, m), "") for m in _NAMES.findall(found[3])) if "=" in found[3] else ""
            around = name in _OUTSIDE or (name == "header" and not article) or (name not in ("html", "body") and (
                bool(named and _AROUND.search(named)) or bool(found[3] and _HIDDEN.search(found[3]))))
            # What holds the article is no part around it, but an article may have others in it, such as comments.
            if around and not left_out and (name == "form" or name not in _OUTSIDE) and all(s[0] != "article" for s in stack):
                around = not (body or _holds_article(page, name, at))
            # Only elements that change how text is read need to be remembered.
            if body or around:
                stack.append((name, left_out or around, article or body))
            elif any(name == s[0] for s in stack):
                stack.append((name, left_out, article))
        block.article = stack[-1][2] if stack else False
    close(False)
    return out


def _size(text: str) -> int:
    return len(text) + 2 * len(_DENSE.findall(text))


def _stop_words(text: str) -> tuple[int, int]:
    """How many words are stop words, and how many there are."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?()\"'«»") in STOP_WORDS for w in words), len(words)


def _is_foreign(blocks: list[Block]) -> bool:
    """Whether the page is in a language that ``STOP_WORDS`` doesn't cover."""
    counts = [_stop_words(b.text) for b in blocks if not b.article and b.linked <= MOST_LINKS and _size(b.text) >= SHORT]
    return sum(n for n, _ in counts) < FOREIGN * sum(n for _, n in counts)


def _first_label(block: Block, foreign: bool) -> bool | None:
    """Whether a block belongs to the main text, judged alone; None if that can't be told."""
    if block.linked > ALL_LINKS:
        return False
    size = _size(block.text)
    if block.linked > MOST_LINKS or size < SHORT:
        return None
    if foreign or block.article:
        return True
    found, words = _stop_words(block.text)
    if found >= MANY_STOP_WORDS * words:
        return True if size > LONG else None
    return None if found >= FEW_STOP_WORDS * words else False


def _final_labels(first: list[bool | None], article: list[bool]) -> list[bool]:
    """Second pass: what the first left open follows the nearest decided block on either side.

    Where the two differ, or a side has none, a block in an article is kept.
    Elsewhere it needs a kept block on one side and no dropped one on the other.
    """
    after, following = None, []
    for label in reversed(first):
        after = label if label is not None else after
        following.append(after)
    before, final = None, []
    for label, inside, after in zip(first, article, reversed(following)):
        before = label if label is not None else before
        sides = (before, after)
        final.append(label if label is not None else sides != (False, False) if inside else True in sides and False not in sides)
    return final


def main_text(page: str) -> str:
    """The blocks of a page's main text, joined by line feeds; empty if there are none."""
    blocks = _blocks(page)
    foreign = _is_foreign(blocks)
    final = _final_labels([_first_label(b, foreign) for b in blocks], [b.article for b in blocks])
    return "\n".join(b.text for b, kept in zip(blocks, final) if kept)


def extract_text(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow each other in page order with one line feed between
    them. Null or empty pages give an empty text. Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "html"):
            texts = [main_text(x or "") for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    pages = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return pages.mapInArrow(extract, "page_id long, url string, text string, n_chars long")

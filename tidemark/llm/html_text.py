"""Main text of web pages by two passes of rules over their text blocks.

The first pass judges each block by the share of function words, its length
and the share of its text inside links, and by the part of the page that it
stands in.  Where a page's language is none of those with a word list, sentences
stand in for function words.  Short and middling blocks stay open; in the second
pass they take the label of the nearest decided blocks around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tidemark.llm.batches import append_results
from tidemark.sources.tables import read_table

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    the of and to in a is that it was for on are with as at be this from by or have not but they you his her which an had we were all
    le la les de des du un une et est en que qui dans pour pas sur au aux par avec ce il elle ne se plus sont
    der die das den dem des und ist ein eine einen zu von mit auf nicht im sich es auch als an bei aus nach wie
    el los las y del que en un una es por con para no su se al lo como o pero sus más
    """.split()
)

# A block of fewer characters is short; one above the other limit is long.
SHORT, LONG = 70, 200
# Shares of function words from which a block may be, and surely is, prose.
SOME_STOP_WORDS, MANY_STOP_WORDS = 0.08, 0.15
MAX_LINKED = 0.3

# Elements whose content is never text of the page.
UNREAD = frozenset("script style noscript template textarea select option button svg math iframe object canvas audio video title".split())
# Elements that hold menus, notices, forms and other parts around the text.
AROUND = frozenset("nav footer aside form dialog menu fieldset label header".split())
MAIN = frozenset("article main".split())
# Elements that begin and end a block; those that can hold other blocks are followed as regions.
REGIONS = frozenset("article main section div header footer nav aside form dialog menu fieldset ul ol dl table figure details blockquote".split())
BLOCKS = REGIONS | frozenset("body p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption pre hr address figcaption summary label html legend center".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in an element's class, id or role that name a part around the text.
AROUND_NAMES = frozenset(
    """
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs
    sidebar widget widgets related recommended share sharing social cookie cookies consent gdpr notice notices alert popup modal overlay
    newsletter subscribe subscription signup login search comment comments respond reply replies disqus footer header masthead copyright
    pagination pager toolbar complementary contentinfo
    """.split()
)

# Words there that name the part which holds the text.
MAIN_NAMES = frozenset("main content article post entry story".split())

# Words before such a name that turn it round, as in "no-sidebar".
WITHOUT = frozenset("no not non without has with".split())

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
# The rest of a tag, in which quoted values may hold any character.  Nothing is given back, so it takes one pass.
REST = re.compile(r"""(?:[^'">]++|"[^"]*+"|'[^']*+'|['"])*+>""")
# Where an element without an end tag ends at the latest.
NEXT_BLOCK = re.compile(rf"</?(?:{'|'.join(sorted(BLOCKS))}|head)\b", re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LETTERS = re.compile(r"[^\W\d_]+")
SENTENCE_END = re.compile(r"[.!?…。！？؟।](?:\W|$)|[。！？]")
# Characters of scripts that write a word in one or two.
WIDE = re.compile(r"[\u2e80-\ud7ff\uf900-\uffee]")


@dataclass
class Block:
    text: str
    linked: float
    heading: bool
    region: int
    around: bool
    main: bool
    listed: bool
    label: str = ""


def names_in(rest: str) -> set[str]:
    """The words in the class, id and role of an element, without names that say what it lacks."""
    names = [[part.lower() for part in NAME_PARTS.findall(name)] for found in NAMED.findall(rest) for name in "".join(found).split()]
    return {part for parts in names if parts and parts[0] not in WITHOUT for part in parts}


def tags_of(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Each tag's start and end, ``/`` for an end tag, its name and the rest of it.

    Comments, declarations and elements that hold no text of the page come as
    tags without a name.  Every character is read a fixed number of times: a tag
    whose quotes don't pair up ends at the next ``>``, and so do all after it.
    """
    at, quotes, ends = 0, True, {}
    while (start := html.find("<", at)) >= 0:
        at = start + 1
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, "", "", ""
            continue
        tag = TAG.match(html, start)
        if not tag and html[start + 1 : start + 2] not in ("!", "?"):
            continue
        close = html.find(">", start)
        if close < 0:
            return
        if not tag:
            at = start + 9 if html.startswith("<![CDATA[", start) else close + 1
            yield start, at, "", "", ""
            continue
        rest = REST.match(html, tag.end()) if quotes else None
        quotes = quotes and rest is not None
        at = rest.end() if rest else max(close + 1, tag.end())
        name = tag[2].lower()
        if name in UNREAD:
            if not tag[1] and not html.endswith("/>", start, at):
                # Looked for once, as long as the last one found lies ahead.
                if ends.get(name, (0, 0))[0] < at:
                    found = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
                    ends[name] = found.span() if found else (len(html) + 1, 0)
                if ends[name][0] <= len(html):
                    at = ends[name][1]
                else:
                    after = NEXT_BLOCK.search(html, at)
                    at = after.start() if after else len(html)
            yield start, at, "", "", ""
        else:
            yield start, at, tag[1], name, html[tag.end() : at - 1]


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks in order.

    Unclosed elements end with the one around them; a menu, header or footer
    that was never closed ends where an article begins.
    """
    blocks: list[Block] = []
    parts: list[tuple[str, bool]] = []
    # Open regions: name, number, whether around the text, whether in the main part.
    open_regions = [("", 0, False, False)]
    links, heading, number, at = 0, False, 0, 0

    def close_block() -> None:
        nonlocal parts, heading
        text = " ".join(unescape("".join(p for p, _ in parts)).split())
        if text:
            inside = len(" ".join(unescape("".join(p for p, linked in parts if linked)).split()))
            name, region, around, main = open_regions[-1]
            blocks.append(Block(text, inside / len(text), heading, region, around, main, name in ("ul", "ol", "dl")))
        parts, heading = [], False

    for start, end, closing, name, rest in tags_of(html):
        if start > at:
            parts.append((html[at:start], links > 0))
        at = end
        if name == "br":
            parts.append((" ", links > 0))
        elif name == "a":
            links = 0 if closing else 1
        elif name in BLOCKS:
            close_block()
            links = 0
            if closing:
                for depth in range(len(open_regions) - 1, 0, -1):
                    if open_regions[depth][0] == name:
                        del open_regions[depth:]
                        break
                continue
            heading = name in HEADINGS
            if name in REGIONS and not rest.endswith("/"):
                if name in MAIN:
                    while open_regions[-1][0] in ("nav", "header", "footer", "ul", "ol"):
                        open_regions.pop()
                number += 1
                _, _, around, main = open_regions[-1]
                names = names_in(rest)
                # A header inside the article holds its title.
                here = (name in AROUND or not AROUND_NAMES.isdisjoint(names)) and not (main and name == "header")
                around = around or here or bool(HIDDEN.search(rest))
                holds_text = main or name in MAIN or not MAIN_NAMES.isdisjoint(names)
                open_regions.append((name, number, around, holds_text and not around))
    parts.append((html[at:], links > 0))
    close_block()
    return blocks


def stop_word_share(text: str) -> float:
    words = [w.lower() for w in LETTERS.findall(text)]
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def first_label(block: Block, known_language: bool = True) -> str:
    """``good``, ``bad``, or ``near`` and ``short`` for blocks that stay open."""
    # A paragraph of an article may be one link; a list of links is a menu there too.
    if block.around or block.linked > MAX_LINKED and (block.listed or not block.main):
        return "bad"
    size = len(block.text) + 2 * len(WIDE.findall(block.text))
    if size < SHORT or block.linked > MAX_LINKED:
        return "short"
    if known_language:
        share = stop_word_share(block.text)
    else:
        share = MANY_STOP_WORDS if SENTENCE_END.search(block.text) else 0.0
    if share >= MANY_STOP_WORDS:
        return "good" if size > LONG or block.main else "near"
    if share >= SOME_STOP_WORDS or block.main:
        return "near"
    return "bad"


def settle(blocks: list[Block]) -> None:
    """Give open blocks the label of the nearest decided ones on both sides.

    Blocks of the same region are asked first, then all; menus and the like
    say nothing about text outside of them, and the page's ends count as bad.
    Between a good and a bad neighbour, middling blocks, headings and what
    stands in the article are good.  Where nothing is decided, all of it is.
    """
    decided = [b.label in ("good", "bad") and not b.around for b in blocks]

    def neighbours(same_region: bool) -> list[tuple[str | None, str | None]]:
        sides = []
        for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
            last: dict[int, str] = {}
            side: list[str | None] = [None] * len(blocks)
            for i in order:
                key = blocks[i].region if same_region else 0
                side[i] = last.get(key)
                if decided[i]:
                    last[key] = blocks[i].label
            sides.append(side)
        return list(zip(*sides))

    near, far = neighbours(True), neighbours(False)
    labels = []
    for block, own, page in zip(blocks, near, far):
        around = {label for label in own if label} or {label or "bad" for label in page if any(page)}
        if block.label in ("good", "bad"):
            labels.append(block.label)
        elif len(around) == 1 and not (block.main and around == {"bad"}):
            labels.append(*around)
        else:
            labels.append("good" if not around or block.main or block.heading or block.label == "near" else "bad")
    for block, label in zip(blocks, labels):
        block.label = label


def main_text(html: str) -> str:
    """The page's main text, one line for each block."""
    blocks = blocks_of(html)
    known = stop_word_share(" ".join(b.text for b in blocks if not b.around)) >= SOME_STOP_WORDS
    for block in blocks:
        block.label = first_label(block, known)
    settle(blocks)
    return "\n".join(b.text for b in blocks if b.label == "good")


def extract_text(df: DataFrame, html: str = "html") -> DataFrame:
    """Append ``text``, the main text of each page; empty for a null or empty page.

    Repeated pages are read each; other columns pass through, and a column
    already named ``text`` is replaced.
    """
    return append_results(df, html, lambda: lambda pages: [(main_text(p),) for p in pages], [StructField("text", StringType())])


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Each page's main text and its length."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags. The first pass decides each
block on its own: blocks in menus, footers, adverts, forms, comments and the
like, and blocks made of links, are boilerplate; long blocks with a natural
share of stop words are text. In scripts for which no stop words are known, whole
sentences take their place. Short or unusual blocks stay open, and the second
pass gives them the label of the nearest decided neighbour. An article or main
element bounds that search: blocks outside it are boilerplate, and its own open
blocks look at each other only. Where the first pass finds no text on a page, open
blocks with whole sentences are its text.

What marks a container as boilerplate by its class, id or role can be wrong about
a wrapper. Long natural text well below such a container lifts the mark from all
blocks that far down. A form that holds most of a page's text is its frame, not a
form to fill in, and counts as a plain container.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arremate.llm.common import table

#: Frequent short words of English, German, French, Spanish, Portuguese and Italian.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
this to was we were which will with you
aber als am auf aus bei das dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht noch sich
sie sind so und von war wie wird zu zum zur
au aux avec ce ces dans du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que qui sa se
ses son sont sur un une vous
al como con de del el ella entre esta este hay las lo los me mi más no o para pero por si sin su sus también una y ya
ao com da do dos ela ele em foi mas na nas nos num os pelo que seu sua são uma às
alla anche che chi dal dalla degli dei della delle di gli ha hanno ho i nel nella non per più questo sono tra uno
""".split())

#: The rest of a tag after its name: quotes only count where a value starts, and the end of the page closes a tag.
_REST = r"(?:[^>=]++|=\s*+(?>\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)\b{_REST}(?<=/)>"
    r"|<(script|style|noscript|template|svg|math|iframe|object|textarea|select|title)(?![\w:-])"
    rf"{_REST}(?:>|\Z).*?(?:</\1(?![\w:-])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*+)({_REST})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
#: Numbers of characters too long to be any; reading them as numbers would fail.
ENDLESS_REFERENCE = re.compile(r"&#[0-9]{1000,}+;?")
BLOCKS = frozenset("""
address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section summary table tbody td
tfoot th thead tr ul
""".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
VOID = frozenset(("hr",))
BOILERPLATE = frozenset("nav footer aside header menu button dialog fieldset label legend option".split())
#: Names in class, id or role that mark a part of the page as boilerplate.
MARKS = re.compile(
    r"""ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|nav\w*|menu|breadcrumbs?|pagination
    |pager|sidebar|footer|masthead|header|toolbar|share|sharing|social|related|recommend\w*|newsletter|subscribe|signup|login
    |comments?|commentlist|disqus|reply|respond|search|widget|alert|contentinfo|complementary""".replace("\n    ", ""))
#: What may stand beside them in a name. Others, as in has-sidebar, tell of the layout.
BESIDE = frozenset("""
site page main global top bottom left right primary secondary mobile desktop bar box area block section container wrapper
inner content body list item items link links text title form button buttons icons posts articles slot unit
""".split())
#: Readers' comments are natural text too, so that their length says nothing against the mark.
COMMENTS = frozenset(("comment", "comments", "commentlist", "disqus"))
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
UNMARKED, MARKED, CERTAIN = 0, 1, 2
FAR = 2  # levels below a marked container from which long text can lift the mark

LONG = 80  # characters from which a block is judged by its stop words
STOP_SHARE = 0.12
LINK_SHARE = 0.5
FRAME_SHARE = 0.5  # of a page's text that makes a form its frame
#: Letters of scripts that write a word in one or two characters.
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")
SENTENCE_END = re.compile("[.!?\u2026](?=[\\s\"'\u00bb\u201d)]|\\Z)|[\u3002\uff01\uff1f\u061f\u06d4\u0964\u1362]")
#: Letters beyond the Latin ones.
OTHER_SCRIPT = re.compile("[^\\W\\d_\u0000-\u024f\u1e00-\u1eff]")
TEXT, OPEN, OTHER = 1, 0, -1


@lru_cache(10_000)
def mark_of(attributes: str) -> int:
    """Whether the attributes of an element mark it as boilerplate, and whether its text can lift the mark."""
    mark = UNMARKED
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "style" and NOT_SHOWN.search(value):
            return CERTAIN
        if name in ("class", "id", "role"):
            for token in value.lower().replace("side-bar", "sidebar").split():
                parts = [p for p in re.split("[-_]+", token) if p]
                marks = [p for p in parts if MARKS.fullmatch(p)]
                if marks and all(p in marks or p in BESIDE or p.isdigit() for p in parts):
                    if not COMMENTS.isdisjoint(marks):
                        return CERTAIN
                    mark = MARKED
    return mark


def plain(text: str) -> str:
    """Text between tags with its character references decoded and white space made single."""
    return " ".join(html.unescape(ENDLESS_REFERENCE.sub("\ufffd", text)).split())


def blocks_of(page: str) -> list[tuple[str, int, bool, bool, bool, tuple[int, int, bool, bool] | None]]:
    """(text, characters in links, inside boilerplate, inside an article, is a heading, mark) in page order.

    The mark is that of the nearest container marked by its attributes, if these
    alone make the block boilerplate: (place of the container, levels below it,
    whether it stands in an article, whether it is a form).
    """
    out, parts, links = [], [], 0
    # Open block elements, what they make of their text, and the mark they are under.
    stack: list[tuple[str, int, tuple[int, int, bool, bool] | None]] = []
    is_open: Counter[str] = Counter()  # how often each name stands on the stack
    state, mark, in_link, heading, at = OPEN, None, False, False, 0

    def text_until(end: int) -> int:
        raw = page[at:end]
        parts.append(raw)
        return len(raw.strip()) if in_link else 0

    for m in TOKEN.finditer(page):
        if m.start() > at:
            links += text_until(m.start())
        at = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            in_link = not m[2]
        elif name == "br" or m[1]:
            parts.append(" ")
        elif name in BLOCKS:
            text = plain("".join(parts))
            if text:
                out.append((text, links, state == OTHER, state == TEXT, heading, mark))
            parts, links = [], 0
            if m[2]:
                while is_open[name]:
                    closed = stack.pop()[0]
                    is_open[closed] -= 1
                    if closed == name:
                        break
            elif name not in VOID:
                if name in ("p", "li", "dd", "dt", "td", "th", "tr", "option") or name in HEADINGS:
                    if stack and stack[-1][0] == name:  # these close their own kind
                        is_open[stack.pop()[0]] -= 1
                above, over = stack[-1][1:] if stack else (OPEN, None)
                under = over and (over[0], over[1] + 1, *over[2:])
                in_article = over[2] if over else above == TEXT
                found = mark_of(m[4]) if m[4].strip() and name not in ("html", "body") else UNMARKED
                if name in ("article", "main"):
                    kind = OTHER if above == OTHER and found or "comment" in m[4].lower() else TEXT
                    under = None
                elif above == OTHER and not over:
                    kind = OTHER
                elif found == CERTAIN or name in BOILERPLATE and not (name == "header" and in_article):
                    kind, under = OTHER, None
                elif name == "form":
                    kind, under = OTHER, None if found or over else (m.start(), 0, in_article, True)
                elif found:
                    kind, under = OTHER, (m.start(), 0, in_article, False)
                else:
                    kind = above
                stack.append((name, kind, under))
                is_open[name] += 1
            state, mark = stack[-1][1:] if stack else (OPEN, None)
            heading = bool(stack) and stack[-1][0] in HEADINGS
    if at < len(page):
        links += text_until(len(page))
    text = plain("".join(parts))
    if text:
        out.append((text, links, state == OTHER, state == TEXT, heading, mark))
    return out


def width(text: str) -> int:
    """Characters of a text, where those of dense scripts count three times."""
    return len(text) if text.isascii() else len(text) + 2 * len(DENSE.findall(text))


def first_pass(text: str, links: int, boilerplate: bool) -> int:
    """TEXT, OTHER or OPEN for one block by itself."""
    if boilerplate or links > LINK_SHARE * len(text):
        return OTHER
    if width(text) < LONG:
        return OPEN
    if not text.isascii() and 2 * len(OTHER_SCRIPT.findall(text)) > len(text):
        return TEXT if SENTENCE_END.search(text) else OPEN
    words = [w.strip(".,;:!?%*#$&|()\"'") for w in text.lower().split()]
    return TEXT if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) else OPEN


def has_sentence(text: str) -> bool:
    """Whether an open block reads like text in a language without known stop words, or like a short paragraph."""
    return width(text) >= LONG / 2 and SENTENCE_END.search(text) is not None


def without_wrong_marks(blocks: list[tuple]) -> list[tuple]:
    """The blocks, with marks lifted from containers that hold long natural text far below, and from page frames."""
    wrong, in_form, spoken, judged = set(), Counter(), set(), 0
    for text, links, boilerplate, _, _, mark in blocks:
        if mark or not boilerplate:
            judged += len(text)
        if mark and mark[3]:
            in_form[mark[0]] += len(text)
            if links <= LINK_SHARE * len(text) and has_sentence(text):
                spoken.add(mark[0])
        elif mark and mark[1] >= FAR and first_pass(text, links, False) == TEXT:
            wrong.add(mark[0])
    frames = {form for form in spoken if in_form[form] > FRAME_SHARE * judged}
    return [(*b[:2], False, b[5][2], *b[4:]) if b[5] and (b[5][0] in frames or b[5][1] >= FAR and b[5][0] in wrong) else b
            for b in blocks]


def main_text(page: str | None) -> str:
    """Main text of one page; empty for a null or empty page or one without text."""
    blocks = without_wrong_marks(blocks_of(page or ""))
    inside = any(b[3] for b in blocks)
    labels = [first_pass(b[0], b[1], b[2] or inside and not b[3]) for b in blocks]
    if TEXT not in labels:
        labels = [TEXT if label == OPEN and has_sentence(b[0]) else label for b, label in zip(blocks, labels, strict=True)]
    final = list(labels)
    before: list[int | None] = []  # position of the nearest decided block before each block
    seen = None
    for i, label in enumerate(labels):
        before.append(seen)
        # Where an article element bounds the text, what stands outside it decides nothing within it.
        if label != OPEN and (not inside or blocks[i][3]):
            seen = i
    seen = None
    for i in range(len(labels) - 1, -1, -1):
        if labels[i] == OPEN:
            left, right = before[i], seen
            if left is None and right is None:
                final[i] = TEXT
            elif right is None or left is not None and not blocks[i][4] and i - left < right - i:
                final[i] = labels[left]
            elif left is not None and i - left == right - i:  # as near: a sentence goes with text, other words with the rest
                side = max if inside or SENTENCE_END.search(blocks[i][0]) else min
                final[i] = labels[right] if blocks[i][4] else side(labels[left], labels[right])
            else:
                final[i] = labels[right]
        elif not inside or blocks[i][3]:
            seen = i
    return " ".join(b[0] for b, label in zip(blocks, final, strict=True) if label == TEXT)


def extract(column: str) -> Column:
    """The main text of a column of pages, each judged by itself and whole."""
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None).astype(object)

    return F.pandas_udf(texts, "string")(column)


def with_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the main text in ``text_column``; every row is kept, repeated ones too.

    A null or empty page has the empty text, and an empty table stays empty. A
    column that is already named ``text_column`` is replaced.
    """
    return pages.withColumn(text_column, extract(html_column))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return (with_main_text(table(spark, folder, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))

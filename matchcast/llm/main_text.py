"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block of the page (paragraph, heading,
list item, cell). A line weighs as much as its text outside links is long; lines of
menus, adverts, forms and other parts that are not the article weigh nothing.
Main text starts where the weight within a sliding window of lines rises from
nothing to its first surge, and ends where it dives to nothing after the last one.
All lines of the article between the two are kept, short ones and lists of links too;
lists of links before and after them count as menus. Pages of short lines only, such as
verse, have no surge and keep every line from the first weight to the last.

Names of elements can mislead: a form may span the page, and a wrapper may be called
`sidebar`. So a part that could be a wrapper counts as article if it holds most of the
text of the page, or of the article around it. Comments, adverts, menus and the like
can be longer than the article; they count only if there is hardly any other text.

If the page declares elements as articles, the search covers the lines in them. Of several
articles those count that hold at least a quarter of the longest one's text and don't stand
among comments, adverts or the like; shorter ones are teasers or replies.

Markup is read in one forward pass, as browsers do: a quote opens a value only behind an equals
sign, and a tag that never ends takes the rest of the page with it. So broken and very long
pages take time in proportion to their length.

Null, empty and text-free pages give an empty text. Every row gets its own, repeated ids too.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that break a line, elements beside the article, and names in class, id or role
# attributes that mark such parts, alone or together with words for a place or a shape.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre
    section summary table tbody td tfoot th thead tr ul""".split())
BESIDE = frozenset("""aside button dialog fieldset footer form head iframe menu nav noscript object select
    svg template""".split())
MARKED = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices
    popup promo promoted recommendations recommended related replies share sharing sidebar signup social sponsor
    sponsored subscribe teaser teasers toolbar trending widget""".split())
SHAPES = frozenset("""area bar block bottom box button buttons container inner item items left link links list
    main outer page post posts primary region right row secondary section site top wrap wrapper""".split())
# Of these, elements that never hold the article, and those that may be wrapped around it.
NEVER = frozenset("button head iframe noscript object select svg template".split())
WRAPPERS = frozenset("""banner disclaimer fieldset form header masthead modal newsletter notice notices popup share
    sharing sidebar signup social subscribe toolbar widget""".split())
DECLARED = frozenset(["article", "main"])
# Elements that hold others; a name that only begins with a marking word is a hint for these.
HOLDERS = frozenset("div ol section table ul".split())
ENDED_BY_BLOCKS = frozenset(["p", "li", "dt", "dd", "option"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

ATTRIBUTES = r"""(?:[^>=]++ | =\s*+(?:"[^"]*+(?:"|\Z) | '[^']*+(?:'|\Z))?+)*+"""
TAG = re.compile(rf"""<!--.*?(?:-->|\Z) | <!\[CDATA\[.*?(?:\]\]>|\Z) | <[!?][^>]*>?
    | <(script|style|textarea|title|noframes|xmp)(?=[\s/>]){ATTRIBUTES}>.*?(?=</\1[\s/>]|\Z)
    | <(/?)([a-z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

WORD = re.compile(r"\w")
WINDOW = 3
SURGE = 80


@dataclass(eq=False)
class Part:
    """An element whose name says that it is beside the article."""

    tag: str
    wraps: bool  # it may be wrapped around the article
    around: Part | None
    article: Article | None  # the declared article it is in
    place: int = 0  # among the open parts
    level: int = 0  # open elements of its tag, itself included
    size: int = 0  # weight of the lines in it
    left_out: bool = True

    def __post_init__(self) -> None:
        self.never = self.tag in NEVER or (self.around is not None and self.around.never)
        self.apart = not self.wraps or (self.around is not None and self.around.apart)


@dataclass(eq=False)
class Article:
    """An element that declares itself an article."""

    around: Article | None
    beside: bool  # it stands among comments, adverts or the like, or is named so
    floor: int  # open parts around it; they say nothing about the lines in it
    size: int = 0  # weight of the lines in it


def _marks(tag: str, attributes: str, declared: bool) -> tuple[set[str], bool]:
    """What names an element as beside the article, empty if nothing does; whether that is only a hint."""
    if tag in BESIDE or (tag == "header" and not declared):
        return {tag}, False
    marks: set[str] = set()
    hints: set[str] = set()
    if attributes and tag not in ("html", "body"):
        for found in NAMES.finditer(attributes):
            for name in "".join(filter(None, found.groups())).lower().split():
                words = re.findall("[a-z]+", name)
                if MARKED | SHAPES >= set(words):
                    marks |= MARKED & set(words)
                elif tag in HOLDERS and words[0] in MARKED:
                    hints.add(words[0])
    return marks or hints, not marks


def _leave_out(parts: list[Part], lines: list[tuple[str, int, Part | None, Article | None]]) -> None:
    """Settle which parts are left out, by how much of the text around them they hold."""
    every, core = Counter(), Counter()  # weight by article, and that outside of comments and the like
    for _, weight, part, article in lines:
        every[article] += weight
        core[article] += 0 if part and part.apart else weight
    bare = {article for article in every if core[article] < SURGE <= every[article]}
    for _, weight, part, article in lines:
        if part and article == part.article and (article in bare or not part.apart):
            part.size += weight
    for part in reversed(parts):
        if part.around:
            part.around.size += part.size
    for part in parts:
        total = every if part.article in bare else core
        if part.never or part.around and part.around.left_out:
            continue
        if part.wraps:
            part.left_out = 2 * part.size <= total[part.article]
        else:
            part.left_out = part.article not in bare


def _line(text: list[str]) -> str:
    return " ".join(html.unescape("".join(text)).split())


def _articles(articles: list[Article], lines: list[tuple[str, int, Part | None, Article | None]]
              ) -> set[Article | None]:
    """The declared articles whose lines may be main text; None stands for the page outside of them."""
    outside = 0
    for _, weight, part, article in lines:
        if part and part.left_out:
            continue
        if article:
            article.size += weight
        else:
            outside += weight
    for article in reversed(articles):
        if article.around:
            article.around.size += article.size
    able = [a for a in articles if not a.beside and a.size]
    if not able and (outside >= SURGE or not articles):
        return {None}
    able = able or articles
    most = max(a.size for a in able)
    return {a for a in able if 4 * a.size >= most}


def page_lines(page: str) -> tuple[list[tuple[str, bool, int]], bool]:
    """The page's lines with whether each may be main text, and its weight; whether it declares an article."""
    lines: list[tuple[str, int, Part | None, Article | None]] = []
    text: list[str] = []
    linked: list[int] = []  # places in `text` that are in a link
    in_link = False
    parts: list[Part] = []
    inside: list[Part] = []  # open parts, outermost first
    by_tag: dict[str, list[Part]] = defaultdict(list)  # the same by tag
    opened: Counter[str] = Counter()
    articles: list[Article] = []
    declared: list[Article] = []  # open ones, outermost first
    at = 0

    def part_here() -> Part | None:
        """The innermost open part of the article at hand, or of the page outside of any."""
        return inside[-1] if len(inside) > (declared[-1].floor if declared else 0) else None

    def end_line() -> None:
        line = _line(text)
        if line:
            weight = len(line)
            if linked:
                for i in linked:
                    text[i] = " "
                own = _line(text)
                weight = len(own) if WORD.search(own) else 0
            part = part_here()
            lines.append((line, 0 if part and part.never else weight, part, declared[-1] if declared else None))
        text.clear()
        linked.clear()

    def leave(place: int) -> None:
        while len(inside) > place:
            by_tag[inside.pop().tag].pop()

    for found in TAG.finditer(page):
        if in_link:
            linked.append(len(text))
        text.append(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        closing = found[2] == "/"
        if tag == "br":
            text.append(" ")
        if tag == "a":
            in_link = not closing and "href" in found[4].lower()
        if tag in BLOCKS or tag in BESIDE:
            end_line()
            in_link = False  # a link left open must not swallow the rest of the page
            if inside and tag in BLOCKS and inside[-1].tag in ENDED_BY_BLOCKS:
                leave(len(inside) - 1)  # a paragraph ends without saying so
        if tag in DECLARED:
            if not closing:
                part, around = part_here(), declared[-1] if declared else None
                beside = bool(part and part.apart or around and around.beside or _marks(tag, found[4], True)[0])
                declared.append(Article(around, beside, len(inside)))
                articles.append(declared[-1])
            elif declared:
                leave(declared.pop().floor)
        elif closing:
            opened[tag] = max(0, opened[tag] - 1)
            if by_tag[tag] and by_tag[tag][-1].level > opened[tag]:
                end_line()
                leave(by_tag[tag][-1].place)
        elif tag not in VOID:
            opened[tag] += 1
            marks, hint = _marks(tag, found[4], bool(declared))
            if marks:
                end_line()
                part = Part(tag, hint or marks <= WRAPPERS, part_here(), declared[-1] if declared else None,
                            len(inside), opened[tag])
                for known in (parts, inside, by_tag[tag]):
                    known.append(part)
    text.append(page[at:])
    end_line()
    _leave_out(parts, lines)
    chosen = _articles(articles, lines)
    result = []
    for line, weight, part, article in lines:
        good = not (part and part.left_out) and article in chosen
        result.append((line, good, weight if good else 0))
    return result, None not in chosen


def main_text(page: str) -> str:
    lines, declared = page_lines(page)
    if declared:  # what lies between parts of an article doesn't separate them
        lines = [line for line in lines if line[1]]
    if lines:
        weights = [weight for _, _, weight in lines]
        levels = [sum(weights[i:i + WINDOW]) for i in range(len(lines))]
        surge = SURGE if max(levels) >= SURGE else min(1, max(levels))
        surges = [i for i, level in enumerate(levels) if level >= surge]
        start, end = surges[0], surges[-1]
        while start > 0 and levels[start - 1]:
            start -= 1
        while end + 1 < len(levels) and levels[end + 1]:
            end += 1
        lines = lines[start:end + WINDOW]
    return "\n\n".join(line for line, good, _ in lines if good)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Every row's page_id, url, text (its main text) and n_chars (code points)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html")).mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")

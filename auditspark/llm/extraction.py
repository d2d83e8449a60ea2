"""Main-text extraction from web pages by tag-path ratios.

A page is read as blocks of text, each with its path of tags from the root. Text in the article
shares few paths and has long, punctuated runs; menus and lists of links have many short ones. For
each path the text length and the punctuation per block are summed, smoothed with the path's
siblings, fused into one score and compared with the page's best path.

Elements that say what they are (navigation, footers, adverts, forms, comments and the like) are no
content whatever their score. An article or main element adds half of its best path's score to all
paths in it: one that holds the story stays whole, with its lists and links, while a teaser marked as
an article gains little and cannot hide a story that stands elsewhere. Whatever its name, the element
that holds nearly all chosen text is the story's, and its short blocks, such as list items and table
cells, are kept with it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.tables import text_of

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
SPACE = re.compile(r"\s+")

#: Elements within a line of text; all others start a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
ASIDE = frozenset("aside button dialog footer form head header menu nav".split())
#: Words in a class, id or role that mark an element as no part of the article.
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary "
                  "contentinfo cookie cookies disqus footer form header menu nav navbar navigation newsletter notice "
                  "popup promo related replies search share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Words that layout names add to these.
FILLERS = frozenset("area article bar block bottom box button buttons c col column container content entry fixed global group "
                    "icons inner item items js l left link links list local main outer page panel post posts primary right "
                    "row secondary section site slot sticky top unit wrap wrapper x".split())
#: Elements whose ids are link targets.
ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 p section li dt dd tr td th figure blockquote".split())
#: Elements whose end tag may be missing: the next of the same group ends them.
ENDED_BY = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
OUTER = frozenset(["", "html", "body"])
NESTING = frozenset("ul ol dl table div article section main body".split())
#: An article or main element in a path.
ARTICLE = re.compile(r"/(?:article|main)(?=/|$)")
LEAST_SHARE, ARTICLE_SHARE = 0.2, 0.5
#: Share of the chosen text that the story's element holds at least.
STORY_SHARE = 0.8


def _marked(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element holds something else than the article.

    A name marks an element if it consists of layout words alone: "site-footer" does, "social-science"
    and "has-sidebar" don't. Ids of headings, sections and paragraphs are link targets made from their
    text and say nothing. An article may have its own header, and articles inside it may be its readers'
    comments.
    """
    if tag in ASIDE and not (tag == "header" and inside):
        return True
    if tag in ("html", "body", "main") or tag == "article" and not inside or not attributes:
        return False
    marks = MARKS - {"header"} if inside else MARKS
    for found in NAMES.finditer(attributes):
        if found[1].lower() == "id" and tag in ANCHORED:
            continue
        for name in CAMEL.sub("-", found[2] or found[3] or found[4] or "").lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if words & marks and words <= marks | FILLERS:
                return True
    return False


def blocks(page: str) -> Iterator[tuple[str, bool, str, int, tuple[int, ...]]]:
    """The text blocks of a page in order: path, whether it lies in an article, text, length of links,
    and the numbers of the elements around it, without the page's body."""
    path: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]  # tag, left out, in an article, number
    elements: tuple[int, ...] = ()
    parts: list[str] = []
    at = links = 0
    where = path[0]
    name = ""

    def block() -> Iterator[tuple[str, bool, str, int, tuple[int, ...]]]:
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            yield name, where[2], text, links, elements

    for token in [*TOKEN.finditer(page), None]:
        text = page[at:token.start() if token else len(page)]
        if text and not path[-1][1]:
            if not parts:
                where, name = path[-1], "/".join(tag for tag, *_ in path if tag not in INLINE)
                elements = tuple(number for tag, _, _, number in path if tag not in OUTER)
            parts.append(text)
            links += len(text) if any(tag == "a" for tag, *_ in path) else 0
        if token is None:
            break
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            yield from block()
            parts, links = [], 0
        elif tag == "br":
            parts and parts.append(" ")
        if token[2]:
            for depth in range(len(path) - 1, 0, -1):
                if path[depth][0] == tag:
                    del path[depth:]
                    break
                if tag in INLINE and path[depth][0] not in INLINE:
                    break
        elif tag not in VOID:
            ends = ENDED_BY.get(tag, {"p"} if tag not in INLINE else set())
            for depth in range(len(path) - 1, 0, -1):
                if path[depth][0] in ends:
                    del path[depth:]
                    break
                if path[depth][0] in NESTING:
                    break
            _, out, inside, _ = path[-1]
            path.append((tag, out or _marked(tag, token[4] or "", inside), inside or tag in ("article", "main"), token.end()))
    yield from block()


def _story(found: list[tuple], chosen: list[bool]) -> int:
    """The innermost element that holds nearly all chosen text; 0 if that is the whole page."""
    held: dict[int, int] = defaultdict(int)
    for (_, _, text, _, around), use in zip(found, chosen):
        for element in around[:-1] if use else ():  # the last one is the block's own
            held[element] += len(text)
    most = STORY_SHARE * max(held.values(), default=0)
    return max((element for element, length in held.items() if length >= most), default=0)


def main_text(page: str) -> str:
    """The article of a page, one line per block; empty if it has none."""
    found = list(blocks(page))
    totals: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for path, _, text, links, _ in found:
        total = totals[path]
        total[0] += max(0, len(text) - 2 * links)
        total[1] += sum(map(text.count, ".,;:!?"))
        total[2] += 1
    score = {path: (length / n) * (1 + marks / n) for path, (length, marks, n) in totals.items()}
    parent: dict[str, float] = defaultdict(float)
    article: dict[str, float] = defaultdict(float)
    around = {path: [path[:m.end()] for m in ARTICLE.finditer(path)] for path in score}
    for path, value in score.items():
        parent[path.rpartition("/")[0]] = max(parent[path.rpartition("/")[0]], value)
        for outer in around[path]:
            article[outer] = max(article[outer], value)
    fused = {path: (value + parent[path.rpartition("/")[0]]) / 2 + ARTICLE_SHARE * (article[around[path][-1]] if around[path] else 0)
             for path, value in score.items()}
    least = LEAST_SHARE * max(score.values(), default=0.0)
    chosen = [fused[path] >= least and (inside or 2 * links <= len(text) and fused[path] > 0) for path, inside, text, links, _ in found]
    story = _story(found, chosen)
    return "\n".join(text for (_, inside, text, links, elements), use in zip(found, chosen)
                     if use or story in elements and (inside or 2 * links <= len(text)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article text of every row of ``pages`` (``page_id, url, html``).

    Returns ``page_id, url, text, n_chars``. Character references are decoded, white space inside a
    block becomes one space, and blocks are joined by a line break. Null and empty pages and pages
    without an article give an empty text. Each page is read once, without a shuffle.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    texts = pages.select(F.col("page_id").cast("string"), F.col("url").cast("string"), text_of("html").alias("html")).mapInPandas(
        extract, "page_id string, url string, text string, n_chars long")
    return texts.withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))

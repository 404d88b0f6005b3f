"""The main text of web pages, found by the distribution of text over lines.

The page is turned into lines, one per block element. Elements that never hold the article (menus,
adverts, forms, scripts and the like) are taken out, unless one turns out to hold most of the page.
Where the page marks its article, that is the main text. Elsewhere text lengths are summed over a
sliding window of lines: where text outside links surges, a stretch begins, and where it dives to
nothing, it ends. Stretches that are mostly links are no text, however long they are.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stridekit.llm.common import read

#: Lines that are summed.
WINDOW = 3
#: Beside a marked article, a stretch is main text only if its peak is this share of the highest one.
PEAK_SHARE = 0.25
#: Text outside links is at least this share of a stretch of text.
PLAIN_SHARE = 0.5

MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)"""
    r"""(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+(?=>)|[^>]*)>?|<[!?][^>]*>?""", re.DOTALL)
#: Elements whose content is not text of the page.
RAW = {"script", "style", "template", "textarea", "title", "noscript", "iframe", "svg", "math",
       "object", "canvas", "audio", "video"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "button", "select", "dialog", "head"}
ARTICLE = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp",
          "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
#: Elements that a new block ends if they are still open, and lists, whose items end each other.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ITEMS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
#: Words in a class, id or role that mark what surrounds an article.
AROUND = re.compile(
    r"""(?:class|id|role)\s*=\s*(?:"[^"]*?|'[^']*?)(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(ads?|advert\w*|banner|sponsor\w*|promo\w*|"""
    r"""cookies?|consent|notice|popup|modal|newsletter|subscribe|menu|navbar|navigation|breadcrumbs?|"""
    r"""sidebar|complementary|contentinfo|comments?|disqus\w*|replies|share|sharing|social|related|"""
    r"""login|search|widget|pagination|alert)(?![a-z])""", re.IGNORECASE)


#: What is left out even if it is longer than the article.
NEVER_TEXT = re.compile("comment|disqus|repl|cookie|consent", re.IGNORECASE)


class Line(NamedTuple):
    """A block's text, how much of it stands outside links, whether an article holds it, and the
    elements to be left out that hold it: those within the article, and those around it."""

    text: str
    plain: int
    article: bool
    within: tuple[int, ...]
    around: tuple[int, ...]


def left_out(name: str, attributes: str, article: bool) -> str | None:
    """Why an element is to be left out: its name or the word that marks it."""
    if name in ASIDE or name == "header" and not article:
        return name
    if name in ARTICLE | {"html", "body"} or article and name in HEADINGS:
        return None
    marked = AROUND.search(attributes)
    return marked[1] if marked else None


def text_lines(html: str) -> tuple[list[Line], set[int]]:
    """The page's lines, and which of the elements to be left out may hold the article after all."""
    lines: list[Line] = []
    parts: list[str] = []
    opened: list[tuple[str, int]] = []  # name and number of the element, 0 for ordinary ones
    wrappers: set[int] = set()
    plain = at = links = depth = count = 0
    raw = ""

    def add(text: str) -> None:
        nonlocal plain
        parts.append(unescape(text))
        plain += 0 if links else len(text.strip())

    def close() -> None:
        nonlocal plain
        if text := " ".join("".join(parts).split()):
            outer = next((i for i, (name, _) in enumerate(opened) if name in ARTICLE), None)
            around, within = ([n for _, n in some if n] for some in (opened[:outer], opened[outer:] if outer is not None else []))
            lines.append(Line(text, plain, outer is not None, tuple(within), tuple(around)))
        parts.clear()
        plain = 0

    def end(names: set[str], within: set[str]) -> None:
        """End the innermost open element of these names, unless one of ``within`` is nearer."""
        for i in range(len(opened) - 1, -1, -1):
            if opened[i][0] in names:
                close()
                del opened[i:]
                return
            if opened[i][0] in within:
                return

    for tag in MARKUP.finditer(html):
        name, ends = (tag["name"] or "").lower(), tag["end"] == "/"
        if raw:
            if name == raw:
                depth += -1 if ends else 1
                at, raw = tag.end(), raw if depth else ""
            continue
        add(html[at:tag.start()])
        at = tag.end()
        if name in RAW and not ends:
            raw, depth = name, 1
        elif name == "br":
            parts.append(" ")
        elif not name or name in VOID and name in INLINE:
            continue
        elif ends:
            if name not in INLINE:
                close()
            end({name}, ARTICLE - {name})
        else:
            if name not in INLINE:
                close()
                end({"p"}, {other for other, _ in opened} - INLINE - {"p"})
            if name in ITEMS:
                end({"dt", "dd"} if name in ("dt", "dd") else {name}, ITEMS[name])
            why = None if name in VOID else left_out(name, tag["attributes"], any(n in ARTICLE for n, _ in opened))
            if why:
                close()
                count += 1
                if name not in ASIDE - {"form"} and not NEVER_TEXT.search(why):
                    wrappers.add(count)
            # Of inline elements only those to be left out matter, and others of their name in them.
            if name not in VOID and (name not in INLINE or why or any(n == name for n, _ in opened)):
                opened.append((name, count if why else 0))
        if name == "a":
            links = 0 if ends else 1
    if not raw:
        add(html[at:])
    close()
    return lines, wrappers


def main_text(html: str | None) -> str:
    """The page's article: its blocks in page order, one to a line."""
    lines, wrappers = text_lines(html or "")
    has_article = any(line.article for line in lines)
    held = Counter()
    for line in lines:
        held.update(dict.fromkeys(line.within, line.plain))
        # What surrounds an article is never needed to keep it.
        held.update(dict.fromkeys(line.around, 0 if has_article else line.plain))
    most = sum(line.plain for line in lines) / 2
    gone = {n for n in held if n not in wrappers or held[n] <= most}
    # An article inside something to be left out counts only if there is no other.
    marked = any(line.article and gone.isdisjoint(line.within + line.around) for line in lines)

    def kept(line: Line) -> bool:
        return gone.isdisjoint(line.within) and (line.article and not marked or gone.isdisjoint(line.around))

    article = {i for i, line in enumerate(lines) if line.article and kept(line)}
    stretches: list[list[int]] = [[]]
    for i, line in enumerate(lines):
        if i in article or not kept(line):
            stretches.append([])
        elif line.plain or stretches[-1]:
            stretches[-1].append(i)
    sums = [sum(line.plain for line in lines[i:i + WINDOW]) for i in range(len(lines))]
    highest = max((sums[i] for i in article), default=0)
    chosen = set(article)
    for stretch in stretches:
        while stretch and not lines[stretch[-1]].plain:
            stretch.pop()
        texts = [lines[i] for i in stretch]
        peak = max((sum(line.plain for line in texts[i:i + WINDOW]) for i in range(len(texts))), default=0)
        if (sum(line.plain for line in texts) >= PLAIN_SHARE * sum(len(line.text) for line in texts)
                and peak >= PEAK_SHARE * highest):
            chosen.update(stretch)
    return "\n".join(lines[i].text for i in sorted(chosen))


@F.arrow_udf(StringType())
def main_text_column(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_text(pages: DataFrame, *, text_column: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole ``html`` in ``text_column``, which replaces a
    column of that name. A null or empty page, or one without text, gives an empty text."""
    rows = pages.drop(text_column).select(F.struct("*").alias("row"), "html")
    return rows.select("row.*", main_text_column("html").alias(text_column))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_text(read(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

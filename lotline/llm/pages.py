"""Main text of web pages by rules for blocks, in two passes.

The first pass classifies each block of text by the element that holds it,
its length, its share of link text and, in languages with a list of them, its
density of stop words. Short blocks stay undecided; the second pass gives them
the label of the nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lotline.llm.text import by_volume, utf8

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/a-z][^>]*(?:>|\Z)", re.I | re.S)
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table
tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no main text, by name, role or words of their class and id.
ASIDE = frozenset("nav footer aside form menu button select dialog head".split())
ROLES = re.compile(r"""\brole\s*=\s*["']?(navigation|banner|contentinfo|complementary|search|dialog|alert|form)\b""", re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ASIDE_NAME = re.compile(r"""(?:^|\s)(?!\S*\b(?:has|with|no)[_-])(?:
    (?:\S+[_-])?(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|alert|
    popup|modal|overlay|newsletter|subscribe|signup|login|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|
    pagination|pager|masthead|topbar|footer|copyright|comments?|respond|replies|disqus|recommended|
    sharing|social|toolbar|search)(?:[_-]\S+)?
    |(?:(?:post|article|entry|page|social)[_-])?(?:related|share)
    (?:[_-](?:posts?|articles?|stories|links?|content|items?|news|reading|list|box|bar|buttons?|icons?|tools?))?)(?=\s|$)""", re.I | re.X)
HEADER_NAME = re.compile(r"(?:^|\s)(?:\S+[_-])?header(?:[_-]\S+)?(?=\s|$)", re.I)
ARTICLES = frozenset("article main".split())
# A form with one of these wraps the page and is no form to fill in.
LANDMARK = re.compile(r"<(?:article|main|h1|nav|header|footer|aside)\b", re.I)
FORM = re.compile(r"<form\b", re.I)
FORM_END = re.compile(r"</form\b", re.I)
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = {
    "en": "the and of to in is that for with on are was be this it or from by an at a not as he they his her have has had but",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie",
    "fr": "de la le et les des en un une du que est dans pour qui sur par avec pas au il ne ce se plus à sont ou son mais",
    "es": "de la que el en y los se del las un por con una para su al es como más o lo no ha sus pero este sí entre",
}
STOP_SETS = [frozenset(v.split()) for v in STOP_WORDS.values()]

SHORT = 70  # characters
SENTENCE_ENDS = ".!?…。！？"
FEW_STOP_WORDS, MANY_STOP_WORDS, MANY_LINKS = 0.2, 0.3, 0.3
PROSE = 0.25  # share of a page's long text with many stop words that tells its language
LANGUAGE = re.compile(r"""<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", re.I)
LISTINGS = frozenset("pre td th".split())  # hold code and data, which have few stop words


def set_aside(name: str, attributes: str, within: bool | None) -> bool:
    """Whether an element holds no main text; an article's own header does, whatever element it is."""
    if name in ASIDE or name == "header" and within is None:
        return True
    if not attributes or name in ("html", "body", "main", "header"):
        return False
    names = ["".join(m) for m in NAMES.findall(attributes)]
    return (bool(ROLES.search(attributes)) or any(map(ASIDE_NAME.search, names))
            or within is None and any(map(HEADER_NAME.search, names)))


class Elements:
    """The elements that are open at one place of a page, each with its mark.

    They are counted by name, in all and since the innermost article began, so
    that neither deep nesting nor stray end tags make a page slow."""

    def __init__(self):
        self.stack: list[tuple[str, bool | None]] = [("", None)]
        self.names, self.inner = Counter(), [Counter()]

    def open(self, name: str, marked: bool | None) -> None:
        if name in ARTICLES:
            self.inner.append(Counter())
        self.stack.append((name, marked))
        self.names[name] += 1
        self.inner[-1][name] += 1

    def close(self, name: str) -> None:
        """End an element and all within it; a stray end tag closes nothing outside the article."""
        while self.inner[-1][name]:
            last = self.stack.pop()[0]
            self.names[last] -= 1
            self.inner[-1][last] -= 1
            if last in ARTICLES:
                self.inner.pop()
            if last == name:
                return


def wrapping_forms(page: str) -> set[int]:
    """Where forms start that hold the page's own parts."""
    marks, ends = ([m.start() for m in p.finditer(page)] for p in (LANDMARK, FORM_END))
    out = set()
    for m in FORM.finditer(page):
        mark, end = bisect(marks, m.start()), bisect(ends, m.start())
        if mark < len(marks) and (end == len(ends) or marks[mark] < ends[end]):
            out.add(m.start())
    return out


def blocks(page: str, forms: bool = False) -> Iterator[tuple[str, int, bool | None, bool]]:
    """(text, characters in links, marked, listing) of every block in page order.

    ``marked`` is True within an article or main element and None elsewhere;
    ``listing`` tells code and table cells. A top heading's link counts as
    text, because it leads to the page itself.
    What stands beside the text leaves one empty block that is marked False.
    With ``forms``, forms are read like any other element.
    """
    opened, wrapping = Elements(), wrapping_forms(page)
    parts: list[str] = []
    links, at, in_link, dropped = 0, 0, False, False
    for m in [*TOKEN.finditer(page), None]:
        text, marked = page[at:m.start() if m else len(page)], opened.stack[-1][1]
        if marked is False:
            dropped = True
        elif text:
            parts.append(text)
            links += len(text) * in_link
        name = (m[3] or "").lower() if m else "html"
        if name in BLOCKS:
            if joined := " ".join(html.unescape("".join(parts)).split()):
                yield joined, 0 if opened.names["h1"] else links, marked, any(opened.names[n] for n in LISTINGS)
            elif dropped:
                yield "", 0, False, False
            parts, links, dropped = [], 0, False
        if not m:
            return
        at = m.end()
        if name == "br":
            parts.append(" ")
        if not name or name in VOID:
            continue
        if name == "a":
            in_link = not m[2]
        if name == "body":
            opened = Elements()  # closes a head left open
        if not m[2]:
            if name in BLOCKS and opened.stack[-1][0] == "p":  # a paragraph ends where the next block starts
                opened.close("p")
            within = opened.stack[-1][1]
            plain = name == "form" and (forms or m.start() in wrapping)
            aside = within is False or not plain and set_aside(name, m[4], within)
            opened.open(name, False if aside else True if name in ARTICLES else within)
        else:
            opened.close(name)


def stop_word_density(text: str) -> float:
    words = [w.strip(".,;:!?\"'()") for w in text.lower().split()]
    return max(sum(w in s for w in words) for s in STOP_SETS) / len(words)


def has_stop_words(page: str, found: list[tuple], density: list[float | None]) -> bool:
    """Whether the page is in a language whose stop words are listed."""
    declared = LANGUAGE.search(page)
    if declared and declared[1].lower() not in STOP_WORDS:
        return False
    long = [(len(text), d) for (text, *_), d in zip(found, density) if d is not None]
    return sum(n for n, d in long if d >= MANY_STOP_WORDS) >= PROSE * sum(n for n, _ in long)


def first_label(text: str, links: int, marked: bool | None, listing: bool, density: float | None) -> bool | None:
    """Main text, boilerplate, or None if the block's own text doesn't tell.

    ``density`` is None where stop words tell nothing."""
    if marked is False:
        return False
    if links > MANY_LINKS * len(text):  # a sentence around a link may be part of an article
        return None if marked and links < len(text.rstrip(SENTENCE_ENDS)) and text[-1] in SENTENCE_ENDS else False
    if len(text) < SHORT:
        return None
    if marked or density is None or density >= MANY_STOP_WORDS:
        return True
    return None if listing or density >= FEW_STOP_WORDS else False


def main_text(page: str) -> str:
    """The page's main blocks, one to a line.

    Long blocks in an article or main element are main text unless they are
    links. An undecided block takes the label of the nearest decided one, of
    those in such elements if it is in one and of the others if not; it is kept
    if two are as near and differ. If there is none, it is kept unless it stands
    outside the article or main element that holds the main text. Forms that don't
    wrap the page are left out, unless all of its long text stands in them.
    """
    text = kept_text(page, list(blocks(page)))
    if not text and FORM.search(page):
        found = list(blocks(page, forms=True))
        if any(len(block) >= SHORT and links <= MANY_LINKS * len(block) for block, links, *_ in found):
            return kept_text(page, found)
    return text


def kept_text(page: str, found: list[tuple]) -> str:
    density = [stop_word_density(text) if marked is not False and len(text) >= SHORT and links <= MANY_LINKS * len(text) else None
               for text, links, marked, _ in found]
    if not has_stop_words(page, found, density):
        density = [None] * len(found)
    labels = [first_label(*block, d) for block, d in zip(found, density)]
    inside = [marked is True for _, _, marked, _ in found]
    decided = {side: [k for k, label in enumerate(labels) if label is not None and inside[k] == side] for side in (True, False)}
    named = any(i and label is not False for i, label in zip(inside, labels))
    out = []
    for k, (text, *_) in enumerate(found):
        label = labels[k]
        if label is None:
            of = decided[inside[k]]
            at = bisect(of, k)
            near = of[max(0, at - 1):at + 1]
            least = min((abs(x - k) for x in near), default=0)
            label = any(labels[x] for x in near if abs(x - k) == least) if near else inside[k] or not named
        if label and text:
            out.append(text)
    return "\n".join(out)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row; a missing page has an empty text."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_volume(batches, "html"):
            texts = [main_text(p) for p in utf8(b, "html").to_pylist()]
            yield pa.record_batch({"page_id": b.column("page_id"), "url": b.column("url"),
                                   "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(of, "page_id long, url string, text string, n_chars long")

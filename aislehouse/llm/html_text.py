"""The main text of web pages, by the density of text among their tags.

The standard library's parser streams a page's events, from which its blocks
come as lines, each with its text and the tags in and around it. Their ratio of
text to tags is smoothed with a Gaussian over the neighbouring lines; a
threshold splits the lines into content and the rest. The article or main
element around most of the content is kept whole, with its short lines too; on a
page without one, so is the smallest container that holds all content.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislehouse.llm.batches import map_texts

#: Elements whose content is never text of the page.
UNSEEN = frozenset("script style noscript template head title svg math iframe object canvas select textarea button".split())
#: Elements that a page's head can hold; any other one ends it, with or without its end tag.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that hold what surrounds an article.
AROUND = frozenset("nav footer aside form menu dialog".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in an element's class, id or role that mark it as no part of the article. Within an article or main element
#: they only count where text is sparse too, since ids are often made from titles.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split()
)
#: Classes and ids of reader comments, which are no part of an article however long they are.
COMMENTS = re.compile(r"(comments?|replies|respond|disqus)([-_](area|body|container|content|form|item|list|section|thread|wrapper|\d+))?")
_WORDS = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Spread of the Gaussian in lines, and the share of the mean density at which content starts.
SPREAD = 2.0
THRESHOLD = 0.5


@dataclass
class Line:
    """A block's text with the containers around it, outermost first, and the tags met since the line before."""

    path: tuple[int, ...]
    names: tuple[str, ...]
    around: bool
    marked: tuple[int, ...] = ()
    wrapped: tuple[int, ...] = ()
    tags: int = 1
    parts: list[str] = field(default_factory=list)


class _Lines(HTMLParser):
    """Collects the lines of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        # Open elements: name, number, whether unseen, whether part of what surrounds the article.
        self.open: list[tuple[str, int, bool, bool]] = []
        # Numbers of elements in an article that a word marks as no part of it.
        self.marked: set[int] = set()
        # Numbers of forms and marked elements outside of articles, which some pages wrap around everything.
        self.wrappers: set[int] = set()
        self.count = 0
        self.tags = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in IN_HEAD:
            self._close_head()
        if tag in BLOCKS or tag == "br":
            self.fresh = self.fresh or tag != "br"
            if tag == "br":
                self.handle_data(" ")
        if tag in VOID:
            return
        if tag in BLOCKS:
            self._close_implied(tag)
        self.count += 1
        unseen, around = self.open[-1][2:] if self.open else (False, False)
        names = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden", "style")}
        if tag in HEADINGS:
            names.pop("id", None)
        words = set(_WORDS.findall(_CAMEL.sub(" ", " ".join(names.get(k, "") for k in ("class", "id", "role"))).lower()))
        hidden = "hidden" in names or names.get("aria-hidden") == "true" or "display:none" in names.get("style", "").replace(" ", "")
        in_article = any(name in ("article", "main") for name, *_ in self.open)
        comments = any(COMMENTS.fullmatch(word) for word in f"{names.get('class', '')} {names.get('id', '')}".lower().split())
        around = around or (tag in AROUND and tag != "form") or (tag == "header" and not in_article)
        around = around or (comments and tag not in ("html", "body", "main"))
        if tag == "form":
            self.wrappers.add(self.count)
        if tag not in ("html", "body", "article", "main") and words & MARKS:
            if in_article:
                self.marked.add(self.count)
            else:
                self.wrappers.add(self.count)
        self.open.append((tag, self.count, unseen or hidden or tag in UNSEEN, around))

    def _close_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def _close_implied(self, tag: str) -> None:
        """End an open paragraph or item that the new block can't lie in."""
        ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
        within = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == "p" or name in ends.get(tag, ()):
                del self.open[i:]
                return
            if name in within.get(tag, ()) or (name in BLOCKS and tag not in ends):
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        self.fresh = self.fresh or tag in BLOCKS
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in BLOCKS and tag not in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._close_head()
        unseen, around = self.open[-1][2:] if self.open else (False, False)
        if unseen:
            return
        if self.fresh and not data.isspace():
            held = [(number, name) for name, number, _, _ in self.open if name in BLOCKS and name != "p"]
            path, names = zip(*held) if held else ((), ())
            marked = tuple(number for _, number, _, _ in self.open if number in self.marked)
            wrapped = tuple(number for _, number, _, _ in self.open if number in self.wrappers)
            self.lines.append(Line(path, names, around, marked, wrapped, self.tags + 1))
            self.fresh, self.tags = False, 0
        if self.lines and not self.fresh:
            self.lines[-1].parts.append(data)
            self.lines[-1].tags += self.tags
            self.tags = 0


def page_lines(html: str | None) -> list[Line]:
    """The lines of a page that hold text."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    return parser.lines


def smoothed(density: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """The density of each line averaged over its neighbours, weighted by a Gaussian."""
    reach = int(3 * spread)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    padded = np.convolve(np.pad(density, reach), weights, "valid")
    return padded / np.convolve(np.pad(np.ones(len(density)), reach), weights, "valid")


def _leave_out_wrapped(lines: list[Line], texts: list[str]) -> None:
    """Count forms and marked elements as surroundings, except those that hold most of the page's text."""
    held: dict[int, int] = {}
    total = 0
    for line, text in zip(lines, texts):
        if not line.around:
            total += len(text)
            for element in line.wrapped:
                held[element] = held.get(element, 0) + len(text)
    for line in lines:
        line.around = line.around or any(2 * held[element] <= total for element in line.wrapped)


def _sparse(lines: list[Line], size: np.ndarray) -> set[int]:
    """The marked elements whose text is sparse among their tags, compared with the lines outside of such elements."""
    held: dict[int, list[int]] = {}
    for i, line in enumerate(lines):
        for element in line.marked:
            held.setdefault(element, []).append(i)
    tags = np.array([line.tags for line in lines])
    plain = np.array([not line.marked for line in lines]) & (size > 0)
    usual = size[plain].sum() / tags[plain].sum() if plain.any() else 0.0
    return {element for element, at in held.items() if size[at].sum() < THRESHOLD * usual * tags[at].sum()}


def _article(lines: list[Line], weight: dict[int, float], total: float) -> int | None:
    """The container to keep, given the content in each one and in all; None for the whole page."""
    most = max((container for container, amount in weight.items() if amount >= 0.8 * total), default=None)
    if most is not None:
        line = next(line for line in lines if most in line.path)
        for wanted in ("article", "main"):
            for container, name in zip(line.path, line.names):
                if name == wanted and container <= most:
                    return container
    return max((container for container, amount in weight.items() if amount == total), default=None)


def main_text(html: str | None) -> str:
    """The article of a page as one line; an empty string if there is none.

    White space inside a block becomes one space; blocks are joined by a space.
    """
    lines = page_lines(html)
    texts = [" ".join("".join(line.parts).split()) for line in lines]
    _leave_out_wrapped(lines, texts)
    size = np.array([0 if line.around else len(text) for line, text in zip(lines, texts)], float)
    if not size.any():
        return ""
    sparse = _sparse(lines, size)
    size[[not sparse.isdisjoint(line.marked) for line in lines]] = 0
    density = smoothed(size / np.array([line.tags for line in lines]))
    content = (density >= THRESHOLD * density[size > 0].mean()) & (size > 0)
    weight: dict[int, float] = {}
    for line, amount, dense in zip(lines, size, content):
        for container in line.path if dense else ():
            weight[container] = weight.get(container, 0) + amount
    article = _article(lines, weight, size[content].sum())
    kept = [
        text
        for line, text, amount in zip(lines, texts, size)
        if amount and (article is None or article in line.path)
    ]
    return " ".join(kept)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page and ``n_chars``, its length; columns of these names are replaced, all others stay.

    A null page, or one without an article, has an empty text.
    """

    def compute(raw: Sequence[str | None]) -> list:
        return [[main_text(page) for page in raw]]

    return map_texts(pages, html, f"{text} string", compute).withColumn("n_chars", F.length(text).cast("long"))

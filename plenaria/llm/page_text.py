"""Main text of web pages by scoring the page's tree.

Every paragraph passes points for its length and commas to the elements that
hold it, discounted by how much of it is link text.  The article around the best
container is kept; on pages without one, everything that is not mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm.batches import text_slices

# Elements that never hold the article's text.
SKIPPED = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe object svg menu dialog".split()
)
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = ("article", "main")
# Words in class, id and role that name page furniture.
FURNITURE = re.compile(
    r"(?:^|(?<=[\s_-]))(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|disqus|footer|gdpr|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|"
    r"replies|respond|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|toolbar|topbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Names such as has-sidebar tell how a wrapper is laid out, not what it is.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*", re.IGNORECASE)
# Furniture that can hold more text than the article beside it.
WORDY = re.compile(r"comment|consent|cookie|disqus|gdpr|newsletter|repl|respond|subscribe|signup|ad|promo|sponsor", re.IGNORECASE)
# White space and control characters that browsers collapse, and the no-break space.
_SPACES = re.compile(r"\s+")
LEAST_PARAGRAPH = 25
MOST_LINKED = 0.25
SHARES = (1.0, 0.5, 1 / 3)


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    skipped: bool = False
    names: frozenset[str] = frozenset()
    score: float = 0.0
    chars: int = 0
    linked: int = 0
    # Its place among the page's elements; parents come before what they hold.
    number: int = 0
    # The closest element that starts a block, itself included.
    block: Element | None = None


@dataclass
class Block:
    holder: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class PageTree(HTMLParser):
    """Collects a page's blocks of text with the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = Element("", None)
        self.blocks = [Block(self.at)]
        self.links = 0
        self.elements = 1
        # How many elements of each kind are open, so that deep pages are not searched in vain.
        self.open: Counter[str] = Counter()

    def _close(self, tag: str) -> None:
        if not self.open[tag]:
            return
        found = self.at
        while found.tag != tag:
            # An inline end tag closes nothing beyond its block.
            if found.parent is None or (tag not in BLOCKS and tag not in SKIPPED and found.tag in BLOCKS):
                return
            found = found.parent
        for gone in _lineage(self.at):
            self.open[gone.tag] -= 1
            if gone is found:
                break
        self.at = found.parent or found
        if tag in BLOCKS or tag in SKIPPED:
            self.links = 0
            self.blocks.append(Block(self.at))

    def _inside(self, tag: str, until: tuple[str, ...]) -> bool:
        found: Element | None = self.at if self.open[tag] else None
        while found is not None and found.tag not in until:
            if found.tag == tag:
                return True
            found = found.parent
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            if tag == "hr":
                self.blocks.append(Block(self.at))
            else:
                self.blocks[-1].parts.append(" " if tag == "br" else "")
            return
        if tag in BLOCKS or tag in SKIPPED:
            if self._inside("p", ("table", "td", "th", "button")):
                self._close("p")
            if tag == "li" and self._inside("li", ("ul", "ol")):
                self._close("li")
            if tag == "body" and self._inside("head", ()):
                self._close("head")
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        furniture = tag in SKIPPED or hidden
        if tag == "article" and re.search(r"comment|repl(?:y|ies)", named, re.IGNORECASE):
            furniture = True
        if tag == "header" and not self._inside("article", ()):
            furniture = True
        names = () if tag in ("html", "body", *ARTICLES) else FURNITURE.findall(LAYOUT.sub("", named))
        # A form is furniture, unless it wraps the page.
        names = {name.lower() for name in names} | ({tag} if tag == "form" else set())
        self.at = Element(tag, self.at, self.at.skipped or furniture, frozenset(names), number=self.elements)
        self.at.block = self.at if tag in BLOCKS else self.at.parent.block
        self.elements += 1
        self.open[tag] += 1
        if tag in BLOCKS or tag in SKIPPED:
            self.links = 0
            self.blocks.append(Block(self.at))
        elif tag == "a":
            self.links += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in EMPTY:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.at.skipped:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += len(data.strip()) if self.links else 0


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    Character references are decoded and white space inside a block becomes one
    space.  A page without text outside its furniture gives an empty string.
    """
    tree = PageTree()
    tree.feed(html)
    tree.close()
    blocks = [(block, _SPACES.sub(" ", "".join(block.parts)).strip()) for block in tree.blocks]
    blocks = [(block, text) for block, text in blocks if text]
    furniture = _furniture(blocks)
    if furniture:
        gone = _below(_around([block.holder for block, _ in blocks]), furniture)
        blocks = [(block, text) for block, text in blocks if block.holder not in gone]
    for block, text in blocks:
        holder = block.holder.block
        points = 1 + text.count(",") + min(len(text) / 100, 3) if len(text) >= LEAST_PARAGRAPH else 0
        points *= 1 - min(1.0, block.linked / len(text))
        container = holder.parent if holder is not None and holder.tag not in ("div", "section", *ARTICLES, "body") else holder
        for share in SHARES:
            if container is None:
                break
            container.score += points * share
            container = container.parent
        if holder is not None:
            holder.chars += len(text)
            holder.linked += block.linked
    if not blocks:
        return ""
    everyone = _around([block.holder for block, _ in blocks])
    for each in sorted(everyone, key=_number, reverse=True):
        if each.parent is not None:
            each.parent.chars += each.chars
            each.parent.linked += each.linked
    kept, around = _containers(everyone)
    inside = _below(everyone, kept)
    return "\n\n".join(
        text
        for block, text in blocks
        if block.holder in inside or (block.holder in around and block.linked <= MOST_LINKED * len(text))
    )


def _number(element: Element) -> int:
    return element.number


def _lineage(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _around(elements: list[Element]) -> dict[Element, None]:
    """These elements and all above them, each once; what was met before is not climbed again."""
    found: dict[Element, None] = {}
    for element in elements:
        for above in _lineage(element):
            if above in found:
                break
            found[above] = None
    return found


def _below(everyone: dict[Element, None], kept: set[Element]) -> set[Element]:
    """The elements that are in ``kept`` or inside one that is."""
    inside: set[Element] = set()
    for each in sorted(everyone, key=_number):
        if each in kept or each.parent in inside:
            inside.add(each)
    return inside


def _furniture(blocks: list[tuple[Block, str]]) -> set[Element]:
    """Elements that are page furniture by their names and do not hold the article.

    Wrappers of a whole page carry such names too.  An element stays if it
    holds the main element, the longest article or most of the page's prose,
    and a name counts for nothing where its elements together hold most of the
    prose.  Wordy furniture needs the page's title as well.
    """
    everyone = _around([block.holder for block, _ in blocks])
    if not any(each.names for each in everyone):
        return set()
    sizes = _prose(blocks)
    articles = [each for each in sizes if each.tag == "article"]
    held = [each for each in sizes if each.tag == "main"] + sorted(articles, key=sizes.__getitem__)[-1:]
    titles = [each for each in sizes if each.tag == "h1"]
    holding = set(_around(held))
    titled = set(_around(titles)) | holding
    wordy = {each for each in sizes if each not in titled and any(WORDY.match(name) for name in each.names)}

    gone = _below(everyone, wordy)
    sizes = _prose([(block, text) for block, text in blocks if block.holder not in gone])
    half = max(sizes.values(), default=0) / 2
    named = {each for each in sizes if each.names and each not in holding and sizes[each] <= half}
    together: dict[str, int] = {}
    above: dict[Element | None, frozenset[str]] = {None: frozenset()}
    for each in sorted(sizes, key=_number):
        names = above[each.parent]
        for name in each.names - names if each in named else ():
            together[name] = together.get(name, 0) + sizes[each]
        above[each] = names | each.names if each in named and not each.names <= names else names
    usual = {name for name, size in together.items() if size > half}
    return wordy | {each for each in named if not each.names <= usual}


def _prose(blocks: list[tuple[Block, str]]) -> dict[Element, int]:
    """How many characters outside links every element holds."""
    sizes = dict.fromkeys(_around([block.holder for block, _ in blocks]), 0)
    for block, text in blocks:
        sizes[block.holder] += max(0, len(text) - block.linked)
    for each in sorted(sizes, key=_number, reverse=True):
        if each.parent is not None:
            sizes[each.parent] += sizes[each]
    return sizes


def _containers(everyone: dict[Element, None]) -> tuple[set[Element], set[Element]]:
    """The elements to keep whole, and those around them whose own text belongs to the article too.

    An article is often dealt over sections of unequal length, with its title
    outside them, so without an article element only links tell what to drop.
    """
    discounted = {each: each.score * (1 - each.linked / max(1, each.chars)) for each in everyone}
    best = max(everyone, key=discounted.__getitem__)
    if discounted[best] <= 0:
        best = next((each for each in everyone if each.tag in ARTICLES), next(iter(everyone)))
        best = best if best.tag in ARTICLES else [*_lineage(best)][-1]
    article = [above for above in _lineage(best) if above.tag in ARTICLES]
    if article:
        return {article[-1]}, set()
    around = set(_lineage(best.parent))
    beside = {each for each in everyone if each.parent in around and each not in around}
    return {best} | {each for each in beside if each.linked <= MOST_LINKED * each.chars}, around


def extract_pages(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``main_text`` to every page; a null or empty page gives an empty text.

    All other columns stay as they are, and repeated rows give repeated results.  A column of that name is replaced.
    """
    pages = pages.withColumn(column, F.coalesce(F.col(column).cast("string"), F.lit("")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column):
            texts = [main_text(html) for html in batch.column(column).to_pylist()]
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], [*names, "main_text"])

    names = [name for name in pages.columns if name != "main_text"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pages.dtypes if name in names)
    return pages.mapInArrow(extract, f"{schema}, main_text string")

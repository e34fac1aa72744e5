"""Field extraction from raw HTML. Each page is parsed once, using a stack of open tags with no depth limit."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    regexp_extract,
    startswith,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from martwright.functions import ColumnOrName
from martwright.functions.text import WHITE_SPACE

# Void elements (no end tag), elements whose content is not rendered, and list containers.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_IGNORED_TAGS = {"script", "style"}
_LIST_TAGS = {"ul", "ol", "menu"}

# A numeric entity far outside the Unicode range decodes to U+FFFD, but may be too long for Python to convert to int.
_OVERSIZED_ENTITY_PATTERN = re.compile("&#[0-9]{100,};?")
_WHITESPACE_PATTERN = re.compile(f"[{WHITE_SPACE}]+")


@dataclass(eq=False)
class Element:
    """An HTML element. Its descendants and text are index ranges into the page's flat lists, which avoids recursion."""

    page: "_Page"
    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    first_child: int
    first_piece: int
    end_child: int | None = None
    end_piece: int | None = None

    def find_all(
        self, tag: str | None = None, css_class: str | None = None
    ) -> Iterator["Element"]:
        """Yield the descendants matching a tag name, a CSS class or both, in document order."""
        for element in self.page.elements[self.first_child : self.end_child]:
            if tag in (None, element.tag) and (
                not css_class or css_class in element.attribute("class").split()
            ):
                yield element

    def ancestors(self, tag: str) -> Iterator["Element"]:
        """Yield the ancestors with the given tag name, nearest first."""
        element = self
        while element := element.parent:
            if element.tag == tag:
                yield element

    def attribute(self, name: str) -> str:
        """Return the decoded value of an attribute, or an empty string if it is missing."""
        return self.attributes.get(name) or ""

    def text(self, without: "Element | None" = None) -> str | None:
        """Return the visible text, excluding the descendant ``without``, or None if it is empty.

        Tags are replaced with spaces and whitespace is collapsed.
        """
        fragments = self.page.pieces[self.first_piece : self.end_piece]
        if without:
            end = without.end_piece and without.end_piece - self.first_piece
            del fragments[without.first_piece - self.first_piece : end]
        return _WHITESPACE_PATTERN.sub(" ", "".join(fragments)).strip(" ") or None

    def text_of(
        self, tag: str | None = None, css_class: str | None = None
    ) -> str | None:
        """Return the text of the first matching descendant, or None if there is no match."""
        return next((element.text() for element in self.find_all(tag, css_class)), None)


def parse_page(markup: str) -> Element:
    """Parse a page and return its root. Entities are decoded as in HTML5; comments, scripts and styles are skipped."""
    page = _Page()
    page.feed(_OVERSIZED_ENTITY_PATTERN.sub("\N{REPLACEMENT CHARACTER}", markup))
    page.close()
    return page.root


def extract_page_records(
    markup: ColumnOrName, extract: Callable[[Element], Iterable[tuple]], schema: str
) -> Column:
    """Apply ``extract`` to each parsed page and return its records as an array of structs with the given ``schema``."""
    return_type = ArrayType(StructType.fromDDL(schema))
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def extract_records(pages: pa.Array) -> pa.Array:
        return pa.array(
            [list(extract(parse_page(page.as_py() or ""))) for page in pages],
            arrow_type,
        )

    return extract_records(markup)


def absolute_url(href: ColumnOrName, page_url: ColumnOrName) -> Column:
    """Prefix ``href`` with the scheme and host of ``page_url``, unless it already starts with ``http``."""
    origin = regexp_extract(page_url, "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)
    return concat(when(startswith(href, lit("http")), "").otherwise(origin), href)


class _Page(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements: list[Element] = []
        self.pieces: list[str] = []
        self.root = self._current = Element(self, "", {}, None, 0, 0)
        self._open_tags = Counter()
        self._open_lists = []
        self._is_hidden = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._is_hidden = tag in _IGNORED_TAGS
        if self._is_hidden:
            return
        if self._ends_its_sibling(tag):
            self.handle_endtag(tag)
        self.pieces.append(" ")
        element = Element(
            self,
            tag,
            dict(reversed(attrs)),
            self._current,
            len(self.elements) + 1,
            len(self.pieces),
        )
        self.elements.append(element)
        self._current = element
        self._open_tags[tag] += 1
        if tag == "li" or tag in _LIST_TAGS:
            self._open_lists.append(tag)
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        """Close the nearest open element with this tag and its descendants; an unmatched end tag only adds a space."""
        if tag in _IGNORED_TAGS:
            self._is_hidden = False
            return
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_depth, 0):
            closed, self._current = self._current, self._current.parent
            closed.end_child, closed.end_piece = len(self.elements), len(self.pieces)
            self._open_tags[closed.tag] -= 1
            if closed.tag == "li" or closed.tag in _LIST_TAGS:
                self._open_lists.pop()
        self.pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._is_hidden:
            self.pieces.append(data)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Treat an unterminated comment as running to the end of the page, as browsers do."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat ``<![...>`` as a comment, as browsers do; the standard parser raises on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def _ends_its_sibling(self, tag: str) -> bool:
        """Check whether this start tag implicitly closes the previous sibling.

        End tags are often omitted before the next item of the same list, the next paragraph or the next link.
        """
        if tag == "li":
            return self._open_lists[-1:] == ["li"]
        return tag == "a" or tag == "p" == self._current.tag

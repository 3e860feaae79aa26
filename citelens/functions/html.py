"""A small HTML element tree for extracting fields from fetched pages.

Built on the standard library's ``html.parser``; it copes with the markup
real pages carry: void elements, unclosed ``<p>`` and ``<li>`` (closed the
way browsers close them) and stray end tags.  Entities are decoded in text
and attribute values.  Only what the page extractors need is provided:
element search by tag, class and attribute, and three ways of reading
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that end an open paragraph.
CLOSES_PARAGRAPH = frozenset(
    ("address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
     "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section table ul dd dt").split()
)
# Elements that bound the search for an open paragraph or list item.
SCOPE_BOUNDARY = frozenset("applet button caption html marquee object table td th template".split())
LIST_BOUNDARY = SCOPE_BOUNDARY | {"ol", "ul"}


class Element:
    """An element with its attributes and children (elements and strings)."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []

    def get(self, name: str, default=None):
        v = self.attrs.get(name)
        return default if v is None else v

    def has_class(self, cls: str) -> bool:
        """A class name among the element's classes; a value with spaces must equal the attribute."""
        value = self.attrs.get("class")
        if value is None:
            return False
        if " " in cls:
            return " ".join(value.split()) == cls
        return cls in value.split()

    def elements(self) -> Iterator[Element]:
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find_all(self, tag: str | None = None, cls: str | None = None, **attrs: str) -> list[Element]:
        """Matching descendants; attribute names use ``_`` for ``-``."""
        wanted = {k.replace("_", "-"): v for k, v in attrs.items()}
        out = []
        for e in self.elements():
            if tag is not None and e.tag != tag:
                continue
            if cls is not None and not e.has_class(cls):
                continue
            if any(e.attrs.get(k) != v for k, v in wanted.items()):
                continue
            out.append(e)
        return out

    def find(self, tag: str | None = None, cls: str | None = None, **attrs: str) -> Element | None:
        found = self.find_all(tag, cls, **attrs)
        return found[0] if found else None

    def strings(self) -> Iterator[str]:
        """Descendant text nodes in document order."""
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def text(self) -> str:
        """All descendant text, trimmed at both ends."""
        return "".join(self.strings()).strip()

    def joined_text(self, sep: str = "") -> str:
        """Every text node trimmed, empty ones dropped, joined by ``sep``."""
        return sep.join(s for s in (t.strip() for t in self.strings()) if s)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _close(self, tag: str, boundary: frozenset[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return
            if t in boundary:
                return

    def _open(self, tag: str, attrs) -> Element:
        if tag in CLOSES_PARAGRAPH:
            self._close("p", SCOPE_BOUNDARY)
        if tag == "li":
            self._close("li", LIST_BOUNDARY)
        node = Element(tag, dict(attrs))
        self.stack[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._open(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Element:
    """The document element tree of ``html``."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root

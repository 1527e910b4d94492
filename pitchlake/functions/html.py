"""Forgiving HTML parsing and element selection for fetched pages.

Pages are parsed on executors, one parse per page, with the standard
library's ``html.parser`` tokenizer. The tree builder follows the rules the
extraction jobs rely on:

* void elements (``img``, ``br``, ...) never hold children;
* an element ends at its own end tag or at the end of the page, so an
  unclosed ``<p>`` keeps everything after it, and an end tag with no open
  element of that name is ignored;
* ``script`` and ``style`` content is plain text, so a ``</p>`` inside a
  script opens or closes nothing;
* entities are decoded in text and attribute values.

"Text" of an element means every descendant text node stripped of Unicode
white space, joined with nothing. This module imports only the standard
library so it can be shipped to Python workers by value.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# HTML void elements: they never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)


class Node:
    """One element of the parsed tree; ``children`` mixes ``Node`` and ``str``."""

    __slots__ = ("tag", "attrs", "children", "elements", "parent", "_by_tag")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.elements: list = []  # the element children only, in order
        self.parent = parent
        self._by_tag = None

    # -- attributes -----------------------------------------------------
    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    # -- traversal ------------------------------------------------------
    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = self.elements[::-1]
        while stack:
            node = stack.pop()
            yield node
            if node.elements:
                stack.extend(node.elements[::-1])

    def _candidates(self, tag):
        """Descendants that may match: for the document root and a tag, from a per-tag index."""
        if tag is None or self.parent is not None:
            return self.iter()
        if self._by_tag is None:
            index: dict = {}
            for n in self.iter():
                index.setdefault(n.tag, []).append(n)
            self._by_tag = index
        return self._by_tag.get(tag, ())

    def find_all(self, tag=None, **rules) -> list["Node"]:
        """All descendants that match; see ``_matches`` for the rules."""
        return [n for n in self._candidates(tag) if _matches(n, tag, **rules)]

    def find(self, tag=None, **rules) -> "Node | None":
        """The first descendant that matches."""
        return next((n for n in self._candidates(tag) if _matches(n, tag, **rules)), None)

    def text(self) -> str:
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                s = item.strip()
                if s:
                    parts.append(s)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)

    def closest(self, tag=None, **rules) -> "Node | None":
        """The nearest ancestor that matches."""
        p = self.parent
        while p is not None:
            if _matches(p, tag, **rules):
                return p
            p = p.parent
        return None


def _matches(node: Node, tag=None, cls=None, attrs=None, class_exact=None, class_regex=None, inside=None, having=None) -> bool:
    """Whether an element has this tag, class and attributes, an ancestor like ``inside`` and a descendant like ``having``."""
    if tag is not None and node.tag != tag:
        return False
    if cls is not None and cls not in node.classes():
        return False
    if class_exact is not None and node.attrs.get("class") != class_exact:
        return False
    if class_regex is not None:
        value = node.attrs.get("class")
        if value is None or not re.search(class_regex, value):
            return False
    if attrs:
        for k, v in attrs.items():
            if node.attrs.get(k) != v:
                return False
    if inside is not None and node.closest(**inside) is None:
        return False
    return having is None or node.find(**having) is not None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _attrs(self, attrs):
        out = {}
        for k, v in attrs:
            if k not in out:
                out[k] = "" if v is None else v
        return out

    def handle_starttag(self, tag, attrs):
        parent = self.stack[-1]
        node = Node(tag, self._attrs(attrs), parent)
        parent.children.append(node)
        parent.elements.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.stack[-1]
        node = Node(tag, self._attrs(attrs), parent)
        parent.children.append(node)
        parent.elements.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    """Parse a page into a tree; never raises on malformed markup."""
    builder = _TreeBuilder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except Exception:  # a broken tail keeps the tree built so far
            pass
    return builder.root


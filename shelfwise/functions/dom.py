"""Executor-side HTML tree used by the DOM pass.

Pages are parsed with the standard library's ``html.parser`` into a small
element tree that tolerates untidy markup: void elements, unclosed ``p``,
``li``, ``td``, ``th``, ``tr``, ``dt`` and ``dd``, stray end tags and pages
cut off mid-tag.  Script and style bodies are raw text, so a ``</p>`` inside
a script is not markup.  Nothing here touches Spark; the DOM pass calls it
inside ``mapInArrow`` tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(["script", "style"])

# Tags whose start closes an open element of the same family, up to a boundary.
_IMPLIED_CLOSE = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
}
# Block-level starts close an open paragraph.
_CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul figure".split()
)


class Comment(str):
    """Text of an HTML comment, kept in the tree in document order."""


@dataclass(eq=False)
class Element:
    tag: str
    attrs: dict
    parent: "Element | None" = None
    children: list = field(default_factory=list)

    # -- attribute helpers -------------------------------------------------
    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    # -- navigation --------------------------------------------------------
    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def find_all(self, pred):
        return [e for e in self.iter() if pred(e)]

    def find(self, pred):
        for e in self.iter():
            if pred(e):
                return e
        return None

    def element_children(self) -> list["Element"]:
        return [c for c in self.children if isinstance(c, Element)]

    def next_element_sibling(self) -> "Element | None":
        if self.parent is None:
            return None
        sibs = self.parent.children
        seen = False
        for c in sibs:
            if c is self:
                seen = True
            elif seen and isinstance(c, Element):
                return c
        return None

    # -- text --------------------------------------------------------------
    def text_nodes(self, skip_raw: bool = True) -> list[str]:
        """All descendant text nodes, in order; script/style bodies skipped."""
        out: list[str] = []
        if self.tag in RAW_TEXT_TAGS:
            return [c for c in self.children if isinstance(c, str) and not isinstance(c, Comment)]

        left = [self]
        while left:
            node = left.pop()
            if isinstance(node, Element):
                if node is self or not (skip_raw and node.tag in RAW_TEXT_TAGS):
                    left.extend(reversed(node.children))
            elif not isinstance(node, Comment):
                out.append(node)
        return out

    def text(self) -> str:
        """Descendant text: each node trimmed, empty ones dropped, joined by one space."""
        parts = [t.strip() for t in self.text_nodes()]
        return " ".join(p for p in parts if p)

    def own_texts(self) -> list[str]:
        """Direct text nodes of this element, untrimmed."""
        return [c for c in self.children if isinstance(c, str) and not isinstance(c, Comment)]

    def own_text(self) -> str | None:
        """First direct text node, trimmed; None when there is none."""
        for c in self.children:
            if isinstance(c, str) and not isinstance(c, Comment):
                return c.strip()
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def updatepos(self, i, j):
        """Skip line and column bookkeeping: positions are never reported, and counting
        newlines on every token is a measurable share of the parse."""
        return j

    # -- helpers -------------------------------------------------------------
    def _open_index(self, tags, boundary):
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in boundary:
                return None
        return None

    def _append(self, el: Element):
        parent = self.stack[-1]
        el.parent = parent
        parent.children.append(el)

    # -- events --------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if tag in _IMPLIED_CLOSE:
            family, boundary = _IMPLIED_CLOSE[tag]
            idx = self._open_index(family, boundary)
            if idx is not None:
                del self.stack[idx:]
        if tag in _CLOSES_P:
            idx = self._open_index({"p"}, {"table", "button", "td", "th", "li", "dd", "dt"})
            if idx is not None:
                del self.stack[idx:]
        amap: dict = {}
        for k, v in attrs:
            if k not in amap:
                amap[k] = "" if v is None else v
        el = Element(tag, amap)
        self._append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and type(parent.children[-1]) is str:
            parent.children[-1] = parent.children[-1] + data
        else:
            parent.children.append(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(Comment(data))

    def parse_marked_section(self, i, report=1):
        """A section that HTML doesn't know, such as ``<![foo[x]]>``, is a comment, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)


def parse_html(html: str | None) -> Element:
    """Parse a page body into an element tree; an error of the parser reaches the caller, who reports the page."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def comments(root: Element) -> list[str]:
    out: list[str] = []

    left = [root]
    while left:
        node = left.pop()
        if isinstance(node, Comment):
            out.append(str(node))
        elif isinstance(node, Element):
            left.extend(reversed(node.children))
    return out


# -- rules as data -----------------------------------------------------------------
@dataclass(frozen=True)
class Step:
    """One step of a structural rule: a tag, classes, an id and attribute tests.

    ``attrs`` holds ``(name, op, value)`` with op one of ``=``, ``*=`` (contains),
    ``^=`` (starts with) and ``~=`` (word), or ``(name, None, None)`` for presence.
    ``child`` means the element must be a direct child of the previous step's match.
    """

    tag: str | None = None
    classes: tuple = ()
    id: str | None = None
    attrs: tuple = ()
    child: bool = False

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.id is not None and el.get("id") != self.id:
            return False
        if self.classes:
            have = el.classes
            if any(c not in have for c in self.classes):
                return False
        for name, op, value in self.attrs:
            if name not in el.attrs:
                return False
            got = el.attrs[name]
            if op is None:
                continue
            if op == "=" and got != value:
                return False
            if op == "*=" and value not in got:
                return False
            if op == "^=" and not got.startswith(value):
                return False
            if op == "~=" and value not in got.split():
                return False
        return True


def select(root: Element, steps: tuple) -> list[Element]:
    """Elements matching a chain of steps (descendant or child), in document order."""
    if not steps:
        return []
    *ancestors, last = steps
    out = []
    for el in root.iter():
        if last.matches(el) and _ancestors_match(el, ancestors, last.child):
            out.append(el)
    return out


def _ancestors_match(el: Element, steps: list, child: bool) -> bool:
    if not steps:
        return True
    *rest, step = steps
    node = el.parent
    while node is not None and node.tag != "#document":
        if step.matches(node) and _ancestors_match(node, rest, step.child):
            return True
        if child:
            return False
        node = node.parent
    return False


def take(el: Element, what: str):
    """Read one value from an element: text, own text, direct texts or an attribute."""
    if what == "text":
        return el.text()
    if what == "own":
        return el.own_text()
    if what == "texts":
        return [t.strip() for t in el.own_texts() if t.strip()]
    if what.startswith("attr:"):
        return el.get(what[5:])
    raise ValueError(f"unknown take: {what}")

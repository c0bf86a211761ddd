"""A tolerant HTML tree for extraction inside Spark tasks.

Built on the standard library's ``html.parser``: entities are decoded,
``<script>``/``<style>`` bodies are raw text (a ``</p>`` inside a script does
not close anything), an open ``<p>`` is closed by the next block element and
an open ``<li>`` by the next ``<li>``, and a stray end tag is ignored.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2",
    "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def text(self) -> str:
        """All descendant text, entities decoded, outer white space removed."""
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts).strip()

    def iter(self):
        """Descendant elements in document order (pre-order), self excluded."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def find_all(self, tag: str | None = None, cls: str | None = None):
        for node in self.iter():
            if (tag is None or node.tag == tag) and (cls is None or node.has_class(cls)):
                yield node

    def find(self, tag: str | None = None, cls: str | None = None) -> Node | None:
        return next(self.find_all(tag, cls), None)

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack: list[Node] = [self.root]

    def _close_until(self, tag: str) -> None:
        while len(self.stack) > 1:
            if self.stack.pop().tag == tag:
                return

    def _open(self, tag: str) -> bool:
        return any(n.tag == tag for n in self.stack[1:])

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK and self._open("p"):
            self._close_until("p")
        if tag == "li":
            for n in reversed(self.stack[1:]):
                if n.tag in ("ul", "ol"):
                    break
                if n.tag == "li":
                    self._close_until("li")
                    break
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        if self._open(tag):
            self._close_until(tag)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    """Parse a page into a tree; raises only on input that is not a string."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root

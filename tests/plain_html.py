"""Minimal reference HTML parser built on ``html.parser``. It shares no code with the library under test."""

from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

VOID_TAGS = {"br", "img", "link", "meta"}
BLOCK_TAGS = {
    "article",
    "aside",
    "div",
    "footer",
    "h1",
    "h2",
    "header",
    "li",
    "main",
    "nav",
    "p",
    "section",
    "ul",
}


class Node:
    def __init__(self, tag: str, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def descendants(self) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    @property
    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )

    def fits(self, selector: str) -> bool:
        classes = self.attributes.get("class") or ""
        if selector.startswith("["):
            return selector.split("'")[1] in classes
        tag, *required_classes = selector.split(".")
        return tag in ("", self.tag) and set(required_classes) <= set(classes.split())

    def select(self, selector: str) -> list["Node"]:
        ancestor_selector, _, target_selector = selector.rpartition(" ")
        candidates = {
            node
            for parent in (
                self.select(ancestor_selector) if ancestor_selector else [self]
            )
            for node in parent.descendants()
        }
        return [
            node
            for node in self.descendants()
            if node in candidates and node.fits(target_selector)
        ]

    def mentioning(self, *phrases: str) -> list["Node"]:
        def get_first_text_node(node):
            return next(
                (child for child in node.children if isinstance(child, str)), ""
            )

        return [
            node
            for node in self.descendants()
            if any(phrase in get_first_text_node(node) for phrase in phrases)
        ]

    def first_text(self, *selectors: str) -> str:
        texts = [
            node.text.strip()
            for selector in selectors
            for node in self.select(selector)[:1]
        ]
        return next(filter(None, texts), "")


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style")

    def __init__(self):
        super().__init__()
        self.path = [Node("document")]

    def handle_starttag(self, tag, attributes):
        if self.path[-1].tag == "title":
            return self.handle_data(self.get_starttag_text())
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag == "li" and [node.tag for node in self.path if node.tag in ("li", "ul")][
            -1:
        ] == ["li"]:
            self.handle_endtag("li")
        node = Node(tag, attributes)
        self.path[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.path.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        children = self.path[-1].children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


@cache
def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]

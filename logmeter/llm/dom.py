"""A small, fast reader of HTML pages: the tree of their block elements.

It forgives what browsers forgive: unclosed and stray tags, and pages cut off
inside a tag. Inline elements are part of the text of the block around them.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template textarea iframe svg title".split())  # text of these is skipped
CLOSED_BY_SELF = frozenset("li dt dd tr td th option".split())
MAX_DEPTH = 200  # what is nested deeper lies side by side

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))", re.S)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Node:
    """A block element: its tag, the words of its class, id and role, and its content in order.

    ``content`` holds child nodes and texts; a text is one block of the page.
    ``id`` and ``role`` repeat those two attributes.
    """

    __slots__ = ("content", "id", "names", "role", "tag")

    def __init__(self, tag: str, names: str = "", id: str = "", role: str = ""):
        self.tag, self.names, self.id, self.role, self.content = tag, names, id, role, []

    def children(self) -> list[Node]:
        return [c for c in self.content if isinstance(c, Node)]

    def text(self) -> str:
        """The node's own blocks, without those of its children."""
        return "\n".join(c for c in self.content if isinstance(c, str))


def parse(page: str) -> Node:
    """The tree of a page. Texts have character references decoded and white space collapsed."""
    root = Node("")
    stack, text, at = [root], [], 0
    skipped: Counter[str] = Counter()  # open elements too deep for the stack

    def flush() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            if block:
                stack[-1].content.append(block)
            text.clear()

    position = 0
    while token := _TOKEN.search(page, position):
        at, position = position, token.end()
        if token.start() > at:
            text.append(page[at:token.start()])
        closing, tag, rest = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in HIDDEN and not closing:
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*(?:>|\\Z)", re.I).search(page, position)
            position = end.end() if end else len(page)
        elif tag in INLINE:
            if tag == "br":
                text.append(" ")
        elif closing:
            flush()
            if skipped[tag]:
                skipped[tag] -= 1
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    skipped.clear()
                    break
        else:
            flush()
            if stack[-1].tag == "p" or stack[-1].tag == tag and tag in CLOSED_BY_SELF:
                stack.pop()
            named = [(k.lower(), (a or b or c).lower()) for k, a, b, c in _NAMES.findall(rest)] if "=" in rest else []
            known = dict(named)
            node = Node(tag, " ".join(v for _, v in named), known.get("id", ""), known.get("role", ""))
            stack[-1].content.append(node)
            if tag in VOID:
                continue
            if len(stack) < MAX_DEPTH:
                stack.append(node)
            else:
                skipped[tag] += 1
    text.append(page[position:])
    flush()
    return root

"""Cutting an HTML page into leaf blocks: runs of text between block-level tags."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Elements whose contents are never shown as text.
HIDDEN = "script|style|title|textarea|noscript|template|svg|iframe"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*+>""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that hold running text, and those that do so unless a class, id or role gives them another part.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote hr".split())
MOSTLY_TEXTUAL = frozenset("ul ol li dl dt dd table thead tbody tfoot tr td th caption figure figcaption".split())


@dataclass
class Block:
    """A leaf block's text, the names on its path from the root, and how many characters are links.

    ``part`` numbers the innermost element around it that sets off a part of the page, such as an
    article, a menu or a named list; it is None for blocks that stand in the page's body itself.
    """

    text: str
    path: tuple[str, ...]
    linked: int
    part: int | None = None


def leaf_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space joined.

    Unclosed, misnested and cut-off markup is read as far as it goes.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], int]] = []
    parts: list[str] = []
    linked = at = links = 0

    def part() -> int | None:
        for name, names, start in reversed(stack):
            if name in ("body", "html"):
                break
            if name not in INLINE and name not in TEXTUAL and (name not in MOSTLY_TEXTUAL or len(names) > 1):
                return start
        return None

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(n for _, names, _ in stack for n in names), linked, part()))
        parts.clear()
        linked = 0

    for m in TAG.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += (m.start() - at) if links else 0
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name not in INLINE:
            flush()
        elif name == "br":
            parts.append(" ")
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID and not m[4].endswith("/"):
            if name in ENDS:
                last = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), None)
                if last is not None and stack[last][0] in ENDS[name]:
                    del stack[last:]
            words = re.findall(r"[a-z]+", " ".join("".join(x) for x in NAMES.findall(m[4])).lower()) if m[4] else ()
            stack.append((name, (f"<{name}>", *words), m.start()))
        links = any(tag == "a" for tag, _, _ in stack)
    if at < len(page):
        parts.append(page[at:])
    flush()
    return blocks

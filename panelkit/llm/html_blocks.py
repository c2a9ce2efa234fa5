"""Leaf blocks of a web page: stretches of text between block-level tags, with their ancestors."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

# Tags that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre search section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Tags whose content is no text of the page; that of the raw ones holds no tags and ends with the page if nothing else ends it.
SKIPPED_TAGS = frozenset("head iframe noscript script style svg template textarea title".split())
RAW_TAGS = frozenset("iframe script style textarea title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# What a tag closes if it is still open.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr"), "option": ("option",)}

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)(?:>|\Z))""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@dataclass(slots=True)
class Block:
    text: str
    linked: int  # characters inside links, before white space is merged
    path: tuple[tuple[str, str], ...]  # tag and class, id and role of every ancestor


def leaf_blocks(html: str) -> list[Block]:
    """The blocks with text, in page order; entities decoded, white space merged."""
    blocks: list[Block] = []
    parts: list[str] = []
    stack: list[tuple[str, str]] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, linked, tuple(stack)))
        parts.clear()
        linked = 0

    def close(names: tuple[str, ...]) -> None:
        """Close the innermost open tag of these names, and all inside it."""
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in names:
                del stack[i:]
                return

    def add(raw: str) -> None:
        nonlocal linked
        text = unescape(raw) if "&" in raw else raw
        parts.append(text)
        linked += len(text) * (links > 0)

    while tag := TAG.search(html, at):
        if tag.start() > at:
            add(html[at : tag.start()])
        at = tag.end()
        end, name, rest = tag[1], (tag[2] or "").lower(), tag[3]
        if name in SKIPPED_TAGS:
            if not end and not rest.endswith("/"):
                # A head may lack its end, so the body ends it too.
                stop = re.compile(r"</head\s*>|(?=<body\b)" if name == "head" else rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = stop.end() if stop else len(html) if name in RAW_TAGS else at
        elif name == "br":
            parts.append("\n")
        elif name == "a":
            links = 0 if end else 1
        elif name in BLOCK_TAGS:
            flush()
            links = 0
            if end:
                close((name,))
                continue
            if stack and stack[-1][0] == "p":
                stack.pop()
            if name in CLOSES and stack and stack[-1][0] in CLOSES[name]:
                close(CLOSES[name])
            if name not in VOID_TAGS:
                stack.append((name, " ".join(m.strip("\"'") for m in NAMES.findall(rest)).lower() if "=" in rest else ""))
    add(html[at:])
    flush()
    return blocks

"""Web pages as a sequence of text blocks with their tag paths."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^<>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?/][^>]*>"
    r"|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.IGNORECASE)
#: Tags inside a block of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that a new block closes if they are open at the top.
_CLOSED_BY_BLOCK = frozenset(["p", *INLINE])


class Block(NamedTuple):
    """Text between block-level tags, white space as one space; the tag path, names included; characters in links."""

    text: str
    path: tuple[str, ...]
    linked: int


def _label(tag: str, rest: str) -> str:
    names = " ".join(_NAMES.findall(rest)) if rest else ""
    return f"{tag} {names}".strip().lower()


def text_blocks(page: str | None) -> list[Block]:
    """The page's non-empty blocks in order; scripts, styles, comments and titles are left out."""
    open_tags: list[tuple[str, str]] = []
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(label for tag, label in open_tags if tag not in INLINE), linked))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(page or ""):
        if m["text"]:
            parts.append(m["text"])
            if any(tag == "a" for tag, _ in open_tags):
                linked += len(m["text"])
            continue
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            end_block()
        if m["close"]:
            at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if at is not None and (tag not in INLINE or all(t in INLINE for t, _ in open_tags[at:])):
                del open_tags[at:]
        elif tag not in _EMPTY:
            if tag not in INLINE:
                while open_tags and open_tags[-1][0] in _CLOSED_BY_BLOCK:
                    open_tags.pop()
            open_tags.append((tag, _label(tag, m["rest"])))
    end_block()
    return blocks

"""Split an HTML page into the leaf blocks of its DOM, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache, partial
from html import unescape

# HTML block-level elements, the void elements among them, and elements whose content is not prose.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table "
    "td th tr ul".split()
)
_VOID_TAGS = frozenset(["hr"])
_RAW_TEXT_TAGS = frozenset("script style textarea".split())
_EMBEDDED_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template title video".split()
)

# Inline elements that pages commonly hide or use in place of a block element.
_BOX_TAGS = frozenset("a ins small span".split())

# The open elements that each start tag implicitly closes, in addition to `p`.
_IMPLICIT_CLOSE_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_BLOCK_BOUNDARY = re.compile(
    rf"\s*(?:</?(?:{'|'.join(sorted(BLOCK_TAGS))})\b|\Z)", re.IGNORECASE
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Eight digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Page:
    """A page's block-level elements, parents before children, and the text runs directly inside them.

    `elements` holds (tag, attributes, parent index), and `blocks` holds (text, element index,
    link density). Link density is the fraction of the text that is inside links.
    """

    elements: list[tuple[str, str, int]] = field(
        default_factory=lambda: [("body", "", 0)]
    )
    blocks: list[tuple[str, int, float]] = field(default_factory=list)


def parse_page(html: str | None) -> Page:
    """Parse a full HTML page, decoding character references and collapsing whitespace.

    Hidden inline text is skipped. An inline element that spans a whole block becomes that block's element.
    """
    html, page = html or "", Page()
    stack, open_tags = [0], Counter()
    chunks, link_chars, link_depth, wrapper, position = [], 0, None, None, 0
    get_element_ends = cache(partial(_find_element_ends, html))

    def flush_block() -> None:
        nonlocal link_chars, wrapper
        raw = "".join(chunks)
        if text := " ".join(raw.split()):
            page.blocks.append(
                (
                    text,
                    add_element(*wrapper) if wrapper else stack[-1],
                    link_chars / len(raw.strip()),
                )
            )
        chunks.clear()
        link_chars, wrapper = 0, None

    def add_element(tag: str, attributes: str) -> int:
        page.elements.append((tag, attributes, stack[-1]))
        return len(page.elements) - 1

    def close_element() -> str:
        nonlocal link_depth
        if link_depth == len(stack):
            link_depth = None
        tag = page.elements[stack.pop()][0]
        open_tags[tag] -= 1
        return tag

    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            chunks.append(_decode_entities(html[position : markup.start()]))
            link_chars += len(chunks[-1].strip()) if link_depth else 0
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in BLOCK_TAGS or "-" in tag:
            flush_block()
            if closing:
                while open_tags[tag] and close_element() != tag:
                    pass
                continue
            while page.elements[stack[-1]][0] in (
                "p",
                *_IMPLICIT_CLOSE_TAGS.get(tag, ()),
            ):
                close_element()
            if tag not in _VOID_TAGS:
                stack.append(add_element(tag, attributes))
                open_tags[tag] += 1
        elif tag in _BOX_TAGS:
            end = get_element_ends(tag).get(markup.start()) if attributes else None
            if end and is_hidden(parse_attributes(attributes)):
                position = end
                continue
            if (
                end
                and _BLOCK_BOUNDARY.match(html, end)
                and not open_tags["pre"]
                and not any(map(str.strip, chunks))
            ):
                wrapper = tag, attributes
            if tag == "a":
                link_depth = (
                    len(stack) if not closing and "href" in attributes.lower() else None
                )
        elif tag == "br":
            chunks.append(" ")
        elif tag in _EMBEDDED_TAGS:
            position = get_element_ends(tag).get(markup.start(), position)
        elif tag in _RAW_TEXT_TAGS and not closing and not attributes.endswith("/"):
            end_tag = _RAW_TEXT_ENDS[tag].search(html, position)
            position = end_tag.end() if end_tag else len(html)
    chunks.append(_decode_entities(html[position:]))
    flush_block()
    return page


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict of lowercase names to unquoted values."""
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether a browser would hide an element with these attributes."""
    return "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _find_element_ends(html: str, tag: str) -> dict[int, int]:
    """Map the start offset of each closed `tag` element to its end offset, handling any nesting in one pass."""
    starts, ends = [], {}
    for match in re.finditer(rf"<(/?){tag}(?=[\s/>])[^<>]*>?", html, re.IGNORECASE):
        if match[1] and starts:
            ends[starts.pop()] = match.end()
        elif not match[1] and not match[0].endswith("/>"):
            starts.append(match.start())
    return ends

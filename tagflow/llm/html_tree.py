"""A lenient HTML parser that produces an element tree and a list of text runs."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag names from the HTML standard, grouped by layout and closing behavior.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label
    mark nobr picture q rp rt ruby s samp select small source span strike strong sub sup svg time
    tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_IMPLIED_TAGS = frozenset({"html", "head", "body"})
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search).
_AUTO_CLOSE_RULES = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
}

# Unterminated markup extends to the end of the page, as in a browser, which keeps matching linear.
_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_RE = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>{_RAW_TEXT_TAG_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    |<(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    |<[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
# int() rejects thousands of digits, so truncate to eight, which is still outside the Unicode range.
_LONG_CHARREF_RE = re.compile(r"&#0*([0-9]{8})[0-9]++")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element | None"
    """The nearest block-level ancestor of an inline element; otherwise ``None``."""


@dataclass
class TextRun:
    """Text between two tags. Runs with the same ``block_no`` belong to one block."""

    text: str
    element: Element
    block_no: int
    in_link: bool


def parse_page(html: str) -> tuple[list[Element], list[TextRun]]:
    """Parse HTML into elements (parents first) and decoded text runs, both in document order.

    Comments, scripts, styles and the title are skipped. Any string is accepted as input.
    """
    root = Element("body", {}, None, None)
    elements, runs, stack = [root], [], [root]
    depths: dict[str, list[int]] = defaultdict(list)
    position = block_no = 0

    def innermost_depth(tags: list[str] | frozenset[str]) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def pop_to_depth(depth: int) -> None:
        while 0 < depth < len(stack):
            depths[stack.pop().tag].pop()

    def add_text(text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHARREF_RE.sub(r"&#\1", text))
        if text:
            runs.append(TextRun(text, stack[-1], block_no, bool(depths["a"])))

    for markup in _MARKUP_RE.finditer(html):
        add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "html").lower()
        if tag in _IMPLIED_TAGS:
            continue
        is_inline = tag in _INLINE_TAGS
        block_no += not is_inline
        if markup["slash"]:
            pop_to_depth(
                innermost_depth(HEADING_TAGS if tag in HEADING_TAGS else [tag])
            )
            continue
        if not is_inline and tag != "br":
            pop_to_depth(innermost_depth(["p"]))
        if tag in _AUTO_CLOSE_RULES:
            open_depth, scope_depth = map(innermost_depth, _AUTO_CLOSE_RULES[tag])
            pop_to_depth(open_depth if open_depth > scope_depth else 0)
        if tag not in _VOID_TAGS and not re.search(
            r"""(?:\A|[\s"'])/\Z""", markup["attributes"][-2:]
        ):
            attribute_matches = _ATTRIBUTE_RE.findall(markup["attributes"])
            attributes = {
                name.lower(): "".join(value_groups)
                for name, *value_groups in attribute_matches
            }
            parent = stack[-1]
            element = Element(
                tag, attributes, parent, (parent.block or parent) if is_inline else None
            )
            depths[tag].append(len(stack))
            stack.append(element)
            elements.append(element)
    add_text(html[position:])
    return elements, runs

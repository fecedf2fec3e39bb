"""Extract the main text of web pages by scoring their DOM elements.

Each paragraph is scored by length and comma count, and the score propagates to its ancestor
containers with a weight that decays per level. A container's score is discounted by its link
density. The top-scoring container is kept, along with similar siblings. Anything the page marks as
boilerplate, such as menus, notices and comments, is excluded from both scoring and output.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from tagflow.llm.html_tree import HEADING_TAGS, Element, TextRun, parse_page

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset("dd dt li p pre td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer header label menu nav object select svg template
    video""".split()
)
# Words in a class, id or ARIA role that indicate boilerplate or content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert alertdialog aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead menu
    menubar modal nav navbar navigation newsletter notice overlay pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# A class that starts with one of these describes the element's state or topic, not its role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_FACTOR, _HINT_FACTOR = 3, 1.5
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_MAX_LINK_DENSITY = 0.5
_PARAGRAPH_CHARS = 80


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the article in ``html`` as ``text``, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and boilerplate-only pages yield an empty string;
    malformed, deeply nested and very long markup is parsed in full. Rows are processed
    independently with no shuffle, so duplicates are preserved. Other columns pass through, but
    existing ``text`` and ``n_chars`` columns are overwritten. Ties go to the first container.
    """

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py() or "") for html in htmls], pa.string()
        )

    extracted = pages.withColumn("text", extract_text_udf(col("html").cast("string")))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, runs = parse_page(html)
    boilerplate = _find_boilerplate(elements, runs)
    blocks = _build_blocks([run for run in runs if run.element not in boilerplate])
    char_counts = _sum_over_subtrees(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    link_chars = _sum_over_subtrees(
        elements, ((block.element, block.link_chars) for block in blocks)
    )
    link_density = {
        element: min(1, link_chars[element] / size)
        for element, size in char_counts.items()
        if size
    }
    scores = {
        element: raw_score * (1 - link_density[element]) * _get_hint_weight(element)
        for element, raw_score in _score_containers(blocks).items()
    }
    if not any(scores.values()):
        return ""

    top_candidate, siblings = _select_content_elements(elements, scores, char_counts)
    selected = {top_candidate}
    for element in elements:
        # A list of links inside the article is a menu, but a paragraph or item may be all link text.
        is_menu = (
            link_density.get(element, 0) > _MAX_LINK_DENSITY
            and element.tag not in _TEXT_BLOCK_TAGS
        )
        if (element.parent in selected or element in siblings) and not is_menu:
            selected.add(element)
    return "\n".join(
        block.text
        for block in blocks
        if block.element in selected and not block.is_menu
    )


@dataclass
class _Block:
    element: Element
    text: str
    link_chars: int

    @property
    def is_menu(self) -> bool:
        is_container = self.element.tag in _CONTAINER_TAGS and self.element.tag != "td"
        return is_container and self.link_chars > _MAX_LINK_DENSITY * len(self.text)


def _build_blocks(runs: list[TextRun]) -> list[_Block]:
    blocks = []
    for _, group in groupby(runs, lambda run: run.block_no):
        parts = list(group)
        if text := " ".join("".join(part.text for part in parts).split()):
            link_chars = sum(len(part.text.strip()) for part in parts if part.in_link)
            blocks.append(
                _Block(parts[0].element.block or parts[0].element, text, link_chars)
            )
    return blocks


def _score_containers(blocks: list[_Block]) -> Counter[Element]:
    """Score each container from the text blocks it holds. Very short blocks contribute little."""
    scores: Counter[Element] = Counter()
    for block in blocks:
        size = len(block.text)
        block_score = (
            min(1, size / 25) + size / 100 + sum(map(block.text.count, ",，、،"))
        )
        element = block.element
        for weight in _ANCESTOR_SCORE_WEIGHTS:
            while element is not None and element.tag not in _CONTAINER_TAGS:
                element = element.parent
            if element is not None:
                scores[element] += weight * block_score
                element = element.parent
    return scores


def _select_content_elements(
    elements: list[Element], scores: dict[Element, float], char_counts: Counter[Element]
) -> tuple[Element, set[Element]]:
    best = max(scores, key=scores.get)
    min_score = max(_SIBLING_POINTS, _SIBLING_SHARE * scores[best])
    # Expand to the enclosing <article>, if any, then to wrappers that contain no other text.
    article = best
    while article is not None and article.tag != "article":
        article = article.parent
    best = article or best
    while best.parent is not None and char_counts[best.parent] == char_counts[best]:
        best = best.parent

    selected = set()
    in_content = best.parent is not None and _get_hint_weight(best.parent) > 1
    for sibling in (element for element in elements if element.parent is best.parent):
        css_class = sibling.attributes.get("class")
        is_similar = (sibling.tag, css_class) == (
            best.tag,
            best.attributes.get("class"),
        )
        if article is not None:
            include = is_similar and scores.get(sibling, 0) >= min_score
        elif sibling.tag in _CONTAINER_TAGS:
            is_continuation = is_similar and (
                in_content or css_class is not None or sibling.tag == "section"
            )
            include = is_continuation or scores.get(sibling, 0) >= min_score
        else:
            include = (
                in_content
                or sibling.tag in HEADING_TAGS
                or char_counts[sibling] >= _PARAGRAPH_CHARS
            )
        if include:
            selected.add(sibling)
    return best, selected


def _find_boilerplate(elements: list[Element], runs: list[TextRun]) -> set[Element]:
    """Return the elements that are hidden or marked as boilerplate, and their descendants."""
    non_link_chars = _sum_over_subtrees(
        elements,
        ((run.element, len(run.text.strip())) for run in runs if not run.in_link),
    )
    main_counts = _sum_over_subtrees(
        elements, ((e, 1) for e in elements if "main" in (e.tag, _get_role(e)))
    )
    h1_counts = _sum_over_subtrees(
        elements, ((e, 1) for e in elements if e.tag == "h1")
    )
    boilerplate, in_article = set(), set()
    for element in elements:
        markers = (_get_hint_words(element) & _BOILERPLATE_WORDS) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
            markers.discard("header")
        # Some layouts wrap the whole page in a form, or in an element named after its sidebar.
        has_most_text = non_link_chars[element] > max(
            non_link_chars[elements[0]] / 2, 3 * _PARAGRAPH_CHARS
        )
        is_wrapper = (
            main_counts[element]
            or has_most_text
            and (h1_counts[element] or not markers)
        )
        is_marked = (markers or element.tag == "form") and not is_wrapper
        if element.parent in boilerplate or is_marked or _is_hidden(element):
            boilerplate.add(element)
    return boilerplate


def _sum_over_subtrees(
    elements: list[Element], values: Iterable[tuple[Element, int]]
) -> Counter:
    """Sum ``values`` over each element and its descendants."""
    sums: Counter[Element] = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(elements[1:]):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def _get_role(element: Element) -> str:
    return element.attributes.get("role", "")


def _get_hint_words(element: Element) -> set[str]:
    """Return the lowercase words in an element's class, id, role and itemprop attributes.

    Headings are skipped because their ids repeat the heading text rather than describe a role.
    """
    if not element.attributes or element.tag in HEADING_TAGS:
        return set()
    names = " ".join(
        element.attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    roles = " ".join(
        name for name in names.split() if not name.startswith(_MODIFIER_PREFIXES)
    )
    return {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", roles)}


def _get_hint_weight(element: Element) -> float:
    if element.tag == "article":
        return _ARTICLE_FACTOR
    return (
        _HINT_FACTOR
        if element.tag == "main" or _get_hint_words(element) & _CONTENT_WORDS
        else 1
    )


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
    )

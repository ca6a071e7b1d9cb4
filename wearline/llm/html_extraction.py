"""Extract the main text of web pages by scoring each page's DOM tree.

Paragraphs are scored by length and comma count, and the scores propagate to their ancestors. Each
container's score is discounted by its link density. The best container is kept, along with any
siblings that also look like content. Pages are processed independently, so there is no shuffle.
"""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import StringType

from wearline.llm.corpus import limit_python_batches, to_utf8, with_struct_fields
from wearline.llm.html_tree import HEADING_TAGS, Block, Element, parse
from wearline.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tags, ARIA roles and class/id words that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright disclaimer disqus foot footer gdpr
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Tags and class/id words that indicate main content.
_CONTENT_TAGS = frozenset({"article", "main"})
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Paragraph-level and other body text elements, which are never selected as the container.
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption li ol p pre summary ul".split()
)
# Inside these tags, classes and ids are only for styling, e.g. "comment" in highlighted code.
_VERBATIM_TAGS = HEADING_TAGS | {"code", "pre"}
_PAGE_TAGS = ("", "html", "body")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# In names such as has-comments and tag-cookies, the suffix does not describe the element itself.
_QUALIFIER_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMAS = ",،、，"
_SENTENCE_ENDS = tuple(".!?。")

# Fraction of a paragraph's score added to each ancestor, starting with its container.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_CONTENT_BONUS = 25
# A class or id is a weaker signal than a tag: it must not rank a caption above an unmarked article.
_MAX_NAME_BONUS_PER_POINT = 3
# Page-level elements accumulate points from everything, so they must win by a wide margin.
_PAGE_WRAPPER_RATIO = 0.5
_SIBLING_SCORE_RATIO = 0.2
_LONG_PARAGRAPH_CHARS = 80
_MAX_SIBLING_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``: the main content blocks of ``html``, in order and separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null pages, empty
    pages and pages with no main content produce the empty string. Malformed markup is parsed on a
    best-effort basis. Time and memory are linear in page size, regardless of nesting depth.
    """

    @arrow_udf(StringType())
    def extract(batch: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(page.as_py().decode(errors="replace")) for page in batch
        ]
        return pa.array(texts, pa.string())

    limit_python_batches(pages.sparkSession)
    return with_struct_fields(pages, struct(extract(to_utf8("html")).alias("text")))


def extract_main_text(page: str) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse(page)
    nodes = _classify_elements(elements)
    paragraphs = [
        (block.owner, text) for block in blocks if (text := _score_block(block, nodes))
    ]
    for node in reversed(nodes[1:]):
        nodes[node.parent].chars += node.chars
        nodes[node.parent].link_chars += node.link_chars
    content_mask = _build_content_mask(nodes, _find_best_container(nodes))
    return "\n\n".join(text for owner, text in paragraphs if content_mask[owner])


@dataclass(slots=True)
class _Node:
    """Scoring state for an element. ``article`` is the index of the enclosing article element."""

    tag: str
    parent: int
    is_clutter: bool = False
    is_content: bool = False
    in_link: bool = False
    in_main: bool = False
    is_verbatim: bool = False
    article: int = 0
    has_sentence: bool = False
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def prose_score(self) -> float:
        return self.points * (1 - self.link_density)

    @property
    def score(self) -> float:
        bonus = _CONTENT_BONUS if self.is_content and self.points else 0
        if self.tag not in _CONTENT_TAGS:
            bonus = min(bonus, _MAX_NAME_BONUS_PER_POINT * self.points)
        weight = _PAGE_WRAPPER_RATIO if self.tag in _PAGE_TAGS else 1
        return weight * (self.points + bonus) * (1 - self.link_density)


def _classify_elements(elements: list[Element]) -> list[_Node]:
    """Flag boilerplate, content and links. Descendants inherit boilerplate, link and main flags."""
    wrappers = _find_page_wrappers(elements)
    nodes = [_Node("", 0)]
    for idx, element in enumerate(elements[1:], start=1):
        parent = nodes[element.parent]
        attributes = element.attributes
        words = set() if parent.is_verbatim else _extract_class_id_words(element)
        has_content_markup = (
            element.tag in _CONTENT_TAGS or attributes.get("role") in _CONTENT_TAGS
        )
        is_boilerplate = idx not in wrappers and _is_boilerplate(element, words, parent)
        nodes.append(
            _Node(
                element.tag,
                element.parent,
                is_clutter=parent.is_clutter or is_boilerplate,
                is_content=has_content_markup or not words.isdisjoint(_CONTENT_WORDS),
                in_link=parent.in_link or _is_link(element, parent),
                in_main=parent.in_main
                or "main" in (element.tag, attributes.get("role")),
                is_verbatim=parent.is_verbatim or element.tag in _VERBATIM_TAGS,
                article=idx if element.tag == "article" else parent.article,
            )
        )
    return nodes


def _extract_class_id_words(element: Element) -> set[str]:
    """Tokenize an element's classes and id. Heading ids are skipped as they repeat the text."""
    element_id = "" if element.tag in HEADING_TAGS else element.attributes.get("id", "")
    names = _QUALIFIER_PATTERN.sub(
        "", f"{element.attributes.get('class', '')} {element_id}"
    )
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}


def _is_link(element: Element, parent: _Node) -> bool:
    """Return whether the element is a link, excluding heading permalinks."""
    if element.tag != "a" or "href" not in element.attributes:
        return False
    return not (
        parent.tag in HEADING_TAGS and element.attributes["href"].startswith("#")
    )


def _find_page_wrappers(elements: list[Element]) -> set[int]:
    """Find elements that wrap most of the page, even forms or those named ``sidebar-layout``."""
    has_title = [element.tag in ("main", "h1") for element in elements]
    paragraph_counts = [
        int(element.tag in ("main", "article", "p")) for element in elements
    ]
    for idx in range(len(elements) - 1, 0, -1):
        has_title[elements[idx].parent] |= has_title[idx]
        paragraph_counts[elements[idx].parent] += paragraph_counts[idx]

    def is_wrapper(idx: int, tag: str) -> bool:
        is_page_like = has_title[idx] or (tag == "form" and paragraph_counts[idx] > 2)
        has_most_paragraphs = 2 * paragraph_counts[idx] > paragraph_counts[0]
        return tag in (*_PAGE_TAGS, "main") or (is_page_like and has_most_paragraphs)

    return {idx for idx, element in enumerate(elements) if is_wrapper(idx, element.tag)}


def _is_boilerplate(element: Element, words: set[str], parent: _Node) -> bool:
    attributes = element.attributes
    is_header = element.tag == "header" or "header" in words
    in_content = parent.article > 0 or parent.in_main
    belongs_to_article = in_content or not words.isdisjoint(
        {"article", "entry", "post"}
    )
    return (
        element.tag in _BOILERPLATE_TAGS
        or element.tag == "form"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or (is_header and not belongs_to_article)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )


def _score_block(block: Block, nodes: list[_Node]) -> str:
    """Add a block's score to its ancestors and return its visible text."""
    visible = [
        (nodes[i], fragment) for i, fragment in block.pieces if not nodes[i].is_clutter
    ]
    text = " ".join("".join(fragment for _, fragment in visible).split())
    if not text:
        return text
    link_chars = sum(
        len(" ".join(fragment.split())) for node, fragment in visible if node.in_link
    )
    owner = nodes[block.owner]
    owner.chars += len(text)
    owner.link_chars += link_chars
    owner.has_sentence |= text.endswith(_SENTENCE_ENDS)

    points = min(len(text) / _FULL_PARAGRAPH_CHARS, 1) + min(len(text) / 100, 3)
    points += sum(map(text.count, _COMMAS))
    points *= 1 - link_chars / len(text)
    ancestor_idx = owner.parent if owner.tag in _PARAGRAPH_TAGS else block.owner
    for weight in _ANCESTOR_WEIGHTS:
        nodes[ancestor_idx].points += points * weight
        if ancestor_idx == 0:
            break
        ancestor_idx = nodes[ancestor_idx].parent
    return text


def _find_best_container(nodes: list[_Node]) -> int:
    """Find the top-scoring container, expanded to its article or to wrappers with no other text.

    If the page has a non-empty main region, the only candidates outside it are those in articles.
    """
    containers = [
        idx for idx, node in enumerate(nodes) if node.tag not in _PARAGRAPH_TAGS
    ]
    if any(nodes[idx].in_main and nodes[idx].chars for idx in containers):
        containers = [
            idx for idx in containers if nodes[idx].in_main or nodes[idx].article
        ]
    best = max(containers, key=lambda idx: nodes[idx].score)
    if nodes[best].article:
        return nodes[best].article
    chars = nodes[best].chars
    while (
        best and nodes[best].tag != "main" and nodes[nodes[best].parent].chars == chars
    ):
        best = nodes[best].parent
    return best


def _build_content_mask(nodes: list[_Node], best: int) -> list[bool]:
    """Flag the best container, its content siblings and their descendants, excluding link lists."""
    max_scores = [node.prose_score for node in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        parent = nodes[idx].parent
        max_scores[parent] = max(max_scores[parent], max_scores[idx])

    def is_content_sibling(idx: int) -> bool:
        node = nodes[idx]
        if nodes[best].tag in _CONTENT_TAGS and node.tag not in (nodes[best].tag, "h1"):
            return False
        if nodes[best].in_main and not node.in_main and node.tag != "h1":
            return False
        if node.link_density > _MAX_SIBLING_LINK_DENSITY:
            return False
        if node.tag in HEADING_TAGS:
            return idx < best
        if node.tag in _PARAGRAPH_TAGS:
            return node.has_sentence or node.chars >= _LONG_PARAGRAPH_CHARS
        return node.is_content or max_scores[idx] >= max(
            _SIBLING_SCORE_RATIO * max_scores[best], 3
        )

    mask = [best == 0]
    for idx, node in enumerate(nodes[1:], start=1):
        if mask[node.parent]:
            is_list = node.tag in ("div", "ol", "section", "table", "ul")
            mask.append(not (is_list and node.link_density >= _MENU_LINK_DENSITY))
        else:
            is_sibling = node.parent == nodes[best].parent
            mask.append(idx == best or (is_sibling and is_content_sibling(idx)))
    return mask

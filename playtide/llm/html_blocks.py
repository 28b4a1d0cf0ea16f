"""Single-pass HTML parser that splits a page into a flat list of text blocks and tolerates malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
    | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>
      .*?(?:</(?P=raw)\s*>|\Z)
    | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | !\[CDATA\[.*?(?:\]\]>|\Z)
    | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Separators between menu links, which do not count as unlinked text.
_SEPARATORS = " \t\r\n\xa0,-/>|·•›»"

# HTML tags grouped by layout role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article body center div html main section td".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt fieldset figcaption figure hr legend li ol".split()
    )
    | frozenset("p pre summary table tbody tfoot th thead tr ul".split())
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Keywords that commonly identify page sections in class, id and role attributes.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = frozenset("content main".split())
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


class Block(NamedTuple):
    """A run of text between block-level tags, with its structural features.

    `furniture`: 1 inside boilerplate (navigation, footers, ads, comments, etc.), detected by tag or attribute
        keyword. When set, the features below are 0.
    `content`: 1 inside an element marked as the article, 0.5 inside one marked as the main content.
    `by_title`: 1 inside the element containing the page title and its body text, 0 outside it, or 0.5 if the page
        has no such element.
    `sibling_share`: the fraction of all unlinked, non-boilerplate words that are in this block's container.
    """

    text: str
    words: int
    link_density: float
    heading: float
    furniture: float
    content: float
    by_title: float
    sibling_share: float


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    container: "_Element | None" = None
    block: "_Element | None" = None
    hidden: bool = False
    linked: bool = False
    furniture: bool = False
    content: float = 0.0
    article_head: bool = False
    has_title: bool = False
    by_title: float = 0.0
    words: float = 0.0


class _TextRun(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element


def extract_text_blocks(page: str) -> list[Block]:
    """Return the visible text blocks in page order, with HTML entities decoded and whitespace collapsed."""
    elements, runs = _read(page)
    _propagate_boilerplate(elements, runs)
    container_words = Counter()
    for run in runs:
        if not run.element.furniture:
            container_words[run.element.block.container] += run.words * (
                1 - run.link_density
            )
    _mark_title_region(elements, runs, container_words)
    total_words = container_words.total() or 1
    blocks = []
    for text, word_count, link_density, element in runs:
        is_heading = element.block.tag in _HEADING_TAGS
        is_boilerplate = element.furniture or (element.article_head and not is_heading)
        position_features = (
            element.content,
            element.by_title,
            container_words[element.block.container] / total_words,
        )
        structural_features = (
            (1.0, 0.0, 0.0, 0.0) if is_boilerplate else (0.0, *position_features)
        )
        blocks.append(
            Block(
                text, word_count, link_density, float(is_heading), *structural_features
            )
        )
    return blocks


def _read(page: str) -> tuple[list[_Element], list[_TextRun]]:
    """Parse a page into its elements (parents before children) and text runs."""
    root = _Element("")
    root.container = root.block = root
    elements, runs, fragments, open_tags, current, position = (
        [root],
        [],
        [],
        Counter(),
        root,
        0,
    )

    def flush_run() -> None:
        if words := "".join([text for text, _ in fragments]).split():
            sizes = [
                (len(text.strip(_SEPARATORS)), element) for text, element in fragments
            ]
            link_density = sum(size for size, element in sizes if element.linked) / (
                sum(size for size, _ in sizes) or 1
            )
            runs.append(
                _TextRun(
                    " ".join(words),
                    len(words),
                    link_density,
                    max(sizes, key=lambda pair: pair[0])[1],
                )
            )
        fragments.clear()

    def close_tag(tag: str) -> None:
        nonlocal current
        while open_tags[tag]:
            closed, current = current, current.parent
            open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    for markup in _MARKUP.finditer(page):
        if markup.start() > position and not current.hidden:
            fragments.append(
                (_decode_entities(page[position : markup.start()]), current)
            )
        position, tag = markup.end(), (markup["tag"] or "").lower()
        if tag in _BLOCK_TAGS and fragments:
            flush_run()
        if not tag or tag in _VOID_TAGS or tag in ("html", "head", "body"):
            continue
        if markup["closing"]:
            close_tag(tag)
            continue
        if tag in _BLOCK_TAGS and current.block.tag == "p":
            close_tag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and tag in (current.tag, current.block.tag):
            close_tag(tag)
        if tag == "a" or not markup["attributes"].endswith("/"):
            elements.append(
                current := _create_child_element(current, tag, markup["attributes"])
            )
            open_tags[tag] += 1
    if not current.hidden:
        fragments.append((_decode_entities(page[position:]), current))
    flush_run()
    return elements, runs


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Python rejects integer strings with thousands of digits, and eight are enough to exceed the Unicode range.
    """
    return html.unescape(
        re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = (
        " ".join(
            [attrs.get(name, "") for name in ("class", "id", "role", "itemprop")]
        ).split()
        if attrs
        else ()
    )
    names = {
        part.lower()
        for label in labels
        if not label.startswith(_MODIFIER_PREFIXES)
        for part in _NAME_PART.findall(label)
    }
    boilerplate_markers = names & _BOILERPLATE_NAMES | ({tag} & _BOILERPLATE_TAGS)
    names.add(tag)
    content_score = (
        1.0 if names & _ARTICLE_NAMES else 0.5 if names & _CONTENT_NAMES else 0.0
    )
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    )
    element = _Element(
        tag,
        parent,
        parent if parent.tag in _CONTAINER_TAGS else parent.container,
        parent.block,
    )
    element.hidden, element.linked = parent.hidden or is_hidden, parent.linked or (
        tag == "a" and "href" in attrs
    )
    element.content = max(parent.content, content_score)
    element.article_head = parent.article_head or (
        boilerplate_markers == {"header"} and element.content > 0
    )
    element.furniture = bool(
        boilerplate_markers - {"header"}
        if element.article_head
        else boilerplate_markers
    )
    if tag in _BLOCK_TAGS:
        element.block = element
    return element


def _accumulate_word_counts(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Recompute each element's unlinked word count and `has_title` flag from the given runs in its subtree."""
    for element in elements:
        element.words, element.has_title = 0.0, False
    for run in runs:
        run.element.words += run.words * (1 - run.link_density)
        run.element.has_title |= run.element.block.tag == "h1"
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.has_title |= element.has_title


def _propagate_boilerplate(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Propagate the boilerplate flag from parents to children.

    An element containing every title and most of the words is a page wrapper, not boilerplate, regardless of its name.
    """
    _accumulate_word_counts(elements, runs)
    titled_child_counts = Counter(
        element.parent for element in elements[1:] if element.has_title
    )
    wrapper = elements[0]
    for element in elements[1:]:
        if (
            element.parent is wrapper
            and titled_child_counts[wrapper] == 1
            and element.has_title
            and element.tag != "header"
        ):
            wrapper = element if 2 * element.words > elements[0].words else wrapper
        element.furniture = element.parent.furniture or (
            element.furniture and element is not wrapper
        )


def _mark_title_region(
    elements: list[_Element], runs: list[_TextRun], container_words: Counter
) -> None:
    """Set `by_title` on each element according to whether it is in the title region.

    The region is the smallest element with a title and enough body text, falling back to the article with the most words.
    """
    content_runs = [run for run in runs if not run.element.furniture]
    title_runs = [run for run in content_runs if run.element.block.tag == "h1"]
    body_runs = [
        run
        for run in content_runs
        if run.element.block.tag not in _HEADING_TAGS and not run.element.article_head
    ]
    _accumulate_word_counts(elements, body_runs)
    root = elements[0]
    candidates = (element for element in container_words if element.content)
    region = max(
        candidates,
        key=lambda element: (element.content, container_words[element]),
        default=root,
    )
    title = max(
        reversed(title_runs),
        key=lambda run: (run.element.content, -run.link_density),
        default=None,
    )
    if title and (title.element.content or region.content < 1):
        region = title.element
        while (
            region is not root
            and region.tag != "article"
            and region.words <= min(0.02 * root.words, 20)
        ):
            region = region.parent
    while (
        region.content == 1 and region.parent.content == 1 and region.tag != "article"
    ):
        region = region.parent
    root.by_title = 0.5 if region is root else 0.0
    for element in elements[1:]:
        element.by_title = 1.0 if element is region else element.parent.by_title

"""Splits a web page into DOM leaf blocks and computes their features for the extractor.

The parser tolerates unclosed and unmatched tags as a browser does. It is non-recursive and runs in
time linear in the page size.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# HTML tags grouped by parsing behaviour.
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li "
    "ol p pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Page regions and the keywords that identify them in a tag, class, id or role.
_REGION_KEYWORDS = {
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts banner promo promoted "
    "promotion sponsor sponsored",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond "
    "responses",
    "footer": "colophon contentinfo copyright foot footer legal",
    "form": "form login newsletter search signin signup subscribe subscription",
    "header": "header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip "
    "toolbar",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall "
    "popup",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar "
    "social tags teaser trending widget widgets",
    "content": "article content entry main post prose story",
}
_KEYWORD_TO_REGION = {
    word: region for region, words in _REGION_KEYWORDS.items() for word in words.split()
}
_BOILERPLATE_FEATURES = frozenset(
    f"in {region}" for region in _REGION_KEYWORDS if region != "content"
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({_RAW_TEXT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
            | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"\b(?:has|no|with|tag|category)-[\w-]+|([A-Z]?[a-z]+|[A-Z]+)")
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display:\s*none|visibility:\s*hidden""",
    re.IGNORECASE,
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{64,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. `parts` holds its page regions; the later fields are populated after parsing."""

    tag: str
    parent: Element | None
    parts: set[str]
    chars: int = 0
    has_title: bool = False
    has_content: bool = False
    is_leaf: bool = True
    context: frozenset[str] = frozenset()
    container: Element | None = None


@dataclass(slots=True)
class Block:
    """A span of text uninterrupted by block-level elements."""

    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Parse `html` and return its visible blocks in document order, along with its elements.

    Character references are decoded and whitespace is normalised.
    """
    elements = [Element("body", None, set())]
    blocks = []
    fragments = []
    link_words = []
    # One entry per open tag: (name, element, block_depth, in_link, is_hidden).
    stack = [("", elements[0], 0, False, False)]
    depths_by_tag = defaultdict(list)
    block_element = elements[0]

    def flush_block() -> None:
        if text := " ".join("".join(fragments).split()):
            blocks.append(
                Block(text, min(len(" ".join(link_words)), len(text)), block_element)
            )
        fragments.clear()
        link_words.clear()

    def close_to_depth(depth: int) -> None:
        while len(stack) > depth:
            depths_by_tag[stack.pop()[0]].pop()

    def open_tag(tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                name := stack[stack[-1][2]][0]
            ) == "p" or name in _IMPLIED_END_TAGS.get(tag, ()):
                close_to_depth(stack[-1][2])
        if tag in _VOID_TAGS or (
            attributes[-1:] == "/" and tag != "a" and tag not in _BLOCK_TAGS
        ):
            return
        _, element, block_depth, in_link, is_hidden = stack[-1]
        regions = _infer_regions(tag, attributes)
        if tag in _BLOCK_TAGS or regions:
            element = Element(tag, element, regions)
            elements.append(element)
        is_hidden = (
            is_hidden
            or tag in _IGNORED_TAGS
            or bool(attributes and _HIDDEN.search(attributes))
        )
        block_depth = len(stack) if tag in _BLOCK_TAGS else block_depth
        depths_by_tag[tag].append(len(stack))
        stack.append((tag, element, block_depth, in_link or tag == "a", is_hidden))

    tokens = [*_MARKUP.split(html), None, None, None, None]
    for text, slash, tag, attributes in zip(
        tokens[0::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        _, element, block_depth, in_link, is_hidden = stack[-1]
        if text and not is_hidden and (fragments or not text.isspace()):
            block_element = (
                element
                if not fragments or element is block_element
                else stack[block_depth][1]
            )
            fragments.append(
                unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
            )
            if in_link:
                link_words.extend(fragments[-1].split())
        if not tag:
            continue
        tag = tag.lower()
        if fragments and tag in _BLOCK_TAGS:
            flush_block()
        elif fragments and tag == "br":
            fragments.append(" ")
        if not slash:
            open_tag(tag, attributes)
        elif depths_by_tag[tag] and (
            tag not in ("a", "b", "i", "span") or depths_by_tag[tag][-1] > block_depth
        ):
            close_to_depth(depths_by_tag[tag][-1])
    flush_block()
    return blocks, elements


def describe_blocks(html: str) -> list[tuple[str, tuple]]:
    """Return (text, descriptor) for each block. The descriptor is the input to `features`."""
    blocks, elements = parse_blocks(html)
    _propagate_contexts(blocks, elements)
    main_container = _find_main_container(blocks) or Element("", None, set())
    content_markers = main_container.context & {"under article", "in content"}
    container_type = (
        f"{'titled' if main_container.has_title else 'untitled'} {len(content_markers)}"
    )
    main_subtree = {main_container}
    for element in elements:
        if element.parent in main_subtree:
            main_subtree.add(element)
    results, position = [], "before"
    for block in blocks:
        text, element = block.text, block.element
        position = (
            "inside"
            if element in main_subtree
            else "before" if position == "before" else "after"
        )
        text_features = (
            min(len(text).bit_length(), 9),
            round(3 * block.link_chars / len(text)),
            text[-1] in ".!?",
            "©" in text,
        )
        results.append(
            (
                text,
                (
                    element.context,
                    element.tag,
                    position,
                    container_type,
                    *text_features,
                ),
            )
        )
    return results


def features(descriptor: tuple) -> list[str]:
    """Return the names of a block's ancestor-tag, position and text features."""
    (
        context,
        tag,
        position,
        container_type,
        length_bin,
        link_density,
        ends_sentence,
        has_copyright,
    ) = descriptor
    zone = "content" if "in content" in context else "plain"
    zone = "furniture" if context & _BOILERPLATE_FEATURES else zone
    return [
        *sorted(context),
        f"tag {tag}",
        f"zone {zone}",
        f"{zone} {position}",
        f"{zone} {position} {container_type} core",
        f"{zone} {position} tag {tag}",
        f"{zone} {position} length {length_bin}",
        f"{zone} {position} links {link_density}",
        f"{zone} {position} sentence {ends_sentence}",
        f"{zone} {position} article {'under article' in context}",
        f"{zone} copyright {has_copyright}",
    ]


def _infer_regions(tag: str, attributes: str) -> set[str]:
    """Infer an element's page regions from its tag, class, id, role and itemprop."""
    if tag in ("html", "body", "head"):
        return set()
    words = (
        _NAME_WORD.findall(" ".join(_NAME_ATTRIBUTES.findall(attributes)))
        if attributes
        else ()
    )
    return {
        _KEYWORD_TO_REGION[word]
        for word in (tag, *map(str.lower, words))
        if word in _KEYWORD_TO_REGION
    }


def _propagate_contexts(blocks: list[Block], elements: list[Element]) -> None:
    """Set each element's container and context (its own and its ancestors' tags and regions)."""
    for block in blocks:
        block.element.chars += len(block.text) - block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.has_title |= element.has_title or (
            element.tag == "h1" and element.chars > 0
        )
        element.parent.has_content |= element.has_content or "content" in element.parts
        element.parent.is_leaf &= element.tag not in _BLOCK_TAGS

    root = elements[0].container = elements[0]
    for element in elements[1:]:
        parent, regions = element.parent, element.parts
        # An element holding both title and content is a layout wrapper, whatever its class or id.
        wraps_content = (
            element.has_content
            or "content" in regions
            or 2 * element.chars > root.chars
        )
        if (
            element.has_title
            and wraps_content
            and element.tag not in ("header", "footer", "aside", "nav")
        ):
            regions = regions & {"content"}
        elif (
            "header" in regions and element.has_title and "in content" in parent.context
        ):
            regions = regions - {"header"} | {"headline"}
        element.context = parent.context.union(
            [f"in {r}" for r in regions], [f"under {element.tag}"]
        )
        is_container = (
            element.tag in _CONTAINER_TAGS
            and not element.is_leaf
            and "headline" not in regions
        )
        is_subsection = (
            element.tag == "section" and not element.has_title and not regions
        )
        is_subsection = (
            is_subsection and "content" in parent.parts and not parent.has_content
        )
        element.container = (
            element if is_container and not is_subsection else parent.container
        )


def _find_main_container(blocks: list[Block]) -> Element | None:
    """Return the container with the most body text, boosting those that contain the title."""
    scores = defaultdict(float)
    for block in blocks:
        if not block.element.context & _BOILERPLATE_FEATURES:
            container = block.element.container
            chars = len(block.text) - block.link_chars
            scores[container] += chars
            if container.parent and container.parent.container.tag not in (
                "body",
                "html",
            ):
                scores[container.parent.container] += chars / 2
    return max(
        scores, key=lambda e: scores[e] * (4 if e.has_title else 1), default=None
    )

"""Parse an HTML page into text blocks, each tagged with the role of its enclosing element.

A role is the path of block elements from the root, including their classes and ids with digits
removed. The same position in a site's layout has the same role on every page of that site.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Article containers, block-level elements, and void elements that break a line.
CONTAINER_TAGS = {
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
}
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address aside blockquote button caption dd details dialog dl dt fieldset figcaption figure "
    "footer h1 h2 h3 h4 h5 h6 header hgroup li menu nav ol p pre summary tfoot th thead ul".split()
)
BREAK_TAGS = {"br", "hr"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose content is never rendered as text.
SKIPPED_TAGS_PATTERN = "audio|canvas|iframe|noscript|object|script|select|style|svg|template|textarea|title|video"
# Tags, and words in classes, ids and ARIA roles, that mark an element as boilerplate.
BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "label",
    "menu",
    "nav",
}
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
# Words that mark the main content. A "header" without one of these is boilerplate.
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}
# A name starting with one of these describes what an element contains or is about, not what it is.
QUALIFIER_WORDS = {"category", "has", "no", "tag", "topic", "with", "without"}
# Words that accompany a boilerplate word in boilerplate titles, e.g. "Related posts".
NEUTRAL_WORDS = CONTENT_WORDS | set(
    "articles latest links media news now on our pages policy posts products reading recent "
    "settings stories the this to top us videos your".split()
)

# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
# Inline elements that can be boilerplate.
_INLINE_TAGS = {
    "a",
    "b",
    "em",
    "font",
    "i",
    "ins",
    "label",
    "small",
    "span",
    "strong",
    "sup",
}
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({SKIPPED_TAGS_PATTERN})(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
# Python raises an error when parsing an integer with thousands of digits.
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{1000,}+;?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_BOILERPLATE_ATTRIBUTE_HINT = re.compile("class|role|hidden|display", re.IGNORECASE)
# Comment section headings. A bare "Comments" is excluded because it could be an article topic.
_REPLY_HEADING = re.compile(
    r"(?:[0-9]+ (?:comments?|repl(?:y|ies)|responses?)(?: (?:on|to) [\"“].*)?"
    r"|(?:reader|user)s?['’]? comments(?: \([0-9]+\))?|comments \([0-9]+\)"
    r"|(?:add|leave|post) a (?:comment|reply)):?",
    re.IGNORECASE,
)


@dataclass(eq=False, slots=True)
class Role:
    """A position in a page's layout, with the number of elements found at that position.

    If only the id marks it as boilerplate, ``anchor`` holds the id's words when they could be a
    title. ``first_block`` is the index of the block where its most recent element starts.
    """

    token: int
    tag: str
    parent: "Role | None"
    is_marked: bool = False
    is_content: bool = False
    anchor: tuple[str, ...] = ()
    count: int = 0
    first_block: int = 0
    children: dict[int, "Role"] = field(default_factory=dict)

    @property
    def is_container(self) -> bool:
        """Whether the element can contain an article. Custom elements count as containers."""
        return self.tag in CONTAINER_TAGS or "-" in self.tag


class Block(NamedTuple):
    """The text between two block boundaries, and whether it is entirely link text."""

    role: Role
    text: str
    is_link: bool

    @property
    def token(self) -> int:
        """Hash that identifies this combination of text and role."""
        return xxh64_intdigest(self.text.encode(), self.role.token) >> 1

    @property
    def chars(self) -> int:
        """Text length in characters, or zero for a link-only block."""
        return 0 if self.is_link else len(self.text)


class Page(NamedTuple):
    """A page's roles (parents before children) and its blocks in document order."""

    roles: list[Role]
    blocks: list[Block]


def parse_html(html: str) -> Page:
    """Parse a page leniently, allowing unclosed elements and ignoring unmatched end tags.

    Inline boilerplate is skipped up to its end tag or the end of its block, whichever comes first.
    """
    role = Role(0, "body", None, count=1)
    page, open_tags = Page([role], []), Counter()
    leading_text, *parts = _MARKUP.split(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html))
    fragments, in_link, is_link = [leading_text], False, not leading_text.strip()
    skipped_tag, skip_depth = None, 0

    def flush_block() -> None:
        nonlocal role
        if text := " ".join("".join(map(unescape, fragments)).split()):
            if role.tag in HEADING_TAGS and role.parent.first_block == len(page.blocks):
                role = _resolve_heading_role(page, role, text)
            page.blocks.append(Block(role, text, is_link))
        fragments.clear()

    for closing, tag, attributes, text in zip(
        *(parts[group::5] for group in range(1, 5))
    ):
        tag = tag and tag.lower()
        if (
            tag in BLOCK_TAGS
            or tag
            and "-" in tag
            and (open_tags[tag] or _is_inline_boilerplate(tag, attributes))
        ):
            if fragments:
                flush_block()
            is_link, skip_depth = True, 0
            if not closing:
                ends_paragraph = tag in BLOCK_TAGS and tag != "button"
                while (
                    role.tag == "p"
                    and ends_paragraph
                    or role.tag in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    open_tags[role.tag] -= 1
                    role = role.parent
                role = _open_element(page, role, tag, attributes)
                open_tags[tag] += 1
            elif open_count := open_tags[tag]:
                while open_tags[tag] == open_count:
                    open_tags[role.tag] -= 1
                    role = role.parent
        elif tag in BREAK_TAGS:
            fragments.append(" ")
        elif tag in _INLINE_TAGS:
            if tag == "a":
                in_link = not closing
            if skip_depth:
                skip_depth += (tag == skipped_tag) * (-1 if closing else 1)
            # Exempt <pre>, where syntax highlighters use class names such as "comment".
            elif (
                not closing
                and _is_inline_boilerplate(tag, attributes)
                and not open_tags["pre"]
            ):
                skipped_tag, skip_depth = tag, 1
        if text and not skip_depth:
            fragments.append(text)
            is_link = is_link and (in_link or text.isspace())
    flush_block()
    return page


def _open_element(page: Page, parent: Role, tag: str, attributes: str) -> Role:
    element_hash, *markers = _classify_element(tag, attributes)
    role = parent.children.get(element_hash)
    if role is None:
        token = xxh64_intdigest(element_hash.to_bytes(8), parent.token) >> 1
        role = parent.children[element_hash] = Role(token, tag, parent, *markers)
        page.roles.append(role)
    role.count += 1
    role.first_block = len(page.blocks)
    return role


def _resolve_heading_role(page: Page, heading: Role, title: str) -> Role:
    """Return the role of a section's opening heading, reclassifying the section by its title.

    Comment sections are boilerplate even when unmarked. An id derived from the title does not count
    as a boilerplate marker.
    """
    section = heading.parent
    if (
        section.tag not in ("div", "section")
        or section.is_content
        or heading.tag == "h1"
    ):
        return heading
    if _REPLY_HEADING.fullmatch(title):
        attributes = "class=comments"
    elif section.anchor and section.anchor == _split_identifier(title):
        attributes = ""
    else:
        return heading
    return _open_element(
        page,
        _open_element(page, section.parent, section.tag, attributes),
        heading.tag,
        "",
    )


def _is_inline_boilerplate(tag: str, attributes: str) -> bool:
    """Return whether an inline or custom element is boilerplate.

    Most are plain links, so a cheap pre-check avoids parsing their attributes.
    """
    is_candidate = (
        tag in BOILERPLATE_TAGS
        or "-" in tag
        or _BOILERPLATE_ATTRIBUTE_HINT.search(attributes)
    )
    return (
        bool(is_candidate)
        and not attributes.endswith("/")
        and _classify_element(tag, attributes)[1]
    )


@lru_cache(maxsize=1 << 12)
def _classify_element(
    tag: str, attributes: str
) -> tuple[int, bool, bool, tuple[str, ...]]:
    """Return an element's path segment hash, boilerplate flag, content flag and anchor."""
    attr_map = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    words = _extract_name_words(tag, attr_map)
    is_marked = _has_boilerplate_marker(tag, attr_map)
    is_content = bool(words) and CONTENT_WORDS.issuperset(words)
    id_words = _split_identifier(attr_map.pop("id", ""))
    has_topic_word = bool(set(id_words) - BOILERPLATE_WORDS - NEUTRAL_WORDS)
    anchor = (
        id_words
        if is_marked and has_topic_word and not _has_boilerplate_marker(tag, attr_map)
        else ()
    )
    return (
        xxh64_intdigest(f"{tag} {is_marked} {words}".encode()),
        is_marked,
        is_content,
        anchor,
    )


def _has_boilerplate_marker(tag: str, attr_map: dict[str, str]) -> bool:
    words = _extract_name_words(tag, attr_map)
    style = attr_map.get("style", "").replace(" ", "").lower()
    is_hidden = "hidden" in attr_map or "display:none" in style
    has_boilerplate_name = (
        not BOILERPLATE_WORDS.isdisjoint(words) or attr_map.get("itemprop") == "comment"
    )
    is_header = "header" in words and CONTENT_WORDS.isdisjoint(words)
    return tag in BOILERPLATE_TAGS or is_hidden or has_boilerplate_name or is_header


def _split_identifier(name: str) -> tuple[str, ...]:
    return tuple(word.lower() for word in _NAME_WORD.findall(name))


def _extract_name_words(tag: str, attr_map: dict[str, str]) -> list[str]:
    """Split an element's classes, id, role and custom tag (kebab, snake or camel case) into words."""
    # Ignore ids on headings and inline elements: they are anchors, usually derived from the text.
    element_id = (
        attr_map.get("id", "") if tag in BLOCK_TAGS and tag not in HEADING_TAGS else ""
    )
    names = [*attr_map.get("class", "").split(), element_id, attr_map.get("role", "")]
    if "-" in tag:
        names.append(tag)
    split_names = map(_split_identifier, names)
    return [
        word
        for words in split_names
        if words and words[0] not in QUALIFIER_WORDS
        for word in words
    ]

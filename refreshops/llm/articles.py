"""Main content extraction: locate a page's article container and extract its text."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Set

from refreshops.llm.markup import HEADING_TAGS, Page, Role

# The article search descends into a container with at least this fraction of its parent's text.
_DOMINANT_TEXT_RATIO = 2 / 3
# If template slots hold less than this fraction of the text, the host's pages count as duplicates.
_MIN_VARIATION = 0.05
# Tags that contain a reply's author byline.
_BYLINE_TAGS = {"address", "footer", "header"}


def extract_main_text(
    page: Page,
    static_tokens: Set[int] = frozenset(),
    slot_sizes: Mapping[int, float] | None = None,
) -> str:
    """Extract the article text, excluding template text (``static_tokens``) and marked boilerplate.

    The article is the innermost container with most of the text that varies between pages, or the
    one declared by the page's markup. A role is weighted by its average size across the host if it
    is a template slot, and otherwise by its text length on this page.
    """
    slot_sizes = slot_sizes or {}
    boilerplate = _find_boilerplate_roles(page)
    content_blocks = [block for block in page.blocks if block.role not in boilerplate]
    dynamic_blocks = (
        [b for b in content_blocks if b.token not in static_tokens]
        if static_tokens
        else content_blocks
    )

    weights = Counter()
    subtree_tags = defaultdict(set)
    for block in dynamic_blocks:
        if block.role.token not in slot_sizes:
            weights[block.role] += block.chars
    for role in reversed(page.roles):
        if role not in boilerplate:
            weights[role] += slot_sizes.get(role.token, 0)
            if weights[role] or role.tag != "h1":
                subtree_tags[role].add(role.tag)
            weights[role.parent] += weights[role]
            subtree_tags[role.parent] |= subtree_tags[role]

    root = article = page.roles[0]
    if static_tokens and weights[root] < _MIN_VARIATION * sum(
        b.chars for b in content_blocks
    ):
        return extract_main_text(page)
    while child := _find_article_child(article, weights, subtree_tags):
        article = child

    article_roles = {article}
    for role in page.roles:
        if role.parent in article_roles:
            article_roles.add(role)
    # If no article container was found, treat link-only blocks as navigation.
    all_texts, dynamic_texts = (
        [
            b.text
            for b in blocks
            if b.role in article_roles and not (b.is_link and article is root)
        ]
        for blocks in (content_blocks, dynamic_blocks)
    )
    # Static text that outweighs a declared article's slots is the article, duplicated across pages.
    static_chars = sum(map(len, all_texts)) - sum(map(len, dynamic_texts))
    is_duplicate = (
        not dynamic_texts
        or article.tag == "article"
        and static_chars > weights[article]
    )
    return " ".join(all_texts if is_duplicate else dynamic_texts)


def _find_boilerplate_roles(page: Page) -> set[Role]:
    """Find boilerplate and reply roles and their descendants, except those wrapping the article."""
    subtree_tags = defaultdict(set)
    for role in reversed(page.roles):
        subtree_tags[role] |= {role.tag, "content"} if role.is_content else {role.tag}
        subtree_tags[role.parent] |= subtree_tags[role]
    boilerplate = _find_reply_roles(page, subtree_tags)
    article_roles = set()
    for role in page.roles:
        if role.tag in ("article", "main") or role.parent in article_roles:
            article_roles.add(role)
        is_header = role in article_roles and (
            role.tag == "header" or "h1" in subtree_tags[role]
        )
        if (
            role.parent in boilerplate
            or role.is_marked
            and not is_header
            and not _wraps_article(role, subtree_tags)
        ):
            boilerplate.add(role)
    return boilerplate


def _find_reply_roles(page: Page, subtree_tags: Mapping[Role, set]) -> set[Role]:
    """Find replies per HTML semantics: untitled articles nested in one with its own paragraphs.

    A single nested article without a byline may be the outer article's body, so it is not a reply.
    """
    outer_articles = {}
    for role in page.roles[1:]:
        if not role.is_marked:
            outer_articles[role] = (
                role.parent
                if role.parent.tag == "article"
                else outer_articles.get(role.parent)
            )
    with_paragraphs = {
        outer for role, outer in outer_articles.items() if outer and role.tag == "p"
    }
    nested = (
        role
        for role, outer in outer_articles.items()
        if role.tag == "article" and outer in with_paragraphs
    )
    untitled = (
        role
        for role in nested
        if subtree_tags[role].isdisjoint(HEADING_TAGS | {"content"})
    )
    return {
        role for role in untitled if role.count > 1 or subtree_tags[role] & _BYLINE_TAGS
    }


def _wraps_article(role: Role, subtree_tags: Mapping[Role, set]) -> bool:
    """Return whether a container wraps the article. Some frameworks wrap whole pages in a form."""
    tags = subtree_tags[role]
    is_page_form = (
        role.tag == "form" and "p" in tags and bool(tags & {"article", "content"})
    )
    return role.is_container and ("main" in tags or {"h1", "p"} <= tags or is_page_form)


def _find_article_child(
    role: Role, weights: Counter, subtree_tags: Mapping[Role, set]
) -> Role | None:
    """Return the child container of ``role`` that contains the whole article, if any."""
    if role.tag == "article":
        return None
    containers = [
        child
        for child in role.children.values()
        if child.is_container and subtree_tags[child]
    ]
    semantic_matches = [
        child
        for child in containers
        if subtree_tags[child] & {"article", "main"}
        and (
            "h1" in subtree_tags[child]
            or weights[child] >= (1 - _DOMINANT_TEXT_RATIO) * weights[role]
        )
    ]
    content_matches = [
        child
        for child in containers
        if child.is_content and {"h1", "p"} <= subtree_tags[child]
    ]
    best = max(
        semantic_matches or content_matches or containers,
        key=weights.__getitem__,
        default=None,
    )
    child_text_tags = {child.tag for child in role.children.values() if weights[child]}
    if best is None or "h1" in child_text_tags and "h1" not in subtree_tags[best]:
        return None
    if semantic_matches:
        return best
    drops_content = (
        "p" in child_text_tags or "h1" in subtree_tags[role] - subtree_tags[best]
    )
    is_dominant = (
        weights[best] > 0 and weights[best] >= _DOMINANT_TEXT_RATIO * weights[role]
    )
    return (
        best
        if (content_matches or is_dominant) and not (role.parent and drops_content)
        else None
    )

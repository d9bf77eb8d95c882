"""Detect boilerplate regions from a page's markup.

Tags and ARIA roles explicitly *declare* menus, footers and controls, which are excluded. Class and id tokens only
*hint* at a region's purpose, since pages also use them on the wrappers around the article.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterable, Sequence

from tastebridge.llm.html_blocks import Element, TextFragment

_BOILERPLATE_TAGS = frozenset(
    "nav footer aside menu dialog button select label template svg".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu menubar dialog alert alertdialog".split()
)
# Strong hints mark ads, notices and comments, which resemble prose. _HINTS adds the other boilerplate tokens.
STRONG_HINTS = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored "
    "cookie cookies consent gdpr comment comments reply replies respond disqus".split()
)
_HINTS = STRONG_HINTS.union(
    "promo banner nav navbar navigation menu toolbar breadcrumb breadcrumbs pagination pager "
    "masthead header topbar footer foot copyright legal "
    "sidebar side aside widget teaser teasers related recommended popular trending "
    "share sharing social newsletter subscribe signup login form "
    "notice disclaimer popup modal discussion".split()
)
# Hints that are also common in article headings, followed by tokens that identify an article.
_AMBIGUOUS_NAMES = frozenset(
    "side foot legal related recommended popular share sharing social discussion form".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())

_CONTAINER_SUFFIX = re.compile(
    r"(?<=..)(?:list|box|area|wrap|wrapper|container|section|block|slot)$"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|with|no|is|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled)(?!\S))"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def tokenize_names(names: str) -> list[str]:
    """Split class names, ids or headings into lowercase tokens, dropping digits."""
    return [token.lower() for token in _NAME_WORD.findall(names)]


def find_subtree_nodes(nodes: Sequence, tags: Container[str]) -> set:
    """Return the nodes with any of the given tags, plus their descendants. ``nodes`` must list parents first."""
    subtree_nodes = set()
    for node in nodes:
        if node.tag in tags or node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


def with_ancestors(nodes: Iterable) -> set:
    """Return the given nodes and all their ancestors."""
    visited = set()
    for node in nodes:
        while node is not None and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


def find_declared_boilerplate(elements: Sequence[Element]) -> set[Element]:
    """Return the elements in regions that are hidden or marked as boilerplate by their tag, role or ARIA label."""
    boilerplate = set()
    for element in elements[1:]:
        if (
            element.parent in boilerplate
            or element.tag in _BOILERPLATE_TAGS
            or _is_declared_boilerplate(element)
        ):
            boilerplate.add(element)
    return boilerplate


def hints(
    elements: Sequence[Element], fragments: Sequence[TextFragment]
) -> dict[Element, frozenset[str]]:
    """Map elements to the boilerplate hints in their own tag and attributes, if they have any.

    Hints are ignored where they mean something else: syntax highlighting classes, article or table headers, ids of
    article sections, and wrappers around ``main`` or the only ``article`` (unless they have a strong hint).
    """
    first_text = _first_text_by_element(fragments)
    comment_articles = _find_comment_articles(elements)
    in_code = find_subtree_nodes(elements, {"pre", "code"})
    articles = [element for element in elements if element.tag == "article"]
    content_roots = [
        element
        for element in elements
        if element.tag == "main" or [element] == articles
    ]
    wrappers = with_ancestors(element.parent for element in content_roots)
    in_article = set()
    hints_by_element = {}
    for element in elements[1:]:
        name_tokens = _extract_name_tokens(element) | {element.tag}
        if (
            element.parent in in_article
            or element.tag in ("main", "section")
            or name_tokens & _ARTICLE_NAMES
        ):
            in_article.add(element)
        hint_tokens = _HINTS & name_tokens | (
            {"comment"} if element in comment_articles else set()
        )
        if (
            not hint_tokens
            or element in in_code
            or (element in wrappers and STRONG_HINTS.isdisjoint(hint_tokens))
        ):
            continue
        element_id = element.attributes.get("id", "")
        heading_tokens = tokenize_names(
            first_text.get(element, "")[: 2 * len(element_id)]
        )
        if (
            (element.tag == "section" and element.parent in in_article)
            or heading_tokens[1:]
            and heading_tokens == tokenize_names(element_id)
        ):
            hint_tokens -= _AMBIGUOUS_NAMES.intersection(tokenize_names(element_id))
        hints_by_element[element] = (
            hint_tokens - {"header"} if element in in_article else hint_tokens
        )
    return hints_by_element


def _first_text_by_element(fragments: Sequence[TextFragment]) -> dict[Element, str]:
    """Map each element to its first non-whitespace text fragment."""
    first_text = {}
    for _, element, text in fragments:
        while element is not None and element not in first_text and not text.isspace():
            first_text[element], element = text, element.parent
    return first_text


def _find_comment_articles(elements: Sequence[Element]) -> set[Element]:
    """Find nested articles that follow the outer article's paragraphs, the HTML standard's markup for comments."""
    scope_by_element = {elements[0]: None}
    scopes_with_paragraphs = set()
    comment_articles = set()
    for element in elements[1:]:
        parent_scope = scope_by_element[element.parent]
        scope_by_element[element] = (
            element if element.tag in ("article", "header") else parent_scope
        )
        if element.tag == "p" and parent_scope is not None:
            scopes_with_paragraphs.add(parent_scope)
        elif element.tag == "article" and parent_scope in scopes_with_paragraphs:
            comment_articles.add(element)
    return comment_articles


def _is_declared_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return bool(attributes) and (
        attributes.get("role") in _BOILERPLATE_ROLES
        or attributes.get("aria-label", "").lower() in _HINTS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _extract_name_tokens(element: Element) -> set[str]:
    if not element.attributes or element.tag in ("html", "body"):
        return set()
    names = " ".join(
        element.attributes.get(attribute, "")
        for attribute in ("class", "id", "itemprop")
    )
    return {
        _CONTAINER_SUFFIX.sub("", token)
        for token in tokenize_names(_STATE_CLASS.sub("", names))
    }

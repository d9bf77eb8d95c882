"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu 2013).

An article's paragraphs share one tag path from the root, and that path has far more text and punctuation per node than
the paths of menus and teasers. These ratios are fused into one score per path. Scores are smoothed over the path tree,
which boosts headings, lists and quotes next to high-scoring paragraphs. Paths that reach a given fraction of the best
score are classified as content.

Long comments and cookie notices resemble article text, so boilerplate hints in class and id tokens lower a path's
score, but never remove the path. Hints on the best path are assumed to describe the layout and penalize no path.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tastebridge.llm.html_blocks import HEADINGS, Element, TextFragment, parse
from tastebridge.llm.html_regions import (
    STRONG_HINTS,
    find_declared_boilerplate,
    hints,
    with_ancestors,
    find_subtree_nodes,
    tokenize_names,
)
from tastebridge.llm.texts import decode_utf8, map_texts

_PUNCTUATION = ".,;:!?。，、！？"
_HINT_PENALTY, _STRONG_HINT_PENALTY = 0.15, 0.01
_STRUCTURED_TAGS = frozenset("li dd td th blockquote figure pre".split())


@dataclass(eq=False)
class _Path:
    """A sequence of block-level tags and their classes, with aggregate statistics for its text blocks."""

    tag: str
    parent: _Path | None
    hints: Counter[str] = field(default_factory=Counter)
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    punctuation: int = 0
    containers: set[Element | None] = field(default_factory=set)

    @property
    def unlinked_share(self) -> float:
        return 1.0 if self.tag == "h1" else max(1 - self.linked / self.characters, 0.0)

    def penalty(self, ignored_hints: Counter[str]) -> float:
        """Return the score multiplier for this path's boilerplate hints, after subtracting ``ignored_hints``."""
        active_hints = self.hints and self.hints - ignored_hints
        return (
            1.0
            if not active_hints
            else (
                _HINT_PENALTY
                if STRONG_HINTS.isdisjoint(active_hints)
                else _STRONG_HINT_PENALTY
            )
        )

    def fused_ratios(self) -> float:
        """Return the geometric mean of characters per container, characters per block and punctuation per block.

        The result is weighted by the squared fraction of non-link text.
        """
        if not self.blocks:
            return 0.0
        ratios = (self.characters / len(self.containers), self.characters / self.blocks)
        return (
            math.prod([*ratios, 0.5 + self.punctuation / self.blocks]) ** (1 / 3)
            * self.unlinked_share**2
        )


@dataclass(frozen=True)
class PathRatios:
    """Content extractor that keeps paths whose smoothed score is at least ``threshold`` times the page's best score.

    A path propagates ``sibling_weight`` of its score to all paths in the same container, multiplied by ``decay`` for
    each additional level up to the common ancestor. No decay applies inside an ``article``, and headings skip one
    level of decay. An extra level applies to plain text in a separate ``div`` after the article starts, where comments
    and ads usually appear. Ties for the best path are broken by document order.
    """

    threshold: float = 0.4
    sibling_weight: float = 0.8
    decay: float = 0.3

    def main_text(self, html: str) -> str:
        elements, fragments = parse(html)
        boilerplate = find_declared_boilerplate(elements)
        elements = [element for element in elements if element not in boilerplate]
        paths, blocks = _group_blocks_by_path(
            elements,
            [fragment for fragment in fragments if fragment.element not in boilerplate],
        )
        scores = _restrict_to_declared_article(
            paths, {path: path.fused_ratios() for path in paths if path.blocks}
        )
        if not scores:
            return ""
        best_path = _select_best_path(scores)
        scores = {
            path: score * path.penalty(best_path.hints)
            for path, score in scores.items()
        }
        smoothed_scores = self._smoothed(
            paths, _restrict_to_title_container(paths, scores, best_path), best_path
        )
        min_score = self.threshold * max(smoothed_scores.values())
        return " ".join(
            text
            for path, text in blocks
            if smoothed_scores.get(path, 0.0) >= min_score > 0
        )

    def _smoothed(
        self, paths: Sequence[_Path], scores: Mapping[_Path, float], best_path: _Path
    ) -> dict[_Path, float]:
        """Propagate scores up and then down the path tree. ``paths`` must be in document order, parents first."""
        in_article = find_subtree_nodes(paths, {"article"})
        best_path_ancestors = with_ancestors([best_path])
        propagated = {
            path: self.sibling_weight * scores.get(path, 0.0) for path in paths
        }
        for path in reversed(paths[1:]):
            is_container = path.tag in ("article", "main", "body")
            own_score = self.sibling_weight * scores.get(path, 0.0) * (not is_container)
            subtree_score = propagated[path] * (
                1.0 if path.parent in in_article else self.decay
            )
            propagated[path.parent] = max(
                propagated[path.parent], own_score, subtree_score
            )
        for path in paths[1:]:
            propagated[path] = max(propagated[path], propagated[path.parent])
        trailing_div_paths = set()
        for path in paths[paths.index(best_path) + 1 :]:
            if (path.tag == "div" and path.parent.tag not in _STRUCTURED_TAGS) or (
                path.tag == "p" and path.parent in trailing_div_paths
            ):
                trailing_div_paths.add(path)
        max_score = max(scores.values())

        def get_context_score(path: _Path) -> float:
            if path.tag not in HEADINGS:
                return (
                    propagated[path]
                    * path.unlinked_share
                    * (self.decay if path in trailing_div_paths else 1.0)
                )
            is_title = (
                path.parent.parent if path.parent.tag == "header" else path.parent
            ) in best_path_ancestors
            return min(propagated[path] / self.decay, max_score) * (
                1.0 if is_title else path.unlinked_share
            )

        return {
            path: max(score, get_context_score(path) * path.penalty(best_path.hints))
            for path, score in scores.items()
        }


def extract_main_text(pages: DataFrame, ratios: PathRatios = PathRatios()) -> DataFrame:
    """Add or replace the ``text`` column with the main text of the full ``html``, keeping all rows and other columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a space.
    Null or empty pages, and pages without an article, produce an empty string. Rows are processed independently with
    no shuffle, so duplicates are preserved and empty input produces empty output.
    """
    return pages.withColumn(
        "text",
        map_texts(lambda html: ratios.main_text(decode_utf8(html)), "html", "string"),
    )


def _select_best_path(scores: Mapping[_Path, float]) -> _Path:
    """Return the highest-scoring path after penalties, using a heading only if no other path has a nonzero score."""
    prose_paths = [
        path for path, score in scores.items() if score and path.tag not in HEADINGS
    ]
    return max(
        prose_paths or scores, key=lambda path: scores[path] * path.penalty(Counter())
    )


def _restrict_to_declared_article(
    paths: Sequence[_Path], scores: dict[_Path, float]
) -> dict[_Path, float]:
    """Restrict candidate paths to ``main`` or ``article`` if it contains the title or the best path.

    If that element is empty, drop paths with boilerplate hints so they cannot be selected instead.
    """
    for tag in ("main", "article"):
        declared_paths = find_subtree_nodes(paths, {tag})
        region = declared_paths & scores.keys()
        if declared_paths and not region:
            scores = {path: score for path, score in scores.items() if not path.hints}
        elif region and (
            _select_best_path(scores) in region
            or any(path.tag == "h1" for path in region)
        ):
            scores = {path: score for path, score in scores.items() if path in region}
    return scores


def _restrict_to_title_container(
    paths: Sequence[_Path], scores: dict[_Path, float], best_path: _Path
) -> dict[_Path, float]:
    """If the best path is outside any ``article``, restrict to the innermost container it shares with the title."""
    if best_path in find_subtree_nodes(paths, {"article"}):
        return scores
    title_ancestors = with_ancestors(
        path
        for path in scores
        if path.tag == "h1" and path.penalty(best_path.hints) == 1
    )
    container = best_path
    while container is not None and (
        container not in title_ancestors or container.tag in ("h1", "section")
    ):
        container = container.parent
    region = {container}
    for path in paths:
        if path.parent in region:
            region.add(path)
    outside_paths = [path for path in scores if path not in region]
    # The region may be just a title and a long introduction, so don't restrict if one outside container has more text.
    region_chars = sum(path.characters for path in scores if path in region)
    if any(
        path.characters * path.unlinked_share > region_chars * len(path.containers)
        for path in outside_paths
    ):
        return scores
    return {path: score for path, score in scores.items() if path in region}


def _group_blocks_by_path(
    elements: Sequence[Element], fragments: Sequence[TextFragment]
) -> tuple[list[_Path], list[tuple[_Path, str]]]:
    """Return all paths with their statistics (parents first) and a ``(path, text)`` pair for each text block.

    Link-only lists and classless containers of the title get separate paths from other elements with the same tag
    and classes.
    """
    in_link = set()
    for element in elements[1:]:
        href = element.attributes.get("href") if element.tag == "a" else None
        is_heading_anchor = element.parent.tag in HEADINGS and (href or "").startswith(
            "#"
        )
        if (href is not None and not is_heading_anchor) or element.parent in in_link:
            in_link.add(element)
    prose_ancestors = with_ancestors(
        fragment.element
        for fragment in fragments
        if fragment.element not in in_link and not fragment.text.isspace()
    )
    title_ancestors = with_ancestors(
        element for element in elements if element.tag == "h1"
    )

    paths = {(): _Path("", None)}
    hints_by_element = hints(elements, fragments)
    path_by_element = {elements[0]: paths[()]}
    block_by_element = {elements[0]: elements[0]}
    for element in elements[1:]:
        parent_path = path_by_element[element.parent]
        if element.inline:
            path_by_element[element], block_by_element[element] = (
                parent_path,
                block_by_element[element.parent],
            )
            continue
        classes = tokenize_names(element.attributes.get("class", ""))
        is_menu = element.tag in ("ul", "ol") and element not in prose_ancestors
        is_title_container = (
            element.tag in ("div", "td") and not classes and element in title_ancestors
        )
        hint_tokens = hints_by_element.get(element) or None
        path_key = (
            parent_path,
            element.tag,
            is_menu or is_title_container,
            hint_tokens,
            *classes,
        )
        if path_key not in paths:
            paths[path_key] = _Path(
                element.tag,
                parent_path,
                (
                    parent_path.hints + Counter(hint_tokens)
                    if hint_tokens
                    else parent_path.hints
                ),
            )
        path_by_element[element], block_by_element[element] = paths[path_key], element

    blocks = []
    for _, block_fragments in itertools.groupby(
        fragments, key=lambda fragment: fragment.block
    ):
        block_fragments = list(block_fragments)
        if text := " ".join(
            "".join(fragment.text for fragment in block_fragments).split()
        ):
            path = path_by_element[block_fragments[0].element]
            path.blocks += 1
            path.characters += len(text)
            path.linked += sum(
                len(fragment.text.strip())
                for fragment in block_fragments
                if fragment.element in in_link
            )
            path.punctuation += sum(map(text.count, _PUNCTUATION))
            path.containers.add(block_by_element[block_fragments[0].element].parent)
            blocks.append((path, text))
    return list(paths.values()), blocks

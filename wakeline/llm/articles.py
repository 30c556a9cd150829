"""Extract a page's article text by removing the site template and other boilerplate."""

from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate, compress

from wakeline.llm.html_outline import HEADING_TAGS, PROSE_TAGS, Element, Outline

# Elements above this link density are treated as menus, unless they are part of the article.
MENU_LINK_DENSITY = 0.7

# When scoring candidate article bodies, each boilerplate signal multiplies a block's length by
# DOUBT, and a title in the block's container multiplies it by TITLE_BONUS.
DOUBT, TITLE_BONUS = 0.02, 10

# These tags wrap the whole page, so they do not mark an article boundary.
_ROOT_TAGS = ("", "html", "body")


def surrounding_layouts(page: Outline) -> tuple[int, set[int]]:
    """Return the longest body block's subtree and the layouts found only outside the main text."""
    signals = _ContentSignals(page, ())
    if (body := signals.body()) is None:
        return 0, set()
    main = signals.frame(body, signals.title(body)) or body
    longest_block = max(
        page.blocks[body.first : body.end], key=lambda block: len(block.text)
    )
    overlapping_layouts = {
        e.layout for e in page.elements if e.first < main.end and main.first < e.end
    }
    return (
        longest_block.element.subtree,
        {element.layout for element in page.elements} - overlapping_layouts,
    )


def article_of(page: Outline, template: Collection[int]) -> str:
    """Return the page text without the subtrees and layouts in ``template`` or other boilerplate.

    Ancestors of the article body are never removed, so duplicated articles are preserved. Plain
    prose in the article is also kept, since it may share sentences with others or list links.
    """
    signals = _ContentSignals(page, template)
    body = signals.body()
    if body is None:
        return ""
    title = signals.title(body)
    container = signals.frame(body, title)
    main = container or body
    protected = {*_iter_self_and_ancestors(body), *_iter_self_and_ancestors(title)}
    body_elements = (block.element for block in page.blocks[body.first : body.end])
    body_styles = {
        e.names
        for e in body_elements
        if e.subtree not in template and not e.is_furniture
    }
    # Treat links as content unless other articles share them or the article has no clear boundary.
    site_links = {
        e
        for e in signals.menus
        if e.subtree in template and body.subtree not in template
    }
    if main.tag in _ROOT_TAGS:
        site_links.update(menu for menu in signals.menus if menu.tag != "p")

    def should_remove(element: Element) -> bool:
        matches_body_style = (
            not (element.names and body_styles) or element.names in body_styles
        )
        is_prose = element.tag == "h1" or (
            element.tag in PROSE_TAGS and matches_body_style
        )
        is_plain_prose = (
            is_prose and not element.is_suspect and element not in site_links
        )
        return (
            not (is_plain_prose and _encloses(main, element))
            and element not in protected
        )

    outside_main = [
        e for e in signals.surrounding + signals.doubtful if not _encloses(main, e)
    ]
    removed = signals.inside(
        filter(should_remove, signals.recurring + signals.suspects + outside_main)
    )
    block_indices = (
        range(container.first, container.end) if container else range(len(page.blocks))
    )
    return " ".join(
        page.blocks[i].text
        for i in block_indices
        if signals.readable[i] and not removed[i]
    )


class _ContentSignals:
    """Heuristic signals for classifying parts of a page as content or boilerplate."""

    def __init__(self, page: Outline, template: Collection[int]) -> None:
        self._blocks = page.blocks
        self._elements = page.elements
        self.readable = [not block.element.is_furniture for block in page.blocks]
        self.recurring = [
            element for element in page.elements if element.subtree in template
        ]
        self.surrounding = [
            element for element in page.elements if element.layout in template
        ]
        self.menus = self._find_menus()
        self.suspects = [
            element for element in page.elements if element.is_suspect
        ] + self.menus
        self.doubtful = [element for element in page.elements if element.is_doubtful]
        self._declared = [element for element in page.elements if element.is_declared]
        self._in_template = self.inside(self.recurring + self.surrounding)
        self._in_suspect = self.inside(self.suspects + self.doubtful)
        self._in_declared = self.inside(self._declared)
        self._titles = [e for e in page.elements if e.tag == "h1" and e.first < e.end]
        self._titles_before = [0, *accumulate(map(bool, self.inside(self._titles)))]

    def inside(self, elements: Iterable[Element]) -> list[int]:
        """Count how many of the given elements enclose each block."""
        deltas = [0] * (len(self._blocks) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas[:-1]))

    def body(self) -> Element | None:
        """Return the first container with the highest content score, if it is a plausible body."""
        if self._declared and not any(self._in_declared):
            return None
        containers: dict[Element, Element] = {}
        for element in reversed(self._elements):
            is_container = element.tag not in PROSE_TAGS or element.tag == "td"
            containers[element] = (
                element if is_container else containers[element.parent]
            )

        scores: Counter[Element] = Counter()
        for i, block in compress(enumerate(self._blocks), self.readable):
            container = containers[block.element]
            penalty = bool(self._in_template[i]) + 2 * self._in_suspect[i]
            weight = DOUBT ** (penalty - 2 * bool(self._in_declared[i]))
            scores[container] += (
                len(block.text) * weight * TITLE_BONUS ** self._titled(container)
            )
        best = max(scores, key=scores.get, default=None)
        return best if best and self._is_plausible(best) else None

    def title(self, body: Element) -> Element | None:
        """Return the body's first headline, or else the last non-boilerplate headline before it."""
        in_body = [title for title in self._titles if _encloses(body, title)]
        preceding = [title for title in self._titles if title.end <= body.first]
        fallbacks = [
            title for title in reversed(preceding) if not self._in_suspect[title.first]
        ]
        candidates = (
            t
            for t in in_body + fallbacks
            if not (t.is_furniture or self._in_template[t.first])
        )
        return min(
            candidates, key=lambda title: self._in_suspect[title.first], default=None
        )

    def frame(self, body: Element, title: Element | None) -> Element | None:
        """Return the element containing the whole article, if the markup or title identifies it."""
        declared = [
            element for element in _iter_self_and_ancestors(body) if element.is_declared
        ]
        with_title = (
            e
            for e in declared or _iter_self_and_ancestors(body)
            if title and _encloses(e, title)
        )
        container = next(with_title, declared[0] if declared else None)
        if container is None or declared:
            return container
        signature = container.parent, container.tag, container.names
        if sum((e.parent, e.tag, e.names) == signature for e in self._elements) == 1:
            return container
        # The article continues in siblings of the same class, and possibly in unnamed siblings.
        return (
            container.parent if container.names or container.tag == "section" else None
        )

    def _titled(self, element: Element) -> bool:
        return self._titles_before[element.end] > self._titles_before[element.first]

    def _is_plausible(self, body: Element) -> bool:
        body_slice = slice(body.first, body.end)
        # Some sites wrap every page in a form.
        wrappers = {
            element
            for element in _iter_self_and_ancestors(body.parent)
            if element.tag == "form"
        }
        in_boilerplate = self.inside(
            element for element in self.suspects if element not in wrappers
        )
        return (
            any(self._in_declared[body_slice])
            or self._titled(body)
            or not all(in_boilerplate[body_slice])
        )

    def _find_menus(self) -> list[Element]:
        excess_link_chars = (
            block.link_chars - MENU_LINK_DENSITY * len(block.text)
            for block in self._blocks
        )
        prefix_sums = [0, *accumulate(excess_link_chars)]
        link_heavy = (
            e for e in self._elements if prefix_sums[e.end] > prefix_sums[e.first]
        )
        return [element for element in link_heavy if element.tag not in HEADING_TAGS]


def _encloses(outer: Element, inner: Element) -> bool:
    return outer.first <= inner.first and inner.end <= outer.end


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent

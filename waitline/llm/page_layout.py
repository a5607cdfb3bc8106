"""Analyse a page against its site's template: tokens, equivalence class nesting and content slots.

A slot is a container element that is a fixed part of the template. An inset is a direct child
container of a slot whose number of occurrences varies between pages.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Container, Mapping
from functools import cached_property, lru_cache
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from waitline.llm.html_pages import Block, Element, parse_attributes, parse_page

_CONTAINER_TAGS = frozenset(
    "html article aside center div footer form header main nav section td".split()
)
_LIST_TAGS = frozenset(["ul", "ol", "dl"])
# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog discussion foot footer header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share side sidebar signup social sponsor
    sponsored subscribe teaser toolbar topbar widget""".split()
)
_ATTRIBUTE_WORD_PATTERN = re.compile(
    r"(?<![0-9a-z])[A-Z]?[a-z]++(?![0-9]+[a-z])|(?<=[a-z])[A-Z][a-z]+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ClassMembership(NamedTuple):
    """A token's equivalence class, and whether its count is the same on every page that contains it."""

    group: int
    fixed: bool


class SlotStats(NamedTuple):
    """Site-wide slot statistics: the ``weight`` of its distinct texts, and the fraction of its pages with a new text."""

    weight: float
    novelty: float


class PageLayout:
    """A tokenized page. Each token is a block element's start or end, or a text, combined with its DOM path."""

    def __init__(self, source: str):
        self._page = parse_page(source)
        self._roles: dict[Element | None, int] = {None: 0}
        for element in self._page.elements:
            self._roles[element] = _hash_element_path(
                self._roles[element.parent], element.tag, element.attributes
            )

    @cached_property
    def tokens(self) -> list[int]:
        """The tokens in document order: positive for markup, negative for text. Link-only text is skipped."""
        tokens, opened = [], set()
        for node in self._page.outline:
            if isinstance(node, Element):
                tokens.append(self._roles[node] + (node in opened))
                opened.add(node)
            elif node.link_chars < len(node.text):
                tokens.append(self._text_token(node))
        return tokens

    def class_orders(
        self, memberships: Mapping[int, ClassMembership]
    ) -> dict[int, int | None]:
        """Map each class on this page to a hash of its token order, or None if it is unordered or improperly nested.

        A class is ordered if its tokens appear in the same sequence in every occurrence. It is properly
        nested if no occurrence partially overlaps one of another class; if two do, the smaller class is invalid.
        """
        sequences = defaultdict(list)
        occurrences = Counter()
        for position, token in enumerate(self.tokens):
            if membership := memberships.get(token):
                occurrences[token] += membership.fixed
                sequences[membership.group].append(
                    (position, (token, occurrences[token]))
                )
        orders, sizes, events = {}, {}, []
        for class_id, sequence in sequences.items():
            positions, tokens = zip(*sequence)
            sizes[class_id] = size = len(set(tokens))
            orders[class_id] = (
                hash(tokens[:size])
                if tokens == tokens[:size] * (len(tokens) // size)
                else None
            )
            if orders[class_id] is not None:
                events += (
                    (position, class_id, offset % size)
                    for offset, position in enumerate(positions)
                )
        open_classes = []
        for _, class_id, offset in sorted(events):
            if offset == 0 and orders[class_id] is not None:
                open_classes.append(class_id)
            while orders[class_id] is not None and open_classes[-1] != class_id:
                invalid_class = min(open_classes[-1], class_id, key=sizes.get)
                orders[invalid_class] = None
                open_classes.remove(invalid_class)
            if offset == sizes[class_id] - 1 and orders[class_id] is not None:
                open_classes.pop()
        return orders

    def slot_texts(
        self, memberships: Mapping[int, ClassMembership]
    ) -> list[tuple[int, int, float]]:
        """Return the id, text hash and weight of each slot or inset that has text of its own.

        An inset's text also counts towards its enclosing slot.
        """
        slots = self._template_slots(memberships)
        block_indices = self._variable_blocks(memberships)
        insets = {
            inset: inset_id
            for inset, inset_id in self._insets(slots).items()
            if self._roles[inset] in memberships
        }
        region_ids = slots | insets
        return [
            (
                region_ids[region],
                _hash("\n".join(self._page.blocks[idx].text for idx in indices)),
                self._weight(region, indices),
            )
            for region, indices in (
                self._fill(region_ids, block_indices) | self._fill(slots, block_indices)
            ).items()
            if region in region_ids
        ]

    def main_text(
        self,
        memberships: Mapping[int, ClassMembership],
        slot_stats: Mapping[int, SlotStats],
    ) -> tuple[str, bool]:
        """Return the article text and whether the template was used.

        Falls back to single-page heuristics if no known template slot contains text.
        """
        slots, block_indices = self._template_slots(memberships), self._variable_blocks(
            memberships
        )
        region_ids = slots | self._insets(slots)
        stats = {
            region: slot_stats[region_id]
            for region, region_id in region_ids.items()
            if region_id in slot_stats
        }
        if weights := {
            slot: stats[slot].weight
            for slot in self._fill(slots, block_indices)
            if slot in stats
        }:
            main_slot = self._main_slot(weights)
            # An inset adds a third of its weight to its slot, so one with over twice the slot's weight dominates it.
            dominant_insets = (
                region
                for region in stats
                if region.parent is main_slot
                and stats[region].weight > 2 * weights[main_slot]
            )
            main_slot = next(dominant_insets, main_slot)
            return (
                self._article(
                    main_slot,
                    self._without_appendages(
                        main_slot, self._fill(region_ids, block_indices), stats
                    ),
                ),
                True,
            )

        parents, block_indices = {
            element.parent for element in self._page.elements
        }, self._variable_blocks({})
        containers = {
            element
            for element in parents
            if element and element.tag in _CONTAINER_TAGS - {"section"}
        }
        weights = {
            slot: self._weight(slot, indices)
            for slot, indices in self._fill(containers, block_indices).items()
        }
        return (
            self._article(self._main_slot(weights), block_indices) if weights else ""
        ), False

    def _main_slot(self, weights: Mapping[Element, float]) -> Element:
        """Return the first slot with at least half the maximum weight, preferring slots in articles with a headline."""
        candidates = [
            slot for slot in weights if self._articles[slot] in self._headlined
        ] or list(weights)
        max_weight = max(map(weights.get, candidates))
        return next(slot for slot in candidates if 2 * weights[slot] >= max_weight)

    def _without_appendages(
        self,
        main_slot: Element,
        blocks_by_region: Mapping[Element, list[int]],
        stats: Mapping[Element, SlotStats],
    ) -> list[int]:
        """Return the block indices, excluding adverts and comments.

        Adverts and notices mostly repeat text from other pages. Comments follow the main slot's own
        text, in a region that contains only nested containers of several blocks each.
        """
        main_end = max(blocks_by_region.get(main_slot, [main_slot.stop]))
        content_indices = []
        for region, indices in blocks_by_region.items():
            is_repetitive = (
                region in stats
                and 2 * stats[region].novelty <= stats[main_slot].novelty
            )
            is_list_entry = (
                region.parent in stats
                and region.parent not in blocks_by_region
                and region.tag != "section"
                and len(indices) > 1
            )
            is_comment = is_list_entry and region.parent.first > main_end
            content_indices += (
                idx
                for idx in indices
                if self._is_headline(idx) or not (is_repetitive or is_comment)
            )
        return content_indices

    def _article(self, main_slot: Element, block_indices: list[int]) -> str:
        """Join the text of the given blocks within the slot's enclosing article, or else within the slot itself.

        If that region has no ``h1``, the nearest preceding headline is prepended.
        """
        region = self._articles[main_slot] or main_slot
        selected = sorted(
            idx for idx in block_indices if region.first <= idx < region.stop
        )
        if region not in self._headlined:
            selected[:0] = sorted(
                idx
                for idx in block_indices
                if idx < region.first and self._is_headline(idx)
            )[-1:]
        return "\n".join(self._page.blocks[idx].text for idx in selected)

    def _insets(self, slots: Mapping[Element, int]) -> dict[Element, int]:
        """Map each non-slot container directly inside a slot to an id based on its slot, path and occurrence number."""
        insets, occurrences = {}, Counter()
        for element in self._page.elements:
            if (
                element.tag in _CONTAINER_TAGS
                and element.parent in slots
                and element not in slots
            ):
                path_hash = slots[element.parent] ^ self._roles[element]
                insets[element] = _hash(str(occurrences[path_hash]), path_hash)
                occurrences[path_hash] += 1
        return insets

    def _template_slots(
        self, memberships: Mapping[int, ClassMembership]
    ) -> dict[Element, int]:
        """Map each fixed template container to a slot id. Containers that share a path are numbered in order."""
        slots, occurrences = {}, Counter()
        for element in self._page.elements:
            path_hash = self._roles[element]
            if (
                element.tag in _CONTAINER_TAGS
                and path_hash in memberships
                and memberships[path_hash].fixed
            ):
                slots[element] = path_hash + occurrences[path_hash]
                occurrences[path_hash] += 1
        return slots

    def _variable_blocks(self, memberships: Mapping[int, ClassMembership]) -> list[int]:
        """Return the indices of the blocks that are neither template text nor boilerplate."""
        return [
            idx
            for idx, block in enumerate(self._page.blocks)
            if (block.parent not in self._furniture or self._is_page_title(idx))
            and self._text_token(block) not in memberships
        ]

    def _fill(
        self, slots: Container[Element], block_indices: list[int]
    ) -> dict[Element, list[int]]:
        """Group block indices by their innermost enclosing slot. Slots are ordered by their first block."""
        enclosing_slot = {}
        blocks_by_slot = defaultdict(list)
        for element in self._page.elements:
            enclosing_slot[element] = (
                element
                if element in slots or not element.parent
                else enclosing_slot[element.parent]
            )
        for idx in block_indices:
            blocks_by_slot[enclosing_slot[self._page.blocks[idx].parent]].append(idx)
        return blocks_by_slot

    def _weight(self, slot: Element, block_indices: list[int]) -> float:
        """Count characters outside links and headlines. Text in nested containers, such as comments, is weighted 1/3."""
        weight = 0.0
        for text, link_chars, parent in (
            self._page.blocks[idx]
            for idx in block_indices
            if not self._is_headline(idx)
        ):
            is_direct = parent is slot or (
                parent.parent is slot and parent.stop - parent.first == 1
            )
            weight += (len(text) - link_chars) / (1 if is_direct else 3)
        return weight

    def _text_token(self, block: Block) -> int:
        return -_hash(block.text, self._roles[block.parent])

    def _is_headline(self, block_idx: int) -> bool:
        text, _, parent = self._page.blocks[block_idx]
        return parent.tag == "h1" or (
            parent.tag in ("h2", "h3") and (self._page.title or "").startswith(text)
        )

    def _is_page_title(self, block_idx: int) -> bool:
        """Return whether a block is the page's main headline, which may be inside an element marked as a header."""
        text, _, parent = self._page.blocks[block_idx]
        in_content_article = (
            self._articles[parent] is not None
            and self._articles[parent] not in self._furniture
        )
        return self._is_headline(block_idx) and (
            in_content_article or (self._page.title or "").startswith(text)
        )

    @cached_property
    def _articles(self) -> dict[Element | None, Element | None]:
        """The innermost enclosing ``article`` of each element, which may be the element itself."""
        articles = {None: None}
        for element in self._page.elements:
            articles[element] = (
                element if element.tag == "article" else articles[element.parent]
            )
        return articles

    @cached_property
    def _headlined(self) -> set[Element]:
        """The ``h1`` elements and their ancestors."""
        with_headline = set()
        for element in reversed(self._page.elements[1:]):
            if element.tag == "h1" or element in with_headline:
                with_headline |= {element, element.parent}
        return with_headline

    @cached_property
    def _furniture(self) -> set[Element]:
        """Boilerplate elements and their descendants: non-content markup, link-heavy elements and nested articles.

        An element containing a headline is exempt if it is an article or holds most of the page's body
        text. A form that wraps the whole page is also exempt.
        """
        blocks, boilerplate = self._page.blocks, set()
        cum_chars = [0, *accumulate(len(block.text) for block in blocks)]
        cum_link_chars = [0, *accumulate(block.link_chars for block in blocks)]
        cum_headline_chars = [
            0,
            *accumulate(
                len(block.text) * (block.parent.tag == "h1") for block in blocks
            ),
        ]

        def is_boilerplate(element: Element) -> bool:
            chars, link_chars, headline_chars = (
                prefix_sums[element.stop] - prefix_sums[element.first]
                for prefix_sums in (cum_chars, cum_link_chars, cum_headline_chars)
            )
            if element in self._headlined and (
                element.tag == "article" or 2 * (chars - headline_chars) > cum_chars[-1]
            ):
                return False
            if element.tag == "form" and chars == cum_chars[-1]:
                return False
            is_menu = 5 * link_chars > 4 * chars and (
                element.tag in _LIST_TAGS or element.tag in _CONTAINER_TAGS
            )
            is_comment = (
                element.tag == "article"
                and self._articles[element.parent] in self._headlined
            )
            return (
                is_menu
                or is_comment
                or _has_boilerplate_markup(element.tag, element.attributes)
            )

        for element in self._page.elements[1:]:
            if element.parent in boilerplate or is_boilerplate(element):
                boilerplate.add(element)
        return boilerplate


@lru_cache(maxsize=4096)
def _hash_element_path(parent_role: int, tag: str, attributes: str) -> int:
    """Hash an element's DOM path, including its first class or else its id. Digits vary by page and are ignored."""
    attrs = parse_attributes(attributes)
    label = "".join((attrs.get("class", "").split() or attrs.get("id", "").split())[:1])
    return _hash(f"{tag} {re.sub('[0-9]+', '', label)}", parent_role)


@lru_cache(maxsize=4096)
def _has_boilerplate_markup(tag: str, attributes: str) -> bool:
    attrs = parse_attributes(attributes)
    # Ignore a heading's id, which is usually generated from its text.
    attr_names = (
        ("class", "role") if re.fullmatch("h[1-6]", tag) else ("class", "role", "id")
    )
    words = _ATTRIBUTE_WORD_PATTERN.findall(
        " ".join(attrs.get(name, "") for name in attr_names)
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return (
        tag in _BOILERPLATE_TAGS
        or bool(is_hidden)
        or not _BOILERPLATE_KEYWORDS.isdisjoint(map(str.lower, words))
    )


def _hash(text: str, seed: int = 0) -> int:
    """Return a positive hash small enough that adding an offset cannot overflow a bigint."""
    return (xxh3_64_intdigest(text.encode(), seed) >> 2) + 1

"""Vectorized DOM node feature extraction for batches of pages."""

import re
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np

from clickledger.llm.arrays import lengths_to_offsets, parent_indices
from clickledger.llm.html.dom import Node

# Tag names and class, id and role keywords that indicate boilerplate.
BOILERPLATE_HINTS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar tags",
    "header": "header masthead topbar banner logo",
    "footer": "footer foot contentinfo colophon copyright legal disclaimer",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending teaser",
    "notice": "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion",
    "form": "form search newsletter subscribe signup login share sharing social",
    "comments": "comment comments reply replies respond responses discussion thread",
}
# Tag names and keywords that indicate main content.
CONTENT_HINTS = {
    "article": "article post entry story",
    "content": "main content body text prose",
}
# Tags grouped by structural role. The empty tag represents a text block.
TAG_GROUPS = {
    "text": "",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote figure figcaption",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "article_tag": "article",
    "landmark_tag": "nav aside footer header form",
}
FLAGS = [*BOILERPLATE_HINTS, *CONTENT_HINTS, *TAG_GROUPS]

_HINT_WORDS = [
    set(words.split()) for words in (BOILERPLATE_HINTS | CONTENT_HINTS).values()
]
_GROUP_TAGS = [set(tags.split(" ")) for tags in TAG_GROUPS.values()]
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TEXT_TAG_GROUPS = ("text", "headline", "heading", "paragraph", "list")


class DomForest:
    """Columnar representation of the DOM nodes of multiple pages, in document order."""

    def __init__(self, pages: list[list[Node]]):
        self.nodes = list(chain.from_iterable(pages))
        self.offsets = lengths_to_offsets(list(map(len, pages)))
        self.index, self.root = (
            np.arange(len(self.nodes)),
            self.offsets[parent_indices(self.offsets)],
        )
        node_rows = [
            (
                node.parent,
                node.end,
                node.depth,
                len(node.text),
                node.link_chars,
                node.inline_tags,
                node.controls,
            )
            + (
                node.text.endswith((".", "!", "?", "。")),
                *_flags_and_signature(node.tag, node.names),
            )
            for node in self.nodes
        ]
        (
            parent,
            end,
            self.depth,
            self.chars,
            self.link_chars,
            self.inline_tags,
            *rest,
        ) = np.array(node_rows).T
        self.parent, self.end = parent + self.root, end + self.root
        self.controls, self.sentences, flags, self.signature = rest
        self.flags = {name: flags >> bit & 1 for bit, name in enumerate(FLAGS)}

    def any_of(self, names) -> np.ndarray:
        return np.any([self.flags[name] for name in names], axis=0)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes selected by `mask` among each node and its ancestors."""
        end_counts = np.bincount(self.end, mask, len(self.index) + 1)[:-1]
        return np.cumsum(mask - end_counts)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the nodes that precede each node in its page."""
        prefix_sums = lengths_to_offsets(values)[:-1]
        return prefix_sums - prefix_sums[self.root]

    def among_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its siblings."""
        return np.bincount(self.parent, values * (self.depth > 0), len(values))[
            self.parent
        ]


def node_features(forest: DomForest) -> np.ndarray:
    """Return one feature row per node: subtree density, own and ancestor hints, position and sibling features."""
    has_hint = forest.any_of(BOILERPLATE_HINTS)
    headline_counts = forest.below(forest.flags["headline"])
    non_link_chars = forest.chars - forest.link_chars
    # Ignore boilerplate hints on elements containing a headline and much of the text: they are layout wrappers.
    has_hint &= (headline_counts == 0) | (
        4 * forest.below(non_link_chars) < forest.below(non_link_chars)[forest.root]
    )
    columns = [
        *_density_features(forest),
        *forest.flags.values(),
        *(forest.above(flags) > 0 for flags in forest.flags.values()),
        forest.above(has_hint),
        headline_counts,
        headline_counts[forest.parent],
        headline_counts[forest.root],
        forest.below(forest.flags["article_tag"])[forest.root],
        *_sibling_features(forest),
        *_position_features(forest, non_link_chars * (forest.above(has_hint) == 0)),
    ]
    return np.stack(columns, axis=1, dtype=np.float32, casting="unsafe")


def _density_features(forest: DomForest) -> list[np.ndarray]:
    chars = forest.below(forest.chars)
    blocks = forest.below(forest.flags["text"])
    subtree_features = [
        _safe_ratio(forest.below(forest.link_chars), chars),
        _safe_ratio(chars, chars[forest.root]),
        _safe_ratio(chars, blocks),
        forest.below(forest.controls),
    ]
    return [
        chars,
        blocks,
        _safe_ratio(chars, forest.below(forest.inline_tags + 1)),
        _safe_ratio(forest.below(forest.sentences), blocks),
        *subtree_features,
        *(values[forest.parent] for values in subtree_features),
        *(values[forest.parent[forest.parent]] for values in subtree_features),
    ]


def _sibling_features(forest: DomForest) -> list[np.ndarray]:
    chars = forest.below(forest.chars)
    blocks = forest.below(forest.flags["text"])
    sibling_counts = forest.among_siblings(np.ones(len(chars)))
    _, group, group_sizes = np.unique(
        forest.parent << 32 | forest.signature, return_inverse=True, return_counts=True
    )
    has_next = forest.end < forest.end[forest.parent]
    next_sibling = np.where(has_next, forest.end, forest.index)
    prev_sibling = forest.index.copy()
    prev_sibling[next_sibling[has_next]] = forest.index[has_next]
    is_repeated_container = (
        (group_sizes[group] > 1) & (blocks > 1) & ~forest.any_of(("paragraph", "table"))
    )
    return [
        sibling_counts,
        _safe_ratio(group_sizes[group], sibling_counts),
        _safe_ratio(chars, chars[forest.parent]),
        _safe_ratio(forest.among_siblings(forest.flags["paragraph"]), sibling_counts),
        forest.above(is_repeated_container),
        *(
            np.where(sibling == forest.index, -1, chars[sibling])
            for sibling in (prev_sibling, next_sibling)
        ),
    ]


def _position_features(forest: DomForest, prose_chars: np.ndarray) -> list[np.ndarray]:
    """Compute each node's position in the page and relative to four candidate article containers.

    A node's box is its nearest ancestor that is not part of running text. The candidates are the box with
    the most prose, the box of the first long block after a headline, and the smallest elements that contain
    both a headline and that block, or both a headline and any prose.
    """
    box = np.where(
        forest.any_of(_TEXT_TAG_GROUPS) | (forest.below(forest.flags["text"]) < 2),
        forest.parent,
        forest.index,
    )
    while not np.array_equal(box[box], box):
        box = box[box]
    box_chars = np.bincount(box, prose_chars, len(box))
    is_headline = forest.flags["headline"]
    max_box_chars = np.maximum.reduceat(box_chars, forest.offsets[:-1])[
        parent_indices(forest.offsets)
    ]
    body_chars = (
        prose_chars
        * (forest.before(is_headline) > 0)
        * (forest.above(is_headline) == 0)
    )
    is_lead = (body_chars >= 80) & (forest.before(body_chars >= 80) == 0)

    def find_headline_container(blocks: np.ndarray) -> np.ndarray:
        contains_both = (forest.below(is_headline) > 0) & (forest.below(blocks) > 0)
        return contains_both & (forest.below(contains_both) == 1)

    box_candidates = (box_chars == max_box_chars) & (box_chars > 0), np.bincount(
        box, is_lead, len(box)
    ) > 0
    candidates = (
        *box_candidates,
        find_headline_container(is_lead),
        find_headline_container(body_chars),
    )
    page_chars = forest.below(prose_chars)[forest.root]
    return [
        forest.depth,
        forest.before(is_headline),
        _safe_ratio(forest.before(prose_chars), page_chars),
        _safe_ratio(forest.below(prose_chars), page_chars),
        _safe_ratio(box_chars, max_box_chars)[box],
        forest.below(is_headline)[box],
        _safe_ratio(forest.below(forest.link_chars), forest.below(forest.chars))[box],
        *(
            aggregate(mask)
            for mask in candidates
            for aggregate in (forest.above, forest.below, forest.before)
        ),
        *(mask[box] for mask in box_candidates),
    ]


def _safe_ratio(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    return part / np.maximum(total, 1)


@lru_cache(maxsize=1 << 14)
def _flags_and_signature(tag: str, names: str) -> tuple[int, int]:
    """Return an element's flag bitmask and a signature shared by elements from the same template."""
    words = [tag, *(word.lower() for word in _NAME_WORD.findall(names))]
    flags = [not hints.isdisjoint(words) for hints in _HINT_WORDS] + [
        tag in tags for tags in _GROUP_TAGS
    ]
    return sum(flag << bit for bit, flag in enumerate(flags)), zlib.crc32(
        " ".join(words).encode()
    )

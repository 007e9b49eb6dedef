"""Feature extraction for the block classifier: DOM path features and a hashed bag of words for each block.

Path features encode the tags and cues from the root to the block, and the distribution of page text over its nearest
ancestor containers. All pages in a batch are processed together, with each feature in [0, 1] quantized to one byte.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickdex.llm.arrays import sizes_to_offsets
from clickdex.llm.html_blocks import ARTICLE_CUE, BLOCK_TAGS, CUES, Page
from clickdex.llm.words import tokenize_on_word_boundaries

WORD_BUCKETS = 128

_TAG_BITS = {
    tag: 1 << i
    for i, tag in enumerate((*BLOCK_TAGS, "a", "label", "small", "span", "time"))
}
_CONTAINER_LEVELS = 3
_TEXT_FEATURE_PATTERNS = (r"[.!?…。！？]$", "©", r"\d", r"[|·»›]")

# Per-element fields: properties of the path from the root, followed by content totals for the subtree.
_PATH_FIELDS = (
    "tag",
    "tags",
    "cue",
    "cues",
    "side_cues",
    "depth",
    "twins",
    "box",
    "cued",
    "container",
    "root",
)
_CONTENT_FIELDS = ("chars", "links", "blocks", "headlines", "controls")
_ELEMENT_INDEX_FIELDS = slice(_PATH_FIELDS.index("box"), len(_PATH_FIELDS))


def block_vectors(pages: Sequence[Page]) -> np.ndarray:
    """Return a uint8 feature matrix with one row per block, in input order."""
    block_counts = [len(page.blocks) for page in pages]
    offsets = sizes_to_offsets([len(page.elements) for page in pages])
    table = np.array(
        [row for page in pages for row in _compute_element_stats(page)], np.int64
    ).reshape(-1, len(_PATH_FIELDS + _CONTENT_FIELDS))
    table[:, _ELEMENT_INDEX_FIELDS] += np.repeat(offsets[:-1], np.diff(offsets))[
        :, None
    ]
    tree = dict(zip(_PATH_FIELDS + _CONTENT_FIELDS, table.T))
    blocks = [block for page in pages for block in page.blocks]
    leaves = np.array([block.element for block in blocks], np.int64) + np.repeat(
        offsets[:-1], block_counts
    )
    # An inline element spanning multiple blocks (often from a missing end tag) carries no signal for any of them.
    leaves = np.where(tree["blocks"][leaves] > 1, tree["box"][leaves], leaves)

    texts = pa.array([block.text for block in blocks], pa.large_string())
    features = [
        *_path_features(tree, leaves),
        *_word_features(texts),
        np.array([block.link_share for block in blocks]),
        np.array(
            [i / len(page.blocks) for page in pages for i in range(len(page.blocks))]
        ),
    ]
    return np.column_stack(
        [
            (np.minimum(feature, 1, dtype=np.float32) * 255).astype(np.uint8)
            for feature in features
        ]
    )


def _compute_element_stats(page: Page) -> list[tuple]:
    """Return one row of ``_PATH_FIELDS`` and ``_CONTENT_FIELDS`` per element.

    ``container`` is the nearest ancestor with additional blocks, and ``cued`` is the nearest element on the path with
    a boilerplate cue. ``side_cues`` holds the cues of path elements that contain no headline, and ``twins`` counts
    siblings with the same tag and classes, including the element itself.
    """
    elements = page.elements
    totals = [[0, 0, 0, element.tag == "h1", element.controls] for element in elements]
    for block in page.blocks:
        link_chars = round(len(block.text) * block.link_share)
        for i, count in enumerate((len(block.text) - link_chars, link_chars, 1)):
            totals[block.element][i] += count
    for i in range(len(elements) - 1, 0, -1):
        parent = elements[i].parent
        totals[parent] = [
            parent_total + child_total
            for parent_total, child_total in zip(totals[parent], totals[i])
        ]

    sibling_counts = Counter(
        (element.parent, element.tag, element.classes) for element in elements
    )
    paths = [(0,) * len(_PATH_FIELDS)]
    for i, element in enumerate(elements[1:], 1):
        _, tags, _, cues, side_cues, depth, _, _, cue_element, container, root = paths[
            element.parent
        ]
        _, _, blocks, headlines, _ = totals[i]
        if (
            element.parent
            and totals[element.parent][_CONTENT_FIELDS.index("blocks")] > blocks
        ):
            container, depth = element.parent, depth + 1
        tag = _TAG_BITS.get(element.tag, 0)
        cue = element.cues
        masks = (
            tag,
            tags | tag,
            cue,
            cues | cue,
            side_cues if headlines else side_cues | cue,
        )
        num_alike = sibling_counts[element.parent, element.tag, element.classes]
        paths.append(
            (
                *masks,
                depth,
                num_alike,
                element.box,
                i if cue > ARTICLE_CUE else cue_element,
                container,
                root,
            )
        )
    return [(*path, *counts) for path, counts in zip(paths, totals)]


def _path_features(
    tree: dict[str, np.ndarray], leaves: np.ndarray
) -> Iterator[np.ndarray]:
    root, box, cued = (tree[name][leaves] for name in ("root", "box", "cued"))

    def ratio(field: str, elements: np.ndarray) -> np.ndarray:
        return tree[field][elements] / np.maximum(tree[field][root], 1)

    yield from (
        _bits(masks, len(_TAG_BITS))
        for masks in (tree["tags"][leaves], tree["tag"][box])
    )
    for masks in (tree["cues"][leaves], tree["side_cues"][leaves], tree["cue"][cued]):
        yield _bits(masks, len(CUES))
    yield from (
        ratio("chars", cued),
        ratio("blocks", cued),
        tree["depth"][leaves] / 8,
        tree["headlines"][root] / 2,
    )
    yield _log_scale(tree["twins"][box], 32)

    containers = [tree["container"][leaves]]
    # Text directly inside an element that also contains other blocks uses that element as its container.
    containers[0] = np.where(tree["blocks"][leaves] > 1, leaves, containers[0])
    while len(containers) < _CONTAINER_LEVELS:
        containers.append(tree["container"][containers[-1]])
    for container in containers:
        chars, links, blocks, headlines, controls = (
            tree[name][container] for name in _CONTENT_FIELDS
        )
        yield from (
            ratio("chars", container),
            ratio("blocks", container),
            links / np.maximum(chars + links, 1),
        )
        yield from (
            headlines > 0,
            controls > 0,
            _log_scale(blocks, 256),
            _log_scale(tree["twins"][container], 8),
        )
        yield _log_scale(chars / np.maximum(blocks, 1), 2048)
        # Whether the previous block is also in this container. Relies on elements being indexed in document order.
        yield np.append(-1, leaves)[:-1] >= container


def _word_features(texts: pa.Array) -> Iterator[np.ndarray]:
    hashes, offsets = tokenize_on_word_boundaries(texts)
    lengths = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(texts)) * WORD_BUCKETS, lengths) + (
        hashes % WORD_BUCKETS
    ).astype(np.int64)
    counts = (
        np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS)
        .astype(np.float32)
        .reshape(-1, WORD_BUCKETS)
    )
    yield counts / np.maximum(lengths, 4, dtype=np.float32)[:, None]
    yield from (_log_scale(lengths, 512), lengths / 16)
    yield from (
        np.asarray(pc.match_substring_regex(texts, pattern))
        for pattern in _TEXT_FEATURE_PATTERNS
    )


def _bits(masks: np.ndarray, num_bits: int) -> np.ndarray:
    return np.unpackbits(
        masks.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=num_bits,
        bitorder="little",
    )


def _log_scale(values: np.ndarray, max_value: int) -> np.ndarray:
    return np.log(np.maximum(values, 1)) / np.log(max_value)

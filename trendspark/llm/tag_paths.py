"""Tag path embeddings, computed top-down over a page's DOM tree.

Each element decays its parent's vector and adds its own, using weights learned for its features. Nesting order
therefore matters: an ``article`` can override its wrapper, and a comment section's signal can persist through a nested
``article``. Elements with no features seen in training propagate the parent's vector unchanged, however deeply nested.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trendspark.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from trendspark.llm.html_blocks import Element
from trendspark.llm.words import hash_words

_STEM_LENGTH = 6
_MIN_PAGES = 3
_NON_SEMANTIC_TAGS = frozenset(("", "html", "body", "div", "span"))
# Names on these elements describe the article itself, so their features are scoped separately.
_ARTICLE_TAGS = frozenset(("article", "main"))


class Tree(NamedTuple):
    """The elements on a set of tag paths, ordered by depth. Elements with the same tag and names share a kind."""

    parents: np.ndarray
    levels: list[slice]
    kinds: np.ndarray
    leaves: np.ndarray
    mark_rows: np.ndarray
    mark_kinds: np.ndarray

    @classmethod
    def of(cls, paths: Sequence[Element], known_hashes: np.ndarray) -> "Tree":
        """Build a tree from one or more paths. A feature's embedding row is its index in ``known_hashes``."""
        elements = sorted(
            _collect_path_elements(paths), key=lambda element: element.depth
        )
        element_ids = {element: i for i, element in enumerate(elements)}
        kind_ids = {}
        element_kinds = np.array(
            [
                kind_ids.setdefault((element.tag, element.names), len(kind_ids))
                for element in elements
            ]
        )
        hashes, kind_indices = _hash_tag_features(kind_ids)
        is_known = np.isin(hashes, known_hashes)
        bounds = lengths_to_offsets(
            np.bincount([element.depth for element in elements])
        ).tolist()
        return cls(
            np.array([element_ids.get(element.parent, 0) for element in elements]),
            [slice(*level) for level in pairwise(bounds[1:])],
            element_kinds,
            np.array([element_ids[path] for path in paths]),
            np.searchsorted(known_hashes, hashes[is_known]),
            kind_indices[is_known],
        )


class PathEmbeddings:
    """Embedding ``vectors`` for a tree's paths. Each table row has a feature's additive weights, then decay rates."""

    def __init__(self, table: np.ndarray, tree: Tree):
        kind_weights = np.zeros((tree.kinds.max() + 1, table.shape[1]), table.dtype)
        scatter_add_rows(kind_weights, tree.mark_kinds, table[tree.mark_rows])
        self._states, decay = np.hsplit(kind_weights[tree.kinds], 2)
        self._tree = tree
        self._kept = np.exp(-decay)
        self._shapes = (kind_weights.shape, table.shape)
        for level in tree.levels:
            self._states[level] += self._kept[level] * self._states[tree.parents[level]]
        self.vectors = self._states[tree.leaves]

    def backpropagate(self, grad_vectors: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to the embedding table, given the gradients of the path vectors."""
        tree = self._tree
        grad_states = np.zeros(self._states.shape, grad_vectors.dtype)
        scatter_add_rows(grad_states, tree.leaves, grad_vectors)
        for level in reversed(tree.levels):
            scatter_add_rows(
                grad_states, tree.parents[level], self._kept[level] * grad_states[level]
            )
        grad_decay = -grad_states * self._kept * self._states[tree.parents]
        grad_kinds, grad_table = (
            np.zeros(shape, grad_vectors.dtype) for shape in self._shapes
        )
        scatter_add_rows(grad_kinds, tree.kinds, np.hstack([grad_states, grad_decay]))
        scatter_add_rows(grad_table, tree.mark_rows, grad_kinds[tree.mark_kinds])
        return grad_table


def find_frequent_features(pages: Iterable[Iterable[Element]]) -> np.ndarray:
    """Return sorted hashes of features seen at least ``_MIN_PAGES`` times, counting each element kind once per page."""
    kind_counts = Counter(
        kind
        for paths in pages
        for kind in {
            (element.tag, element.names) for element in _collect_path_elements(paths)
        }
    )
    hashes, kind_indices = _hash_tag_features(kind_counts)
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    return unique_hashes[
        np.bincount(inverse, np.array(list(kind_counts.values()))[kind_indices])
        >= _MIN_PAGES
    ]


def extract_tag_features(tag: str, names: Sequence[Sequence[str]]) -> list[str]:
    """Return an element's features: its tag, if semantic, and the stems and boundary-padded bigrams of its names."""
    scope = tag if tag in _ARTICLE_TAGS else ""
    stems = {f"{scope}.{word[:_STEM_LENGTH]}" for name in names for word in name}
    bigrams = {
        f"{scope}.{first}-{second}"
        for name in names
        for first, second in pairwise(("", *name, ""))
    }
    return sorted(({tag} - _NON_SEMANTIC_TAGS) | stems | bigrams)


def _collect_path_elements(paths: Iterable[Element]) -> dict[Element, None]:
    elements = {}
    for path in paths:
        if path not in elements:
            elements |= dict.fromkeys(
                takewhile(lambda element: element not in elements, path.outwards())
            )
    return elements


def _hash_tag_features(kinds: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    features = pa.array(
        [extract_tag_features(*kind) for kind in kinds], pa.list_(pa.string())
    )
    return hash_words(features.flatten()), lengths_to_parent_indices(
        features.value_lengths().to_numpy()
    )


def scatter_add_rows(totals: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` to ``totals`` at ``indices``, in place. Scattering flat values is much faster than whole rows."""
    width = totals.shape[1]
    np.add.at(
        totals.reshape(-1),
        (indices[:, None] * width + np.arange(width)).ravel(),
        rows.ravel(),
    )

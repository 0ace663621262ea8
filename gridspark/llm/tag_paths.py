"""Feature vectors for HTML leaves: a learned tag path embedding, hashed word counts and numeric features.

The tag path embedding is built in three steps. Each tag or class name is embedded from its hashed words,
so that ``has-comments`` can differ from ``comments``. Each element sums its name embeddings and combines
them with features such as its share of the page. The path is max-pooled over the leaf's ancestors.
"""

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridspark.llm.batches import lengths_to_offsets, run_start_mask
from gridspark.llm.html_blocks import Page
from gridspark.llm.optimise import Parameters
from gridspark.llm.words import Words, find

WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
WORD_BUCKETS = 32
# Each tag adds two element features: the element's share of the text under that tag, and whether the page has any.
LANDMARK_TAGS = ("h1", "main", "article", "p")


def marks_of(name: str) -> list[int]:
    """Return the feature hashes of a tag, given as ``<tag>``, or of a name's words plus its first and last word."""
    words = (
        [] if name[0] == "<" else [word.lower() for word in WORD_PATTERN.findall(name)]
    )
    features = [*words, f"first {words[0]}", f"last {words[-1]}"] if words else [name]
    return [zlib.crc32(feature.encode()) for feature in features]


def element_tokens(tag: str, names: str) -> list[str]:
    return [f"<{tag}>", *dict.fromkeys(names.split())]


@dataclass(frozen=True)
class Bags:
    """Sparse membership of ``size`` embedding bags: row ``member[i]`` belongs to bag ``bag[i]``."""

    size: int
    bag: np.ndarray
    member: np.ndarray

    @classmethod
    def of(cls, member_lists: list[list[int]]) -> "Bags":
        members = np.array(
            [member for members in member_lists for member in members], np.int64
        )
        return cls(
            len(member_lists),
            np.repeat(np.arange(len(member_lists)), [*map(len, member_lists)]),
            members,
        )

    def sums(self, rows: np.ndarray) -> np.ndarray:
        dim = rows.shape[1]
        flat_indices = (self.bag[:, None] * dim + np.arange(dim)).ravel()
        return (
            np.bincount(flat_indices, rows[self.member].ravel(), self.size * dim)
            .reshape(-1, dim)
            .astype(rows.dtype)
        )

    def reversed(self, num_members: int) -> "Bags":
        return Bags(num_members, self.member, self.bag)


@dataclass(frozen=True)
class Leaves:
    """The concatenated leaves of a batch of pages. Elements with the same tag and names share a ``signature``."""

    lengths: np.ndarray
    name_marks: Bags
    signature_names: Bags
    signature: np.ndarray
    parent: np.ndarray
    element_measures: np.ndarray
    holder: np.ndarray
    leaf_measures: np.ndarray

    @classmethod
    def of(cls, pages: list[Page], vocabulary: np.ndarray) -> "Leaves":
        """Featurise pages. Out-of-vocabulary hashes are dropped, so an unseen class name has no effect."""
        elements = [e for page in pages for e in page.elements]
        leaves = [leaf for page in pages for leaf in page.leaves]
        element_counts, leaf_counts = np.array(
            [(len(page.elements), len(page.leaves)) for page in pages]
        ).T
        roots = lengths_to_offsets(element_counts)[:-1]
        signature_ids = {}
        name_ids = {}
        signature = np.array(
            [
                signature_ids.setdefault((e.tag, e.names), len(signature_ids))
                for e in elements
            ]
        )
        name_bags = Bags.of(
            [
                [
                    name_ids.setdefault(name, len(name_ids))
                    for name in element_tokens(*key)
                ]
                for key in signature_ids
            ]
        )
        hash_bags = Bags.of([*map(marks_of, name_ids)])
        vocab_indices = find(vocabulary, hash_bags.member)
        hash_bags = Bags(
            hash_bags.size,
            hash_bags.bag[vocab_indices >= 0],
            vocab_indices[vocab_indices >= 0],
        )

        parent, first, end = np.array([(e.parent, e.first, e.end) for e in elements]).T
        root = np.repeat(roots, element_counts)
        leaf_offset = np.repeat(lengths_to_offsets(leaf_counts)[:-1], element_counts)
        tags = np.array([tag for tag, _ in signature_ids], object)[signature]
        tree = _FlatTree(
            tags, signature, root, parent + root, first + leaf_offset, end + leaf_offset
        )
        leaf_parent = np.array([leaf.holder for leaf in leaves], np.int64) + np.repeat(
            roots, leaf_counts
        )
        feature_fields = (
            tree.element_measures(leaves),
            leaf_parent,
            tree.leaf_measures(leaves, root[leaf_parent]),
        )
        return cls(
            leaf_counts, hash_bags, name_bags, signature, tree.parent, *feature_fields
        )

    def initial_parameters(
        self, vocab_size: int, dim: int, rng: np.random.Generator
    ) -> Parameters:
        input_dims = {
            "marks": vocab_size,
            "names": dim,
            "measures": self.element_measures.shape[1],
        }
        return {
            name: rng.normal(0, 0.15, (input_dim, dim)).astype(np.float32)
            for name, input_dim in input_dims.items()
        }

    def vectors(self, parameters: Parameters) -> tuple[np.ndarray, tuple]:
        """Run the forward pass, returning one vector per leaf and the cached values that ``gradient`` needs."""
        name_vectors = np.maximum(self.name_marks.sums(parameters["marks"]), 0)
        signature_vectors = self.signature_names.sums(name_vectors)
        preactivation = (signature_vectors @ parameters["names"])[
            self.signature
        ] + self.element_measures @ parameters["measures"]
        element_vectors = np.maximum(preactivation, 0)
        pooled = element_vectors
        argmax = np.arange(element_vectors.size).reshape(element_vectors.shape)
        ancestor = self.parent
        # Pointer jumping: each iteration doubles the number of ancestors that the maximum covers.
        while (is_greater := pooled[ancestor] > pooled).any():
            pooled = np.maximum(pooled[ancestor], pooled)
            argmax = np.where(is_greater, argmax[ancestor], argmax)
            ancestor = ancestor[ancestor]
        leaf_vectors = np.hstack(
            [pooled[self.holder], element_vectors[self.holder], self.leaf_measures]
        )
        return leaf_vectors, (
            name_vectors,
            signature_vectors,
            element_vectors,
            argmax[self.holder],
        )

    def gradient(
        self, parameters: Parameters, cache: tuple, d_output: np.ndarray
    ) -> Parameters:
        name_vectors, signature_vectors, element_vectors, argmax = cache
        dim = element_vectors.shape[1]
        flat_indices = np.hstack([argmax, self.holder[:, None] * dim + np.arange(dim)])
        d_preactivation = np.bincount(
            flat_indices.ravel(), d_output[:, : 2 * dim].ravel(), element_vectors.size
        ).reshape(element_vectors.shape)
        d_preactivation = (d_preactivation * (element_vectors > 0)).astype(
            element_vectors.dtype
        )
        d_by_signature = Bags(
            len(signature_vectors), self.signature, np.arange(len(element_vectors))
        ).sums(d_preactivation)
        d_names = self.signature_names.reversed(len(name_vectors)).sums(
            d_by_signature @ parameters["names"].T
        ) * (name_vectors > 0)
        return {
            "marks": self.name_marks.reversed(len(parameters["marks"])).sums(d_names),
            "names": signature_vectors.T @ d_by_signature,
            "measures": self.element_measures.T @ d_preactivation,
        }


@dataclass(frozen=True)
class _FlatTree:
    """The elements of a batch of pages as flat arrays, with batch-wide element and leaf indices."""

    tags: np.ndarray
    signature: np.ndarray
    root: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    end: np.ndarray

    def element_measures(self, leaves: list) -> np.ndarray:
        chars = np.array([len(leaf.text) for leaf in leaves], np.int64)
        non_link_chars = (
            chars * (1 - np.array([leaf.link_share for leaf in leaves]))
        ).astype(np.int64)
        sibling_key = self.parent << 32 | self.signature
        _, sibling_group, group_sizes = np.unique(
            sibling_key, return_inverse=True, return_counts=True
        )
        landmark_shares = [
            self._share(chars * self._covered(self.tags == tag))
            for tag in LANDMARK_TAGS
        ]
        columns = [
            np.ones(len(self.root)),
            self._share(non_link_chars),
            self._share(np.ones_like(chars)),
            self._share(chars) == 1,
            1 - self._inside(non_link_chars) / np.maximum(self._inside(chars), 1),
            np.log1p(np.minimum(self._inside(chars), 3000)) / 8,
            group_sizes[sibling_group] > 1,
            *landmark_shares,
            *(1 - shares[self.root] for shares in landmark_shares),
        ]
        return np.stack(columns, axis=1, dtype=np.float32)

    def leaf_measures(self, leaves: list, page_ids: np.ndarray) -> np.ndarray:
        words = Words.of(pa.array([leaf.text for leaf in leaves], pa.string()))
        flat_indices = words.row * WORD_BUCKETS + (words.hashes() % WORD_BUCKETS).view(
            np.int64
        )
        counts = np.bincount(
            flat_indices, minlength=len(leaves) * WORD_BUCKETS
        ).reshape(-1, WORD_BUCKETS)
        num_words = counts.sum(axis=1, keepdims=True)
        non_empty = self.first < self.end
        # Before each leaf and after the last: how many elements open and close, and whether the block continues.
        tag_counts = [
            np.bincount(bound[non_empty], minlength=len(leaves) + 1).clip(0, 4) / 2
            for bound in (self.first, self.end)
        ]
        boundaries = np.column_stack(
            [*tag_counts, [*(leaf.continues for leaf in leaves), False]]
        )
        link_and_bias = np.array([(2 * leaf.link_share, 1) for leaf in leaves]).reshape(
            -1, 2
        )
        # Use fixed values at page boundaries so that features do not leak between adjacent pages.
        boundaries[np.append(run_start_mask(page_ids), True)] = 2, 2, 0
        columns = [
            counts / (num_words + 8),
            np.log1p(num_words.clip(0, 300)) / 2,
            boundaries[:-1],
            boundaries[1:],
            link_and_bias,
        ]
        return np.hstack(columns, dtype=np.float32)

    def _inside(self, leaf_values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(leaf_values)
        return prefix_sums[self.end] - prefix_sums[self.first]

    def _share(self, leaf_values: np.ndarray) -> np.ndarray:
        subtree_sums = self._inside(leaf_values)
        return subtree_sums / np.maximum(subtree_sums[self.root], 1)

    def _covered(self, element_mask: np.ndarray) -> np.ndarray:
        opens, closes = (
            np.bincount(bound[element_mask], minlength=self.end.max() + 1)
            for bound in (self.first, self.end)
        )
        return np.cumsum(opens - closes)[:-1] > 0

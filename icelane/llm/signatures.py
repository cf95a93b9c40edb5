"""Prefix signatures built from token combinations (Wang, Xiao, Qin, Wang, Zhang and Ishikawa 2016).

Standard prefix filtering indexes a set's rarest tokens, one more than a matching set may lack. When
even those are frequent, it generates too many candidate pairs. Here, tokens are assigned to classes
by frequency, and class k tokens are indexed only in combinations of k. Two sets can then share
k - 1 tokens of a group without sharing a signature, so the prefix is extended to compensate. Each
class is partitioned into many small groups to keep the combination count near the prefix length.

Two sets that meet the similarity threshold always share a signature.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np

from icelane.llm.shared.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_length_encode,
    splitmix64,
)


def _groups_per_class(band: int, num_classes: int, threshold: Fraction) -> int:
    """Return groups per class for sets of at least 2**band tokens; 0 if too small for combinations."""
    undetected_per_group = max(1, num_classes * (num_classes - 1) // 2)
    max_groups = (math.ceil(threshold * 2**band) - 1) // undetected_per_group
    return min(max_groups, math.floor((1 - threshold) * 2**band) + 1)


def _prefix_length(groups: np.ndarray, arities: np.ndarray, coverage: int) -> int:
    """Return the prefix length at which a set sharing no signature must lack `coverage` tokens."""
    sort_indices = np.argsort(groups, kind="stable")
    _, group_sizes = run_length_encode(groups[sort_indices])
    rank_in_group = np.empty(len(groups), np.int64)
    rank_in_group[sort_indices] = concat_ranges(np.zeros_like(group_sizes), group_sizes)
    return int(np.searchsorted(np.cumsum(rank_in_group >= arities - 1), coverage)) + 1


def _combination_keys(
    tokens: np.ndarray, groups: np.ndarray, arities: np.ndarray
) -> np.ndarray:
    """Hash every k-combination of tokens within each group, where k is the group's arity."""
    sort_indices = np.argsort(groups, kind="stable")
    tokens = tokens[sort_indices]
    arities = arities[sort_indices]
    _, group_sizes = run_length_encode(groups[sort_indices])
    group_ends = np.repeat(lengths_to_offsets(group_sizes)[1:], group_sizes)
    keys = tokens
    last_indices = np.arange(len(tokens))
    complete_keys = []
    for combination_size in range(1, arities.max() + 1):
        is_complete = arities[last_indices] == combination_size
        complete_keys.append(keys[is_complete])
        keys = keys[~is_complete]
        last_indices = last_indices[~is_complete]
        num_remaining = group_ends[last_indices] - last_indices - 1
        last_indices = concat_ranges(last_indices + 1, num_remaining)
        keys = np.repeat(splitmix64(keys), num_remaining) + tokens[last_indices]
    return np.concatenate(complete_keys)


def prefix_signatures(
    tokens: np.ndarray, class_sizes: np.ndarray, set_size: int, threshold: Fraction
) -> np.ndarray:
    """Return the signatures of a set of `set_size` tokens for a Jaccard join at `threshold`.

    `tokens` holds only the tokens that also occur in other sets, in global order (rarest first).
    The first `class_sizes[0]` belong to class 1, and so on. Tokens unique to this set sort before
    all of them and count as missing from every other set.

    Both sets in a pair must group their tokens identically, using the smaller set's size band. A
    set therefore gets signatures for every band that a match of equal or smaller size can fall in.
    """
    min_overlap = math.ceil(threshold * set_size)
    coverage = len(tokens) - min_overlap + 1
    signatures = [np.empty(0, np.uint64)]
    if coverage <= 0:
        return signatures[0]
    for band in range(min_overlap.bit_length() - 1, set_size.bit_length()):
        num_groups = _groups_per_class(band, len(class_sizes), threshold)
        if not num_groups or coverage <= class_sizes[0]:
            keys = tokens[:coverage]
        else:
            arities = np.repeat(np.arange(1, len(class_sizes) + 1), class_sizes)
            groups = arities * num_groups + (tokens % np.uint64(num_groups)).astype(
                np.int64
            )
            prefix_end = _prefix_length(groups, arities, coverage)
            keys = _combination_keys(
                tokens[:prefix_end], groups[:prefix_end], arities[:prefix_end]
            )
        signatures.append(keys + np.uint64(band))
    return np.concatenate(signatures)

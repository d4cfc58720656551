"""Tree training primitives: driver-side node storage, row routing in tasks and split finding.

Every row has a gradient and a weight: the gradient and Hessian of its loss for boosting, or its
label and 1 for a forest. They are packed into the real and imaginary parts of a complex number, so
a single scatter-add sums both.
"""

import functools
from dataclasses import dataclass, field

import numpy as np

from aislerank.functions.hashing import splitmix64_hash

N_BINS = 32
MIN_GAIN = 1e-6
# Number of tree levels whose left/right decisions fit in one byte per row.
N_BITMASK_LEVELS = 8

# A row goes to child `left` if its bin is at most `cut`, and to `left + 1` otherwise.
# Leaves have a `left` of -1. `key` is the node's random seed and depends only on its path.
NODE_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("depth", "i4"),
        ("key", "u8"),
        ("feature", "i2"),
        ("cut", "u1"),
        ("left", "i4"),
        ("sums", "c16"),
        ("gain", "f8"),
        ("value", "f8"),
    ],
    align=True,
)


@dataclass
class Grove:
    """A subset of a model's trees in a single `NODE_DTYPE` array, with parents before children.

    Attributes:
        waiting: FIFO queue of the indices of leaves pending split evaluation.
    """

    nodes: np.ndarray = field(default_factory=lambda: np.zeros(0, NODE_DTYPE))
    waiting: np.ndarray = field(default_factory=lambda: np.zeros(0, int))

    def _append(self, leaves: np.ndarray, is_splittable: np.ndarray) -> None:
        leaves["left"] = -1
        self.waiting = np.append(
            self.waiting, len(self.nodes) + np.flatnonzero(is_splittable)
        )
        self.nodes = np.concatenate([self.nodes, leaves], dtype=NODE_DTYPE)

    def plant(self, tree_ids: range, seed: int, max_depth: float) -> None:
        """Add a root node for each tree ID."""
        roots = np.zeros(len(tree_ids), NODE_DTYPE)
        roots["tree"], roots["key"] = tree_ids, splitmix64_hash(
            np.array(tree_ids), seed
        )
        self._append(roots, roots["depth"] < max_depth)

    def split(
        self, best_splits: dict[str, np.ndarray], max_depth: float, min_weight: float
    ) -> None:
        """Apply the result of `find_best_splits` to the nodes at the front of `waiting`."""
        candidates, self.waiting = np.split(self.waiting, [len(best_splits["gain"])])
        self.nodes["sums"][candidates] = best_splits["sides"].sum(axis=1)
        should_split = best_splits["gain"] > MIN_GAIN
        parents = candidates[should_split]
        for name in ("feature", "cut", "gain"):
            self.nodes[name][parents] = best_splits[name][should_split]
        self.nodes["left"][parents] = len(self.nodes) + 2 * np.arange(len(parents))

        children = np.zeros(2 * len(parents), NODE_DTYPE)
        children["tree"] = self.nodes["tree"][parents].repeat(2)
        children["depth"] = self.nodes["depth"][parents].repeat(2) + 1
        children["key"] = splitmix64_hash(
            self.nodes["key"][parents, None], np.array([-1, -2])
        ).ravel()
        children["sums"] = best_splits["sides"][should_split].ravel()
        has_enough_weight = children["sums"].imag >= 2 * min_weight
        self._append(children, has_enough_weight & (children["depth"] < max_depth))

    def only(self, keep_mask: np.ndarray) -> "Grove":
        """Return a copy with whole trees or levels pruned. Nodes left childless become leaves."""
        new_indices = np.where(keep_mask, keep_mask.cumsum() - 1, -1)
        nodes = self.nodes[keep_mask]
        nodes["left"] = np.where(nodes["left"] < 0, -1, new_indices[nodes["left"]])
        return Grove(nodes, new_indices[self.waiting[keep_mask[self.waiting]]])

    def routes(self) -> dict[str, np.ndarray]:
        """Return the split arrays and root indices in the compact form used by `TreeRouter`."""
        splits = {name: self.nodes[name].copy() for name in ("feature", "cut", "left")}
        return splits | {"roots": np.flatnonzero(self.nodes["depth"] == 0)}


class TreeRouter:
    """Routes a fixed set of rows through multiple trees.

    In the top levels, each node's rows are a bitmask, and split masks are cached across trees.
    In deeper levels, where nodes have few rows, rows not yet at a leaf are routed by index.

    Args:
        columns: feature values of shape (n_features, n_rows).
    """

    def __init__(self, columns: np.ndarray):
        self.columns = columns = np.ascontiguousarray(columns)
        self._above = functools.lru_cache(len(columns) * N_BINS)(
            lambda feature, threshold: np.packbits(columns[feature] > threshold)
        )

    def route(
        self, routes: dict[str, np.ndarray], root: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse one tree and return each row's path ID and each path's leaf index."""
        feature = routes["feature"]
        threshold = routes["cut"]
        left = routes["left"]
        n_rows = self.columns.shape[1]
        path_ids = np.zeros(n_rows, np.uint8)
        path_to_node = np.full(2**N_BITMASK_LEVELS, root)
        active_paths = np.zeros(1, int)
        masks = np.full((1, (n_rows + 7) // 8), 255, np.uint8)
        for level in range(N_BITMASK_LEVELS):
            is_split = left[path_to_node[active_paths]] >= 0
            if not len(active_paths := active_paths[is_split]):
                return path_ids, path_to_node
            nodes = path_to_node[active_paths]
            masks = masks[is_split]
            right_masks = np.array(
                list(
                    map(self._above, feature[nodes].tolist(), threshold[nodes].tolist())
                )
            )
            right_masks &= masks
            path_ids += (
                np.unpackbits(np.bitwise_or.reduce(right_masks), count=n_rows)
                * 2**level
            )
            active_paths = np.concatenate([active_paths, active_paths + 2**level])
            path_to_node[active_paths] = np.concatenate([left[nodes], left[nodes] + 1])
            masks = np.concatenate([masks ^ right_masks, right_masks])
        if left[path_to_node[active_paths]].max() < 0:
            return path_ids, path_to_node

        feature_offsets = feature.astype(np.intp) * n_rows
        leaves = path_to_node.take(path_ids)
        rows = np.arange(n_rows)
        nodes = leaves
        left = left.astype(np.intp)
        while len(active_indices := np.flatnonzero(left.take(nodes) >= 0)):
            rows = rows.take(active_indices)
            nodes = nodes.take(active_indices)
            goes_right = self.columns.take(
                feature_offsets.take(nodes) + rows
            ) > threshold.take(nodes)
            leaves[rows] = nodes = left.take(nodes) + goes_right
        return leaves, np.arange(len(left))

    def pick(
        self, node_values: np.ndarray, routes: dict[str, np.ndarray], root: int
    ) -> np.ndarray:
        """Return the entry of `node_values` for the leaf that each row reaches."""
        path_ids, path_to_leaf = self.route(routes, root)
        return node_values.take(path_to_leaf).take(path_ids)


def find_best_splits(
    histograms: np.ndarray, features: np.ndarray, l2_penalty: float, min_weight: float
) -> dict[str, np.ndarray]:
    """Return each node's best split: its `feature`, `cut`, `gain` and child sums (`sides`).

    Each child scores gradient**2 / (weight + l2_penalty). The resulting gain is the second-order
    gain for boosting and, for labels, is proportional to the decrease in Gini impurity. Ties are
    broken by the lowest feature, then the lowest bin.

    Args:
        histograms: gradient and weight sums of shape (features per node, n_nodes, N_BINS).
        features: candidate feature indices, one row per node.
    """
    cumulative_sums = histograms.cumsum(axis=2)
    total = cumulative_sums[0, :, -1]
    left_grad = cumulative_sums.real.copy()
    left_weight = cumulative_sums.imag.copy()
    right_grad = total.real[:, None] - left_grad
    right_weight = total.imag[:, None] - left_weight
    is_valid = np.minimum(left_weight, right_weight) >= min_weight
    reg_lambda = l2_penalty or np.finfo(float).tiny
    scores = (
        left_grad**2 / (left_weight + reg_lambda)
        + right_grad**2 / (right_weight + reg_lambda)
    ) * is_valid

    nodes = np.arange(len(total))
    scores_by_node = scores.transpose(1, 0, 2).reshape(
        len(nodes), len(histograms) * N_BINS
    )
    candidate_idx, split_bin = np.divmod(scores_by_node.argmax(axis=1), N_BINS)
    left_sums = cumulative_sums[candidate_idx, nodes, split_bin]
    return {
        "feature": features[nodes, candidate_idx],
        "cut": split_bin,
        "gain": scores[candidate_idx, nodes, split_bin]
        - total.real**2 / (total.imag + reg_lambda),
        "sides": np.column_stack([left_sums, total - left_sums]),
    }

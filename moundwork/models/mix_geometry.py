"""Operations on bounded batches of sparse unit vectors for pitcher similarity search.

Each batch has one row per vector, with sorted ``features`` and their corresponding ``weights``.
"""

import numpy as np
import pandas as pd

_REFINEMENTS = 8

# Any scale factor gives a valid cosine bound for a bounding box. Larger ones suit distant boxes.
_SCALE_FACTORS = (1.0, 1.4, 2.5)


def cosine_similarities(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    shared = np.intersect1d(
        _flatten_column(left, "features"), _flatten_column(right, "features")
    )
    return _to_dense(left, shared) @ _to_dense(right, shared).T


def fit_centroids(sample: pd.DataFrame, k: int) -> pd.DataFrame:
    """Fit up to ``k`` unit centroids using spherical k-means with farthest-first initialisation."""
    features = np.unique(_flatten_column(sample, "features"))
    points = _to_dense(sample, features)
    centroids = points[:1].copy()
    while len(centroids) < min(k, len(points)):
        centroids = np.vstack(
            [centroids, points[(points @ centroids.T).max(axis=1).argmin()]]
        )
    for _ in range(_REFINEMENTS):
        labels = (points @ centroids.T).argmax(axis=1)
        nonempty_clusters = np.unique(labels)
        sums = (labels == nonempty_clusters[:, None]) @ points
        centroids[nonempty_clusters] = sums / np.linalg.norm(
            sums, axis=1, keepdims=True
        )
    return pd.DataFrame(
        {"features": features[row > 0], "weights": row[row > 0]} for row in centroids
    )


def reach(queries: pd.DataFrame, cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return centroid cosine similarities and upper bounds on the similarity of any cell member.

    Both are indexed by query and sibling cell. The bound holds because each member lies on its own
    centroid's side of every Voronoi boundary and within the cell's bounding ``box``.
    """
    similarities = cosine_similarities(queries, cells)
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * cosine_similarities(cells, cells), 1e-9)
    )
    margins = similarities.max(axis=1, keepdims=True) - similarities
    voronoi_bounds = np.sqrt(
        1
        - np.minimum(margins / centroid_distances[similarities.argmax(axis=1)], 1.0)
        ** 2
    )
    entries = (
        _row_indices(queries),
        _flatten_column(queries, "features"),
        _flatten_column(queries, "weights"),
    )
    box_bounds = np.column_stack([_box_bound(*entries, box) for box in cells["box"]])
    return similarities, np.minimum(voronoi_bounds, box_bounds)


def _box_bound(
    row_indices: np.ndarray, features: np.ndarray, weights: np.ndarray, box: dict
) -> np.ndarray:
    """Return an upper bound on the cosine similarity between each query q and any x in ``box``.

    For unit vectors, 2 s (q . x) = 1 + s**2 - |s q - x|**2, and |s q - x| is at least the distance
    from s q to the box.
    """
    box_features, lows, highs = (
        np.asarray(box[key]) for key in ("features", "lows", "highs")
    )
    indices = np.minimum(box_features.searchsorted(features), len(box_features) - 1)
    low, high = (
        np.where(box_features[indices] == features, limits[indices], 0)
        for limits in (lows, highs)
    )
    bounds = [np.bincount(row_indices, weights * high)]
    for scale in _SCALE_FACTORS:
        residual = scale * weights - np.clip(scale * weights, low, high)
        sq_distances = np.bincount(row_indices, residual**2 - low**2) + lows @ lows
        bounds.append((1 + scale**2 - sq_distances) / (2 * scale))
    return np.min(bounds, axis=0)


def _to_dense(batch: pd.DataFrame, features: np.ndarray) -> np.ndarray:
    batch_features = _flatten_column(batch, "features")
    mask = np.isin(batch_features, features)
    dense = np.zeros((len(batch), len(features)))
    dense[_row_indices(batch)[mask], features.searchsorted(batch_features[mask])] = (
        _flatten_column(batch, "weights")[mask]
    )
    return dense


def _row_indices(batch: pd.DataFrame) -> np.ndarray:
    return np.repeat(np.arange(len(batch)), batch["features"].map(len))


def _flatten_column(batch: pd.DataFrame, column: str) -> np.ndarray:
    return np.concatenate(batch[column].tolist())

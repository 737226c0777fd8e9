"""Python kernels for connected components and geometric medians. Spark first reduces their input to a bounded size.

They are pickled by value with the task, so executors don't need this package installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ITERATIONS = 2000


def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the connected components of ``(src, dst)`` edges, mapping each ``node`` to its ``component`` root."""
    batches = list(batches)
    if not batches:
        return
    nodes = pa.concat_arrays(
        [batch[col_name] for col_name in ("src", "dst") for batch in batches]
    ).dictionary_encode()
    edges = nodes.indices.to_numpy().reshape(2, -1)
    parents = np.arange(len(nodes.dictionary))
    while edges.size:
        # Link each root to its smallest neighbor, then compress paths so that every node points to its root.
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch(
        {"node": nodes.dictionary, "component": nodes.dictionary.take(parents)}
    )


def weighted_median(
    points: np.ndarray, weights: np.ndarray, precision: float
) -> tuple[np.ndarray, float]:
    """Return the weighted geometric median of 2D ``points`` and a lower bound on the minimum mean distance.

    Uses the ellipsoid method: an ellipse containing the optimum is repeatedly cut in half using the
    subgradient at its centre. The method provides its own error bound, and isn't slowed by coincident or
    collinear points.
    """
    norm_weights = weights / weights.sum()
    centre = best_point = np.zeros(2)
    upper_bound = norm_weights @ np.hypot(*points.T)
    lower_bound = 0.0
    axes = 2 * upper_bound * np.eye(2)
    for _ in range(_MAX_ITERATIONS):
        offsets = centre - points
        distances = np.hypot(*offsets.T)
        mean_distance = norm_weights @ distances
        gradient = axes.T @ (
            (norm_weights / np.where(distances > 0, distances, np.inf)) @ offsets
        )
        gradient_norm = np.hypot(*gradient)
        lower_bound = max(lower_bound, mean_distance - gradient_norm)
        if mean_distance < upper_bound:
            best_point, upper_bound = centre, mean_distance
        if upper_bound - lower_bound <= precision:
            break
        direction = gradient / gradient_norm
        step = axes @ direction
        centre = centre - step / 3
        axes = (axes + (3**-0.5 - 1) * np.outer(step, direction)) * (2 * 3**-0.5)
    return best_point, float(lower_bound)


def refine_median_estimate(cells: pa.Table, precision: float) -> pa.Table:
    """Evaluate a neighborhood's median estimate from its grid cells and compute the offset to a better one."""
    weights = cells["n_points"].to_numpy()
    offsets = np.column_stack([cells["north"].to_numpy(), cells["east"].to_numpy()])
    (north, east), lower_bound = weighted_median(offsets, weights, precision)
    stats = {
        "n_points": weights.sum(),
        "mean_distance_m": cells["distance_sum"].to_numpy().sum() / weights.sum(),
        "least_mean_m": lower_bound,
        "north": north,
        "east": east,
    }
    estimate = {
        name: cells[name][:1]
        for name in ("neighborhood", "guess_latitude", "guess_longitude")
    }
    return pa.table(estimate | {name: [value] for name, value in stats.items()})

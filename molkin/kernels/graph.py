"""Graph algorithms that run locally on a task's partition of the edges."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_BATCHES_IN_MEMORY = 100


def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the connected components of each bounded chunk of ``a, b`` edges and yield ``node, root`` rows.

    Each component's root is the node with the lowest hash, so long chains of ordered ids contract as fast as any other.
    """
    while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in chunk]
        )
        nodes = pc.unique(endpoints).sort()
        nodes = nodes.take(
            np.argsort(
                pd.util.hash_array(nodes.to_numpy(zero_copy_only=False)), kind="stable"
            )
        )
        a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})


def covered_in_order(edges: pa.Table) -> pa.Table:
    """Return the nodes covered by a greedy pass in descending priority order.

    A node is covered if it has an earlier, uncovered neighbour. ``edges`` must contain entire connected components.
    """
    edges = edges.sort_by([("priority", "descending"), ("a", "ascending")])
    nodes = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    src, dst = nodes.indices.to_numpy().reshape(2, -1)
    starts = np.flatnonzero(np.diff(src, prepend=-1))
    is_covered = np.zeros(len(nodes.dictionary), bool)
    for node, neighbours in zip(src[starts], np.split(dst, starts[1:])):
        if not is_covered[node]:
            is_covered[neighbours] = True
    return pa.table({"node": nodes.dictionary.filter(is_covered).cast(pa.string())})

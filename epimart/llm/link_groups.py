"""Find the connected components of the document link graph.

Each task first contracts its local edges into stars, in bounded batches. The distributed algorithm
then merges stars that share a document. It converges in few iterations because most components are
already complete after local contraction.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epimart.llm.frames import Lookup
from epimart.operators.components import connected_components

LINK_SCHEMA = "doc_id bigint, root bigint"
MAX_LINKS_IN_MEMORY = 500_000


def find_link_components(
    links: DataFrame, links_at_once: int = MAX_LINKS_IN_MEMORY
) -> Lookup:
    """Map each linked ``doc_id`` to ``root``, the smallest id in its component. Roots have no row.

    Links are undirected and may include duplicates and self-loops. Links with a null endpoint are
    ignored. ``links_at_once`` bounds memory use per task and doesn't affect the result.
    """
    # Rebalancing co-locates each root's links while still splitting skewed partitions.
    rebalanced = links.dropna().hint("rebalance", "root")
    stars = rebalanced.mapInArrow(
        partial(_contract_links, links_at_once=links_at_once), LINK_SCHEMA
    )
    return Lookup(connected_components(stars).toDF("doc_id", "root"), ["doc_id"])


def _contract_links(
    batches: Iterator[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(chunk.shape[1] for chunk in buffer) >= links_at_once:
            yield _union_find(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _union_find(np.hstack(buffer))


def _union_find(links: np.ndarray) -> pa.RecordBatch:
    """Merge each link's larger root into the smaller and compress paths, until convergence."""
    ids, endpoints = np.unique(links, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = ids != ids[roots]
    return pa.record_batch(
        {"doc_id": ids[is_non_root], "root": ids[roots][is_non_root]}
    )

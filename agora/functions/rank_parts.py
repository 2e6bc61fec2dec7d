"""One part of a graph at a time: packs its edges, and passes rank on along them.

Nodes are dealt to parts by a hash. A part knows its sources, their edges, and which
nodes other parts send numbers for, always in the same order; so what travels between
parts in each iteration is one number for each node that a part points to, without ids.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

EDGES_SCHEMA = (
    "part int, sender int, ids array<bigint>, degrees array<int>, slots array<int>, weights array<double>, "
    "targets array<int>, sizes array<int>"
)
RANKS_SCHEMA = "part int, sender int, sent array<double>, rank array<double>, nodes bigint, dangling double, moved double"

_LONGS, _INTS, _DOUBLES = (pa.list_(t) for t in (pa.int64(), pa.int32(), pa.float64()))
_EDGES = pa.schema(
    [("part", pa.int32()), ("sender", pa.int32()), ("ids", _LONGS), ("degrees", _INTS), ("slots", _INTS), ("weights", _DOUBLES),
     ("targets", _INTS), ("sizes", _INTS)]
)
_RANKS = pa.schema(
    [("part", pa.int32()), ("sender", pa.int32()), ("sent", _DOUBLES), ("rank", _DOUBLES), ("nodes", pa.int64()),
     ("dangling", pa.float64()), ("moved", pa.float64())]
)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(values, f.type) for values, f in zip(zip(*rows), schema)], schema=schema)


def _arrays(table: pa.Table, column: str) -> list[np.ndarray]:
    """The arrays of ``column`` that are not null, by sender."""
    cells = zip(table["sender"].to_pylist(), table[column])
    return [cell.values.to_numpy() for _, cell in sorted((c for c in cells if c[1].is_valid), key=lambda c: c[0])]


def _joined(arrays: Iterable[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *arrays])


def packed_edges(edges: pa.Table) -> pa.Table:
    """The edges of one part (part, src, dst, w, target) as arrays, and for each target part the nodes it will get numbers for.

    ``slots`` says for each edge, in order of its source, which of the sent numbers it adds to.
    """
    part = edges["part"][0].as_py()
    src, dst, w, target = (edges[c].to_numpy() for c in ("src", "dst", "w", "target"))
    by_source = np.argsort(src, kind="stable")
    sources, degrees = np.unique(src, return_counts=True)
    nodes, first, slots = np.unique(dst, return_index=True, return_inverse=True)
    by_target = np.argsort(target[first], kind="stable")
    place = np.empty(len(nodes), np.int32)
    place[by_target] = np.arange(len(nodes), dtype=np.int32)
    targets, sizes = np.unique(target[first], return_counts=True)
    own = (part, part, sources, degrees.astype(np.int32), place[slots][by_source], w[by_source], targets, sizes.astype(np.int32))
    told = np.split(nodes[by_target], np.cumsum(sizes)[:-1])
    return _table([own, *((int(t), part, ids, None, None, None, None, None) for t, ids in zip(targets, told))], _EDGES)


def _nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The part's nodes in order, and where in them its sources and the nodes it gets numbers for stand."""
    is_own = edges["slots"].is_valid()
    sources = _joined(_arrays(edges.filter(is_own), "ids"), np.int64)
    told = _joined(_arrays(edges.filter(edges["slots"].is_null()), "ids"), np.int64)
    nodes, place = np.unique(np.concatenate([sources, told]), return_inverse=True)
    return nodes, place[: len(sources)], place[len(sources) :]


def passed_on(edges: pa.Table, ranks: pa.Table | None, damping: float, spread: float) -> pa.Table:
    """One iteration for one part: its new ranks, and what their change adds to the nodes of each target part.

    ``ranks`` holds the part's last ranks and the numbers sent to it (None at the start, when
    every rank is 1); ``spread`` is added to each node. One row has the ranks, how many nodes there
    are, the change on nodes without edges and the largest relative change.
    """
    part = edges["part"][0].as_py()
    nodes, sources, told = _nodes(edges)
    if ranks is None:
        rank = change = np.ones(len(nodes))
        moved = 1.0
    else:
        (before,) = _arrays(ranks, "rank")
        change = damping * np.bincount(told, _joined(_arrays(ranks, "sent"), np.float64), len(nodes)) + spread
        rank = before + change
        moved = float(np.max(np.abs(change) / before))
    dangling = float(np.delete(change, sources).sum())
    rows = [(part, part, None, rank, len(nodes), dangling, moved)]
    if len(sources):
        degrees, slots, weights, targets, sizes = (_arrays(edges, c)[0] for c in ("degrees", "slots", "weights", "targets", "sizes"))
        total = np.add.reduceat(weights, np.cumsum(degrees) - degrees)
        sums = np.bincount(slots, np.repeat(change[sources] / total, degrees) * weights, sizes.sum())
        sent = np.split(sums, np.cumsum(sizes)[:-1])
        rows += [(int(t), part, numbers, None, None, None, None) for t, numbers in zip(targets, sent)]
    return _table(rows, _RANKS)


def ranked_nodes(edges: pa.Table, ranks: pa.Table) -> pa.Table:
    """``user_id``, ``rank``: the nodes of one part with their last ranks."""
    return pa.table({"user_id": _nodes(edges)[0], "rank": _arrays(ranks, "rank")[0]})

"""A Merkle manifest: one root digest for a dataset, and for each row a proof that it belongs to it.

Rows are the leaves. Those of one group (say, a language) form a tree in which two
neighbours become the digest of both; the groups' roots form a tree in the same way. A
proof lists the siblings on the way to the root: whoever holds a row and its proof can
check the row against the root without seeing the rest.

All digests are SHA-256 over the digests below as lowercase hex text; columns hold them
as 32 bytes. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.prefix import stored

# Levels of the tree built at a time: a block of 256 neighbours is small enough for one row.
BLOCK_LEVELS = 8
# Leaves that meet their group's row in one task.
SLICE_BITS = 12


def as_text(digest: Column | str) -> Column:
    """A digest as lowercase hex text."""
    return F.lower(F.hex(digest))


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def leaf_digest(*columns: Column | str) -> Column:
    """The digest of a row: each column as its length in bytes, a colon and its value; null is ``-``."""

    def told(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return _digest(*map(told, columns))


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda d, s: _digest(as_text(s["before"]), as_text(d), as_text(s["after"])))


def proof_digest(proof: Column | str) -> Column:
    """A checksum (hex text) of a proof's siblings from the leaf to the root."""
    siblings = F.transform(proof, lambda s: F.concat(as_text(s["before"]), as_text(s["after"])))
    return F.sha2(F.array_join(siblings, ""), 256)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Number each ``part``'s leaves from 0 (``place``) and add their count (``n_leaves``).

    The rows are sorted over all tasks at once, so a part may hold any share of them.
    """
    ascending = [F.asc_nulls_first(c) for c in order]
    # The id numbers a task's sorted rows one by one, above those of all earlier tasks.
    rows = leaves.orderBy("part", *ascending, "digest").withColumn("row_number", F.monotonically_increasing_id())
    rows = stored(rows.withColumn("task", F.shiftright("row_number", 33)), "leaves")
    runs = rows.groupBy("part", "task").agg(F.min("row_number").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("part")
    earlier = F.sum("n").over(whole.orderBy("task")) - F.col("n")
    runs = runs.select("part", "task", (earlier - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("n_leaves"))
    placed = rows.join(runs, ["part", "task"]).withColumn("place", F.col("row_number") + F.col("shift"))
    return placed.drop("row_number", "task", "shift")


def _block_nodes(base: DataFrame, level: int) -> DataFrame:
    """All nodes of BLOCK_LEVELS levels above and including ``base``, each with its siblings."""

    def above(nodes: Column) -> Column:
        pairs = F.sequence(F.lit(1), F.size(nodes), F.lit(2))
        return F.transform(pairs, lambda k: _digest(as_text(nodes[k - 1]), F.coalesce(as_text(F.get(nodes, k)), F.lit(""))))

    def beside(nodes: Column, at: Column) -> Column:
        none = F.lit(b"")
        even = at % 2 == 0
        before = F.when(even, none).otherwise(F.get(nodes, at - 1))
        after = F.when(even, F.coalesce(F.get(nodes, at + 1), none)).otherwise(none)
        return F.struct(before.alias("before"), after.alias("after"))

    members = F.array_sort(F.collect_list(F.struct("place", "digest", "item")))
    blocks = base.groupBy("part", F.shiftright("place", BLOCK_LEVELS).alias("block")).agg(
        F.first("n_leaves").alias("n_leaves"), members.alias("members")
    )
    start = F.array(F.transform("members", lambda m: m["digest"]))
    grown = F.aggregate(
        F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), start, lambda levels, _: F.array_append(levels, above(F.element_at(levels, -1)))
    )

    def told(nodes: Column, up: Column) -> Column:
        return F.transform(
            nodes,
            lambda digest, at: F.struct(
                up.alias("up"),
                at.alias("at"),
                digest.alias("digest"),
                beside(nodes, at).alias("sibling"),
                F.when(up == 0, F.get("members", at)["item"]).alias("item"),
            ),
        )

    levels = blocks.withColumn("levels", grown)
    nodes = levels.select("part", "n_leaves", "block", F.explode(F.flatten(F.transform("levels", told))).alias("node"))
    place = F.call_function("shiftright", F.shiftleft("block", BLOCK_LEVELS), F.col("node.up")) + F.col("node.at")
    return nodes.select(
        "part",
        "n_leaves",
        (F.col("node.up") + level).alias("level"),
        place.alias("place"),
        *("node.digest", "node.sibling", "node.item"),
        (F.col("node.up") == BLOCK_LEVELS).alias("is_top"),
    )


def _tree(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Every node of every part's tree, and the height of the highest tree."""
    widest = leaves.agg(F.max("n_leaves")).first()[0] or 1
    height = (widest - 1).bit_length()
    base, built = leaves, []
    for level in range(0, height + 1, BLOCK_LEVELS):
        nodes = stored(_block_nodes(base, level), "nodes")
        built.append(nodes.where("not is_top").drop("is_top"))
        base = nodes.where("is_top").drop("is_top")
    # A tree ends at its root: the first level with one node.
    top = F.ceil(F.log2("n_leaves")).cast("int")
    return reduce(DataFrame.unionByName, built).withColumn("top", top).where("level <= top"), height


def _beside_groups(leaves: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the columns of ``groups`` to their leaves.

    A group meets its leaves in slices, for each of which its row is repeated.
    """
    slices = F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("n_leaves") - 1, SLICE_BITS))
    repeated = groups.withColumn("slice", F.explode(slices)).drop("n_leaves")
    return leaves.withColumn("slice", F.shiftright("place", SLICE_BITS)).join(repeated, ["part", "slice"])


def _paths(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``part``, ``place``, ``item`` and ``proof`` of each leaf of each part's tree, and the trees' roots.

    Every node starts with the siblings at its own level, which lead to its parent. Then
    nodes look up the node that their siblings lead to and add its siblings to theirs, so
    the distance doubles each time. Nodes that no leaf will lead to are left out, so
    little but the leaves is left after two rounds.
    """
    nodes, height = _tree(leaves)
    roots = nodes.where("level = top").select("part", "n_leaves", "digest")
    start = F.when(F.col("level") < F.col("top"), F.array("sibling")).otherwise(F.array())
    nodes = nodes.select("part", "level", "place", "item", start.alias("proof"))
    reach = 1
    while reach < height:
        ahead = nodes.where((F.col("level") % (2 * reach)) == reach).select(
            "part", F.col("level").alias("next_level"), F.col("place").alias("next_place"), F.col("proof").alias("rest")
        )
        here = nodes.where((F.col("level") % (2 * reach)) == 0).withColumns(
            {"next_level": F.col("level") + reach, "next_place": F.shiftright("place", reach)}
        )
        joined = here.join(ahead, ["part", "next_level", "next_place"], "left")
        proof = F.concat("proof", F.coalesce("rest", F.array()))
        nodes = stored(joined.select("part", "level", "place", "item", proof.alias("proof")), "paths")
        reach *= 2
    return nodes.where("level = 0").drop("level"), roots


def prove(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof`` (from the row's leaf to the root).

    ``leaf``: the column with each row's digest (see :func:`leaf_digest`). Leaves of a
    group are sorted by ``order`` (null first), then by digest; rows that repeat are
    leaves of their own. Groups are sorted by their UTF-8 bytes, null first. A proof is a
    list of ``before`` and ``after``: the digest on that side, or no bytes. ``rows`` may
    have any columns but those three; only digests and these columns are moved, so leave
    texts out. An empty table gives an empty one.
    """
    # Sorts as the group does, null before all else, and can be compared with "=".
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    sort_keys = {f"key_{k}": F.col(c) for k, c in enumerate(order)}
    leaves = rows.select(part.alias("part"), *(c.alias(k) for k, c in sort_keys.items()), F.col(leaf).alias("digest"), F.struct("*").alias("item"))
    low, subroots = _paths(_numbered(leaves, list(sort_keys)).drop(*sort_keys))
    own = F.struct("part", "n_leaves", F.col("digest").alias("subroot"))
    tops = subroots.select(F.lit("").alias("part"), F.col("part").alias("key_0"), "digest", own.alias("item"))
    high, root = _paths(_numbered(tops, ["key_0"]).drop("key_0"))
    high = _beside_groups(high, root.withColumnRenamed("digest", "root")).select("item.*", F.col("proof").alias("rest"), "root")
    return _beside_groups(low, high).select("item.*", "subroot", "root", F.concat("proof", "rest").alias("proof"))

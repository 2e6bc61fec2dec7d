"""Split documents into shards of equal size that keep linked documents together.

Balanced label propagation: every linked document starts in a random shard,
then documents move, round by round, to the shard that holds most of their
neighbours, as long as that shard has room for them, until none can move. What leaves a
shard in a round makes room in it, so full shards exchange documents. Groups that are
together then and fit their shard stay there. The others are laid out group by group in
what room is left, and documents without links, large ones first, fill up the rest, so
the sizes end within about one small document of each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.prefix import hash_order, running_totals, stored, top_bits


SHARD_COLUMNS = ("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def _slices(df: DataFrame, near: str) -> DataFrame:
    """Order columns that keep the followers of one document close together, but in several slices."""
    return df.withColumns(
        {
            "group_slice": top_bits(hash_order(near), 7),
            "row_slice": top_bits(hash_order("node", seed=1), 4),
            "group_order": hash_order(near),
            "row_order": hash_order("node", seed=1),
        }
    )


SLICES = ["group_slice", "row_slice"]
ORDER = ["group_order", "row_order", "node"]
WORTH_A_ROUND = 0.01


def _rooms(loads: dict[int, int], wishes: dict[tuple[int, int], int], quota: int) -> dict[int, float]:
    """How much may move into each shard in one round.

    ``wishes``: the sizes that would move, by shard and target. All shards start with
    every wish granted. Those that would overflow grant less, so less leaves the others,
    and so on until all fit.
    """
    wanted: dict[int, int] = {}
    for (_, target), size in wishes.items():
        wanted[target] = wanted.get(target, 0) + size
    granted, change = dict.fromkeys(wanted, 1.0), 1.0
    while change > 0.001:
        change, leaving = 0.0, {}
        for (shard, target), size in wishes.items():
            leaving[shard] = leaving.get(shard, 0.0) + size * granted[target]
        for target, size in wanted.items():
            share = min(granted[target], max(0.0, (quota - loads.get(target, 0) + leaving.get(target, 0.0)) / size))
            change, granted[target] = max(change, granted[target] - share), share
    return {target: granted[target] * size for target, size in wanted.items()}


def propagate_labels(nodes: DataFrame, links: DataFrame, shards: int, quota: int) -> DataFrame:
    """Shards of the linked nodes: columns ``node``, ``size``, ``near``, ``shard``.

    ``nodes``: ``node`` (unique) and ``size``. ``links``: ``a``, ``b``, each pair
    once. A node moves to the shard of most of its neighbours (the lower number
    on a tie) unless its own holds as many. Nodes with a neighbour of a smaller
    number and all others move in turn, and of two neighbours that would move at
    once only the lower number does. So each move puts more links inside shards,
    and the turns end when neither kind has moves left for a hundredth of all sizes. A
    shard takes as many moves as its ``quota`` has room for.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    )
    both = stored(both, "neighbours")
    near = both.groupBy("node").agg(F.min("other").alias("near"))
    labels = nodes.join(near, "node").select(
        "node",
        "size",
        F.least("near", "node").alias("near"),
        (F.col("near") < F.col("node")).alias("follows"),
        F.pmod(hash_order("node", seed=2), F.lit(shards)).cast("int").alias("shard"),
    )
    labels = stored(labels, "labels")
    followers = labels.where("follows").select("node")
    rivals = both.where("other < node").join(followers, "node").join(followers.withColumnRenamed("node", "other"), "other")
    rivals = stored(rivals.select("node", "other"), "rivals")
    has_rivals = not rivals.isEmpty()
    turn = idle = 0
    while idle < 2:
        votes = (
            both.join(labels.select(F.col("node").alias("other"), "shard"), "other")
            .groupBy("node", "shard")
            .agg(F.count(F.lit(1)).alias("votes"))
        )
        own = votes.join(labels.select("node", F.col("shard").alias("now"), "follows"), "node")
        wishes = (
            own.where(F.col("follows") == F.lit(turn % 2 == 0))
            .groupBy("node", "now")
            .agg(
                F.max(F.struct("votes", (-F.col("shard")).alias("shard"))).alias("best"),
                F.max(F.when(F.col("shard") == F.col("now"), F.col("votes")).otherwise(0)).alias("kept"),
            )
            .where(F.col("best.votes") > F.col("kept"))
            .select("node", (-F.col("best.shard")).alias("target"))
        )
        wished = stored(_slices(labels.join(wishes, "node"), "near"), "moves")
        loads = {r["shard"]: r["load"] for r in labels.groupBy("shard").agg(F.sum("size").alias("load")).collect()}
        flows = wished.groupBy("shard", "target").agg(F.sum("size").alias("load")).collect()
        rooms = _rooms(loads, {(r["shard"], r["target"]): r["load"] for r in flows}, quota)
        room = F.get(F.array(*(F.lit(rooms.get(k, 0.0)) for k in range(shards))), F.col("target"))
        # A node too large for the room must not keep smaller ones behind it from moving.
        moves = wished.withColumn("room", room).where("size <= room")
        turn += 1
        if sum(rooms.values()) <= WORTH_A_ROUND * sum(loads.values()) or moves.isEmpty():
            idle += 1
            continue
        idle = 0
        taken = (
            running_totals(moves, ["target"], SLICES, ORDER, {"before": "size"})
            .where(F.col("before") + F.col("size") <= F.col("room"))
            .select("node", "target")
        )
        if has_rivals:
            taken = stored(taken, "taken")
            moving = taken.select(F.col("node").alias("other"))
            taken = taken.join(rivals.join(moving, "other").select("node"), "node", "left_anti")
        labels = stored(
            labels.join(taken, "node", "left").select(
                "node", "size", "near", "follows", F.coalesce("target", "shard").alias("shard")
            ),
            "labels",
        )
    return labels.select("node", "size", "near", "shard")


def _fill(middle: Column, rooms: dict[int, float], share: float) -> Column:
    """The shard in whose room ``middle`` lies, where a share of all rooms is laid end to end."""
    ends, total = [], 0.0
    for shard in range(len(rooms) - 1):
        total += share * rooms[shard]
        ends.append(F.lit(total))
    return F.size(F.filter(F.array(*ends), lambda end: end <= middle)) if ends else F.lit(0)


def _left(rooms: dict[int, float], placed: DataFrame) -> dict[int, float]:
    """What is left of the rooms."""
    loads = {r["shard"]: r["load"] for r in placed.groupBy("shard").agg(F.sum("size").alias("load")).collect()}
    return {shard: max(room - loads.get(shard, 0), 0.0) for shard, room in rooms.items()}


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add its group's columns to each row, for the groups given; a large group's rows meet them in all 16 slices.

    Spark takes the groups for as small as they are before they are repeated for each
    slice, so it is told to sort both sides instead of sending one to every task.
    """
    slices = F.explode(F.sequence(F.lit(-8), F.lit(7))).alias("row_slice")
    return rows.join(groups.select("*", slices).hint("merge"), ["near", "row_slice"])


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int) -> DataFrame:
    """``node`` and ``shard`` (0 to ``shards`` - 1) for every node.

    ``nodes``: ``node`` (long, unique, not null) and ``size`` (long, at least 1).
    ``links``: ``a``, ``b``. Sizes end nearly equal whatever the links ask for;
    a linked group larger than a shard is spread over several. No nodes give no
    rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    total, count = nodes.agg(F.sum("size"), F.count(F.lit(1))).first()
    if not count:
        return nodes.select("node", F.lit(0).alias("shard"))
    quota = -(-total // shards)
    linked = stored(_slices(propagate_labels(nodes, links, shards, quota), "near"), "linked")
    groups = (
        linked.groupBy("near", "group_slice", "group_order")
        .agg(F.sum("size").alias("group_size"), F.min("shard").alias("shard"), F.max("shard").alias("last_shard"))
        .withColumn("whole", F.col("shard") == F.col("last_shard"))
    )
    groups = stored(groups, "groups")
    in_order = ["group_slice"], ["group_order", "near"], {"group_before": "group_size"}
    settled = running_totals(groups.where("whole"), ["shard"], *in_order)
    settled = stored(settled.where(F.col("group_before") + F.col("group_size") <= quota).select("near", "shard"), "settled")
    kept = stored(_with_group(linked.drop("shard"), settled).select("node", "size", "shard"), "kept")
    placed = kept.select("node", "shard")
    rooms = _left(dict.fromkeys(range(shards), total / shards), kept)
    loose = groups.join(settled, "near", "left_anti").withColumn("all", F.lit(0))
    loose = stored(running_totals(loose, ["all"], *in_order).select("near", "group_before", "group_size"), "loose")
    unplaced = loose.agg(F.sum("group_size")).first()[0] or 0
    if unplaced:
        share = unplaced / sum(rooms.values())
        inside = running_totals(_with_group(linked, loose), ["near"], ["row_slice"], ["row_order", "node"], {"inside": "size"})
        # Documents without links can even out what a group takes too much if it stays whole.
        spare = min((1 - share) * room for room in rooms.values())
        own = F.col("group_before") + F.col("inside") + F.col("size") / 2
        middle = F.when(F.col("group_size") / 2 <= spare, F.col("group_before") + F.col("group_size") / 2).otherwise(own)
        chosen = stored(inside.select("node", "size", _fill(middle, rooms, share).alias("shard")), "laid-out")
        placed, rooms = placed.unionByName(chosen.select("node", "shard")), _left(rooms, chosen)
    rest = nodes.join(linked.select("node"), "node", "left_anti").withColumns(
        {"small": (F.col("size") * count < total).cast("int"), "row_order": hash_order("node", seed=3)}
    )
    rest = rest.withColumn("row_slice", top_bits(F.col("row_order"), 10))
    rest = stored(
        running_totals(rest, ["small"], ["row_slice"], ["row_order", "node"], {"before": "size"}), "unplaced"
    )
    parts = {r["small"]: r["load"] for r in rest.groupBy("small").agg(F.sum("size").alias("load")).collect()}
    for small in sorted(parts):
        share = parts[small] / sum(rooms.values()) if small == 0 or sum(rooms.values()) else 1.0
        middle = F.col("before") + F.col("size") / 2
        chosen = rest.where(F.col("small") == small).withColumn("shard", _fill(middle, rooms, share))
        if small == 0:
            chosen = stored(chosen, "large")
            rooms = _left(rooms, chosen)
        placed = placed.unionByName(chosen.select("node", "shard"))
    return placed


def shard_documents(docs: DataFrame, shards: int = 8, carry: Sequence[str] = ()) -> DataFrame:
    """Put documents into shards of nearly equal bytes, equal texts together.

    ``docs``: ``doc_id``, ``text`` and the columns named in ``carry``, which are put
    last in the result unless it has a column of that name; others are not read. A document's
    size is its UTF-8 bytes plus 1, so empty and null texts (taken as equal)
    count too; rows that repeat are documents of their own. Each copy of a text
    is linked to its first copy. Returns ``doc_id``, ``size``, ``text_crc32``,
    ``law`` (``bytes``: the sizes of the shards are kept equal), ``shard``,
    ``slot`` (place within the shard, from 0 without gaps) and ``grown_shard``
    (null: one more shard would move documents between all of them).
    """
    carried = [c for c in carry if c.lower() not in SHARD_COLUMNS]
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("node"),
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            *(F.col(c).alias(f"__{c}") for c in carried),
        ),
        "documents",
    )
    first = rows.groupBy("text_hash").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = rows.join(first, "text_hash").where("node <> b").select(F.col("node").alias("a"), "b")
    placed = balanced_shards(rows.select("node", "size"), links, shards)
    placed = placed.withColumns({"one": F.lit(1), "row_order": hash_order("node", seed=4)})
    placed = stored(placed.withColumn("row_slice", top_bits(F.col("row_order"), 10)), "placed")
    slots = running_totals(placed, ["shard"], ["row_slice"], ["row_order", "node"], {"slot": "one"})
    return rows.join(slots, "node").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        *(F.col(f"__{c}").alias(c) for c in carried),
    )

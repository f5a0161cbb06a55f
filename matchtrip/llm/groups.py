"""Linking the members of groups, however large a group is.

A group (documents that share a hash bucket, say) that is too large for one task is
dealt out in blocks, and one of its members, the hub, is put into every block.  Members
that are linked with the hub, or with others that are, need no further comparison: each
gives one edge.  In a group of copies hardly any member is left, and only those that are
get compared with the other blocks.  Connected components over all edges give the classes
of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtrip.llm.tables import map_rows, saved

EDGES = "a long, b long"


def link_members(
    members: DataFrame,
    linked: Callable[[pa.Table], np.ndarray],
    size: int,
    linked_pairs: Callable[[pa.Table, pa.Table], np.ndarray] | None = None,
) -> DataFrame:
    """Edges (a, b) that connect the linked members of every group.

    ``members`` has ``grp`` (long), ``id`` (long) and what ``linked`` reads; that
    function gets some members and returns a square matrix that tells which two
    of them are linked.  ``linked_pairs`` may judge all groups of two at once: it
    gets their first and their second members, and tells which are linked.
    """
    members = saved(members, "members")
    sizes = saved(members.groupBy("grp").count().where(F.col("count") > size), "large-groups")
    if sizes.isEmpty():
        return _edges(members.withColumns({"left": F.lit(0), "right": F.lit(0), "block": F.lit(0)}), linked, linked_pairs)
    small = members.join(sizes.select("grp"), "grp", "left_anti").withColumns({"left": F.lit(0), "right": F.lit(0), "block": F.lit(0)})

    # The hub goes first in every block.
    hubs = members.join(sizes, "grp").groupBy("grp", "count").agg(F.min_by(F.struct(*members.columns), "id").alias("hub"))
    hubs = saved(hubs.withColumn("n_blocks", F.ceil(F.col("count") / size).cast("int")), "hubs")
    number = F.expr("cast(pmod(xxhash64(id), n_blocks) as int)")
    dealt = members.join(hubs.select("grp", "n_blocks", F.col("hub.id").alias("hub_id")), "grp").where("id <> hub_id")
    dealt = dealt.select(*members.columns, number.alias("left"), F.lit(1).alias("block"))
    copies = hubs.select("hub.*", F.explode(F.expr("sequence(0, n_blocks - 1)")).alias("left"), F.lit(0).alias("block"))
    near = saved(_edges(dealt.unionByName(copies).withColumn("right", F.col("left")), linked, open_members=True), "near-hub")
    found = _edges(small, linked, linked_pairs).union(near.where("grp is null").select("a", "b"))
    left = near.where("grp is not null").select("grp", F.col("a").alias("id"))
    return found.union(_edges(_open_pairs(members, left, size), linked)) if not left.isEmpty() else found


def _open_pairs(members: DataFrame, left: DataFrame, size: int) -> DataFrame:
    """Pairs of blocks in which members that are still open meet all others of their group.

    Open members lie in blocks of their own, which come first, so two blocks of settled
    members never meet.
    """
    held = members.groupBy("grp").count().join(left.groupBy("grp").agg(F.count("*").alias("open")), "grp")
    counts = [F.ceil(column / size).cast("int").alias(name) for column, name in ((F.col("open"), "n_open"), (F.col("count") - F.col("open"), "n_settled"))]
    marked = members.join(held.select("grp", *counts), "grp").join(left.withColumn("is_open", F.lit(True)), ["grp", "id"], "left")
    number = "if(is_open, pmod(xxhash64(id), n_open), n_open + pmod(xxhash64(id), greatest(n_settled, 1)))"
    others = "sequence(0, if(is_open, n_open + n_settled, n_open) - 1)"
    dealt = marked.withColumn("is_open", F.coalesce("is_open", F.lit(False))).withColumn("block", F.expr(f"cast({number} as int)"))
    dealt = dealt.select(*members.columns, "block", F.explode(F.expr(others)).alias("other"))
    return dealt.select(*members.columns, "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))


def _edges(
    placed: DataFrame, linked: Callable[[pa.Table], np.ndarray], linked_pairs: Callable[[pa.Table, pa.Table], np.ndarray] | None = None, open_members: bool = False
) -> DataFrame:
    """Edges within each (grp, left, right).

    With ``open_members``, block 0 holds the hub alone, and each member that isn't connected
    with it gives a row of its own too: its ``grp`` and its id as ``a``.
    """

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in _whole_groups(batches):
            sizes, found, still = np.diff(cuts), [], []
            if linked_pairs and (sizes == 2).any():
                at = cuts[:-1][sizes == 2]
                a, b = rows.take(at), rows.take(at + 1)
                ids = np.sort([a["id"].to_numpy(), b["id"].to_numpy()], axis=0).T
                found.append(ids[linked_pairs(a, b) & (ids[:, 0] != ids[:, 1])])
            for start, n in zip(cuts, sizes):
                if n > (2 if linked_pairs else 1):
                    group = rows.slice(start, n)
                    found.append(_group_edges(group, linked))
                    if open_members:
                        still.append(_not_connected(group, found[-1]))
            if found:
                pairs = np.concatenate(found)
                groups = [None] * len(pairs)
                if still:
                    rest = np.concatenate(still)
                    pairs, groups = np.concatenate([pairs, rest[:, [1, 1]]]), groups + rest[:, 0].tolist()
                columns = [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(groups, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns[: 3 if open_members else 2], ["a", "b", "grp"][: 3 if open_members else 2])

    place = ["grp", "left", "right"]
    return map_rows(placed.repartition(*place).sortWithinPartitions(*place), edges, EDGES + (", grp long" if open_members else ""))


def _group_edges(group: pa.Table, linked: Callable[[pa.Table], np.ndarray]) -> np.ndarray:
    """Edges that connect the linked members of one block, or those of two blocks with each other."""
    links, block, ids = linked(group), group["block"].to_numpy(), group["id"].to_numpy()
    if group["left"][0] == group["right"][0]:
        return _forest(ids, links)
    # What is linked within a block is connected already, so one edge for each two such sets will do.
    a, b = np.nonzero(links & (block[:, None] < block[None, :]))
    inside = _forest(np.arange(len(ids)), links & (block[:, None] == block[None, :]))
    first = np.arange(len(ids))
    first[inside[:, 1]] = inside[:, 0]
    _, kept = np.unique(np.stack([first[a], first[b]]), axis=1, return_index=True)
    pairs = np.sort(np.stack([ids[a[kept]], ids[b[kept]]], axis=1), axis=1)
    return pairs[pairs[:, 0] != pairs[:, 1]]


def _not_connected(group: pa.Table, edges: np.ndarray) -> np.ndarray:
    """(grp, id) of the members that the edges don't connect with the member of block 0."""
    ids, hub = group["id"].to_numpy(), group["id"].to_numpy()[group["block"].to_numpy() == 0][0]
    top = edges[(edges == hub).any(axis=1), 0]  # every connected set is a star around its smallest id
    near = np.concatenate([[hub], edges[np.isin(edges[:, 0], top)].ravel()])
    rest = np.unique(ids[~np.isin(ids, near)])
    return np.stack([np.full(len(rest), group["grp"][0].as_py()), rest], axis=1)


def with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Each batch, and whether it is the last one."""
    before = None
    for batch in batches:
        if before is not None:
            yield False, before
        before = batch
    if before is not None:
        yield True, before


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows with the places where each (grp, left, right) starts, and the end of the last one."""
    rest: list[pa.Table] = []
    for last, batch in with_last(batches):
        rows = pa.concat_tables([*rest, pa.Table.from_batches([batch])])
        if not rows.num_rows:
            continue
        place = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("grp", "left", "right")])
        cuts = np.concatenate([[0], np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1, [rows.num_rows]])
        if not last:  # the last group may go on
            rest, cuts = [rows.slice(cuts[-2])], cuts[:-1]
        if len(cuts) > 1:
            yield rows, cuts


def _forest(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """For each connected set of members, edges from its smallest id to the others."""
    if len(ids) == 2:
        return np.sort(ids)[None, :] if links[0, 1] and ids[0] != ids[1] else np.zeros((0, 2), dtype=np.int64)
    waiting = links.any(axis=1)
    out = []
    while waiting.any():
        reached = np.zeros(len(ids), dtype=bool)
        reached[np.flatnonzero(waiting)[0]] = True
        edge = reached.copy()
        while edge.any():
            edge = links[edge].any(axis=0) & ~reached
            reached |= edge
        waiting &= ~reached
        found = np.unique(ids[reached])
        out.append(np.stack([np.full(len(found) - 1, found[0]), found[1:]], axis=1))
    return np.concatenate(out) if out else np.zeros((0, 2), dtype=np.int64)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: ``id`` and the smallest id it reaches.

    Every node is tied to the smallest node around it, from its larger and then
    from its smaller neighbours, until each component is a star.  Each round is
    a written table, so a lost executor costs no earlier round.  Nodes without an
    edge to another node are not listed.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        tied = edges.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = saved(tied.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = now

"""Place documents in shards through a weighted tree of regions, racks and shards.

At each level a document draws a hashed number for every child and goes to the
child with the best draw for its weight. A child's draw depends on nothing but
the document, the child's name and its weight, so changing weights moves rows
only into or out of the subtrees whose weights changed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import with_place


@dataclass(frozen=True)
class Node:
    """A region, a rack, or a shard (a node without children)."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    shard_weight: float = 1.0

    @property
    def weight(self) -> float:
        """Of a shard its own, else the sum over its children."""
        return sum(c.weight for c in self.children) if self.children else self.shard_weight

    def shards(self) -> int:
        """How many shards lie below."""
        return sum(c.shards() for c in self.children) if self.children else 1


def region_tree(regions: int, racks: int, shards: int) -> Node:
    """``regions`` with ``racks`` each, and ``shards`` of weight 1 in every rack."""
    return Node("", tuple(
        Node(f"{i}", tuple(
            Node(f"{i}/{j}", tuple(
                Node(f"{i}/{j}/{k}", shard=(i * racks + j) * shards + k) for k in range(shards)
            )) for j in range(racks)
        )) for i in range(regions)
    ))


def with_new_region(tree: Node, weight: float = 1.0) -> Node:
    """``tree`` with one more shard, in a rack and region of its own.

    No other subtree's weight changes, so rows move only into the new shard.
    """
    i = len(tree.children)
    shard = Node(f"{i}/0/0", shard=tree.shards(), shard_weight=weight)
    return replace(tree, children=(*tree.children, Node(f"{i}", (Node(f"{i}/0", (shard,)),))))


def _draw(key: Column, node: Node) -> Column:
    """An exponential waiting time at the rate of the node's weight: the shortest wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11) + 0.5) / float(2**53)
    return -F.log(uniform) / F.lit(float(node.weight))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that ``key`` reaches from the root; a null key has a place too.

    Subtrees and shards of weight 0 get nothing.
    """
    live = [c for c in tree.children if c.weight > 0]
    if not tree.children:
        return F.lit(tree.shard)
    if len(live) == 1:
        return shard_of(key, live[0])
    best = F.least(*(F.struct(_draw(key, c).alias("wait"), F.lit(i).alias("child")) for i, c in enumerate(live)))
    if all(not c.children for c in live):
        return F.element_at(F.array(*(F.lit(c.shard) for c in live)), best["child"] + 1)
    below = F.transform(F.array(best["child"]), lambda won: _chosen(key, live, won))
    return below[0]


def _chosen(key: Column, live: list[Node], won: Column) -> Column:
    out = F.when(won == 0, shard_of(key, live[0]))
    for i, child in enumerate(live[1:], 1):
        out = out.when(won == i, shard_of(key, child))
    return out


def place_documents(documents: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """Shard and slot of every document (doc_id, text).

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``key``: only doc_id and the tree decide), shard, slot (0, 1, 2, ...
    within the shard) and grown_shard (the shard in the tree ``grown``). A
    null text counts as empty. Rows with equal ids, or none, share a shard
    and get slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).cast("int").alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None)).cast("int").alias("grown_shard"),
    )
    return with_place(placed, "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )

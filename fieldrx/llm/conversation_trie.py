"""Prefix trie of conversations, with totals over every subtree.

Conversations that begin with the same turns share a path from the root, so the
trie shows where they part and how much text a shared prefix saves. A node is
one distinct sequence of first turns. Totals over subtrees come from parallel
tree contraction: each round rakes all leaves into their parents and splices
about a quarter of the nodes that have a single child out of their chains. A
tree of any depth is gone after a logarithmic number of rounds; the spliced
nodes then get their totals back in reverse order.

No step gathers a conversation, a node's members or its children in one task:
turns are numbered over a global sort, prefixes are hashed in blocks of turns,
and members are hashed as a stream of short pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrx.llm.tables import join_groups, staged

BLOCK = 64
ROOT = hashlib.sha256(b"").digest()
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def _hash(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def digest_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, digest, text_bytes`` of turns that have ``role`` and ``text``; null counts as empty.

    The digest covers role and text, and the role's length keeps the two apart.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id",
        "turn",
        _hash(F.octet_length(role).cast("string").cast("binary"), F.lit(b":"), role.cast("binary"), text.cast("binary")).alias("digest"),
        F.octet_length(text).cast("long").alias("text_bytes"),
    )


def number_turns(digested: DataFrame) -> DataFrame:
    """Add ``position`` of a turn in its conversation, from 0, and the conversation's ``n_turns``.

    Null turns come first; equal ones are ordered by digest. The whole table is
    sorted by range, so one conversation may span many tasks, and only counts
    per conversation and range are added up.
    """
    order = ["conv_id", "turn", "digest"]
    placed = staged(
        digested.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()),
        "sorted-turns",
    ).withColumn("_range", F.shiftright("_at", 33))
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        placed.groupBy("conv_id", "_range")
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .withColumn("n_turns", F.sum("_rows").over(conversation))
    )
    return placed.join(ranges, ["conv_id", "_range"]).select(
        *digested.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias("position"), "n_turns"
    )


def prefix_keys(numbered: DataFrame) -> DataFrame:
    """Add ``key`` of the turns up to each one and ``parent``, the key of those before it.

    Turns are hashed one after the other within blocks of ``BLOCK``. The blocks
    are hashed the same way, as if each were a turn, so a long conversation
    takes a few levels of small groups instead of one long chain.
    """
    kept = [c for c in numbered.columns if c not in ("conv_id", "position", "digest")]
    chain = F.aggregate(
        "turns",
        F.array(F.lit(ROOT)),
        lambda keys, turn: F.concat(keys, F.array(_hash(F.element_at(keys, -1), turn["digest"]))),
    )
    blocks = (
        numbered.groupBy("conv_id", F.floor(F.col("position") / BLOCK).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "digest", *kept))).alias("turns"))
        .withColumn("chain", chain)
    )
    longest = numbered.agg(F.max("position")).first()[0] or 0
    if longest < BLOCK - 1:
        keys, before = F.slice("chain", 2, F.size("turns")), F.lit(ROOT)
    else:
        blocks = staged(blocks, "turn-blocks")
        upper = prefix_keys(
            blocks.select("conv_id", F.col("block").alias("position"), F.element_at("chain", -1).alias("digest"))
        ).select("conv_id", F.col("position").alias("block"), F.col("key").alias("block_key"), F.col("parent").alias("before"))
        blocks, before = blocks.join(upper, ["conv_id", "block"]), F.col("before")
        keys = F.transform(
            F.slice("chain", 2, F.size("turns")),
            lambda key, i: F.when(i == BLOCK - 1, F.col("block_key")).when(F.col("block") == 0, key).otherwise(_hash(before, key)),
        )
    return (
        blocks.withColumn("keys", keys)
        .withColumn("parents", F.concat(F.array(before), F.slice("keys", 1, F.size("keys") - 1)))
        .select("conv_id", F.explode(F.arrays_zip("turns", "keys", "parents")).alias("z"))
        .select("conv_id", "z.turns.*", F.col("z.keys").alias("key"), F.col("z.parents").alias("parent"))
    )


def member_hashes(members: DataFrame) -> DataFrame:
    """SHA-256 of each key's ``conv_id`` values, ascending and joined by commas: ``key, ends_sha256``.

    Ids are sorted by range and joined to pieces of at most one Arrow batch;
    the pieces of a key then pass through one running hash. Neither step holds
    all ids of a key.
    """

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["conv_id"].astype(str).groupby(batch["key"], sort=False)
            first = batch.groupby("key", sort=False)["conv_id"].first()
            yield pd.DataFrame({"key": first.index, "first_id": first.values, "ids": ids.agg(",".join).values})

    def hash_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, running = None, None
        for batch in batches:
            done = []
            for piece in batch.itertuples():
                if piece.key == key:
                    running.update(b",")
                else:
                    if key is not None:
                        done.append((key, running.hexdigest()))
                    key, running = piece.key, hashlib.sha256()
                running.update(piece.ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(key, running.hexdigest())], columns=["key", "ends_sha256"])

    id_type = members.schema["conv_id"].dataType.simpleString()
    pieces = (
        members.select("key", "conv_id")
        .repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
        .mapInPandas(join_ids, f"key binary, first_id {id_type}, ids string")
    )
    return (
        pieces.repartition("key").sortWithinPartitions("key", "first_id").mapInPandas(hash_pieces, "key binary, ends_sha256 string")
    )


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum each of ``values`` over every node's subtree, the node included: ``node, *values``.

    ``tree`` has a unique ``node``, its ``parent`` (null for a root) and long
    values. A live node holds ``v``, the sum over itself and what was raked
    into it, and ``up_v``, the sum of the nodes spliced out between it and its
    parent. Per round, a single-child node leaves its chain if its own coin
    shows heads and its parent's tails, so two neighbours never leave together.
    """
    rounds: list[DataFrame] = []
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_live"), F.min("node").alias("child")
    )
    live = tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(f"up_{v}") for v in values]).join(
        children, "node", "left"
    ).withColumn("n_live", F.coalesce("n_live", F.lit(0)))
    live = staged(live, "live-nodes")
    while not live.isEmpty():
        coin = [F.pmod(F.xxhash64(c, F.lit(len(rounds))), F.lit(2)) for c in ("node", "parent")]
        leaves_chain = F.col("parent").isNotNull() & (F.col("n_live") == 1) & (coin[0] == 1) & (coin[1] == 0)
        spliced = live.where(leaves_chain).select(
            F.col("child").alias("node"),
            F.col("node").alias("spliced"),
            F.col("parent").alias("grandparent"),
            *[F.col(v).alias(f"own_{v}") for v in values],
            *[F.col(f"up_{v}").alias(f"over_{v}") for v in values],
        )
        met = live.where(~F.coalesce(leaves_chain, F.lit(False))).join(spliced, "node", "left")
        met = staged(
            met.select(
                "node",
                F.coalesce("grandparent", "parent").alias("parent"),
                "n_live",
                "spliced",
                *values,
                *[(F.col(f"own_{v}") + F.col(f"up_{v}")).alias(f"between_{v}") for v in values],
                *[
                    (F.col(f"up_{v}") + F.coalesce(F.col(f"own_{v}") + F.col(f"over_{v}"), F.lit(0))).alias(f"up_{v}")
                    for v in values
                ],
            ),
            "contracted",
        )
        rounds.append(met)
        leaf = F.col("n_live") == 0
        raked = met.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.when(~leaf, 1)).alias("n_live"),
            F.min(F.when(~leaf, F.col("node"))).alias("child"),
            *[F.coalesce(F.sum(F.when(leaf, F.col(v) + F.col(f"up_{v}"))), F.lit(0)).alias(f"raked_{v}") for v in values],
        )
        live = staged(
            met.where(~leaf).select("node", "parent", *values, *[f"up_{v}" for v in values]).join(raked, "node").select(
                "node",
                "parent",
                *[(F.col(v) + F.col(f"raked_{v}")).alias(v) for v in values],
                *[f"up_{v}" for v in values],
                "n_live",
                "child",
            ),
            "live-nodes",
        )
    known = tree.select("node", *values).limit(0)
    for met in reversed(rounds):
        known = known.unionByName(met.where("n_live = 0").select("node", *values))
        below = known.select(F.col("node").alias("child"), *[F.col(v).alias(f"below_{v}") for v in values])
        regained = met.where("spliced is not null").select(
            F.col("spliced").alias("node"), F.col("node").alias("child"), *[f"between_{v}" for v in values]
        ).join(below, "child")
        known = known.unionByName(
            staged(regained.select("node", *[(F.col(f"between_{v}") + F.col(f"below_{v}")).alias(v) for v in values]), "regained")
        )
    return known


def trie_of_digests(digested: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of turns that have ``conv_id, turn, digest, text_bytes``: one row per node.

    ``conversations`` may name further ``conv_id`` values that have no turns;
    they end at the root. Rows without a ``conv_id`` belong to no conversation
    and are left out. Without conversations there is no node. The turn that
    leads to a node is number ``depth`` of conversation ``conv_id``.
    """
    numbered = staged(number_turns(digested.where("conv_id is not null")), "numbered-turns")
    started = numbered.where("position = 0").select("conv_id", "n_turns")
    if conversations is not None:
        named = conversations.select("conv_id").where("conv_id is not null").distinct()
        started = started.join(named, "conv_id", "full").select("conv_id", F.coalesce("n_turns", F.lit(0)).alias("n_turns"))
    root = started.select(
        F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("parent"), "conv_id",
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("text_bytes"), "n_turns",
    )
    steps = staged(
        prefix_keys(numbered.drop("turn")).select(
            "key", "parent", "conv_id", (F.col("position") + 1).alias("depth"), "text_bytes", "n_turns"
        ).unionByName(root),
        "trie-steps",
    )
    nodes = staged(
        steps.groupBy("key").agg(
            F.min("parent").alias("parent"),
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.count("*").alias("n_convs"),
            F.min("text_bytes").alias("text_bytes"),
        ).withColumn("node", F.monotonically_increasing_id()),
        "trie-nodes",
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    ends = member_hashes(steps.where("depth = n_turns"))
    nodes = staged(
        nodes.join(children, "key", "left").join(ends, "key", "left").fillna({"n_children": 0, "ends_sha256": NO_MEMBERS}),
        "trie-nodes",
    )
    parents = nodes.where("n_children > 0").select(
        F.col("key").alias("parent"), "n_children", F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id")
    ).withColumnRenamed("n_children", "n_siblings")
    linked = staged(
        join_groups(nodes, parents, "parent", "n_siblings", F.xxhash64("node")).drop("key", "parent", "n_siblings"), "linked-nodes"
    )
    totals = subtree_totals(
        linked.select(
            "node",
            F.col("parent_node").alias("parent"),
            (F.col("n_children") == 0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("text_bytes")).alias("saved_bytes"),
        ),
        ["n_leaves", "saved_bytes"],
    )
    return linked.join(totals, "node").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of turns that have ``conv_id, turn, role, text``; see ``trie_of_digests``."""
    return trie_of_digests(digest_turns(turns), conversations)

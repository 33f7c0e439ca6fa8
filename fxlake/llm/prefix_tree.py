"""The tree of conversation prefixes, built from bitsets of conversations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.storage import stored

# Turns and conversations of a shard.  Its bitsets have one bit per conversation.
SHARD_TURNS = 20_000
SHARD_CONVERSATIONS = 4_096
ROOT = bytes(16)


def shard_tree(turns: list[list[bytes]]) -> Iterator[tuple[int, int, int, int]]:
    """The prefixes of some conversations, depth first: ``depth, parent, members, ended``.

    ``turns`` holds the digest of every turn.  An index gives, for each position and turn,
    the bitset of conversations that have it there.  The children of a prefix are what is
    left when its bitset is intersected with these.  ``parent`` is the number of the prefix
    one turn shorter, -1 at the root; ``ended`` are the members without further turns.
    """
    index: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for number, own in enumerate(turns):
        bit = 1 << number
        ended[len(own)] = ended.get(len(own), 0) | bit
        for place in enumerate(own):
            index[place] = index.get(place, 0) | bit
    waiting, number = [(0, -1, (1 << len(turns)) - 1)], 0
    while waiting:
        depth, parent, members = waiting.pop()
        over = members & ended.get(depth, 0)
        yield depth, parent, members, over
        rest, children = members ^ over, []
        while rest:
            first = (rest & -rest).bit_length() - 1
            child = rest & index[depth, turns[first][depth]]
            rest ^= child
            children.append((depth + 1, number, child))
        waiting.extend(reversed(children))
        number += 1


def _bits(bitset: int) -> list[int]:
    found = []
    while bitset:
        lowest = bitset & -bitset
        found.append(lowest.bit_length() - 1)
        bitset ^= lowest
    return found


def _shard_rows(ids: list, turns: list[list[bytes]], sizes: dict[bytes, int], id_type: pa.DataType) -> pa.RecordBatch:
    nodes = list(shard_tree(turns))
    parents, paths, size, last = [n[1] for n in nodes], [], [], list(range(1, len(nodes) + 1))
    firsts = [(members & -members).bit_length() - 1 for _, _, members, _ in nodes]
    for (depth, parent, _, _), first in zip(nodes, firsts):
        turn = turns[first][depth - 1] if depth else b""
        paths.append(hashlib.md5(paths[parent] + turn).digest() if depth else ROOT)
        size.append(sizes.get(turn, 0))
    for number in range(len(nodes) - 1, 0, -1):
        last[parents[number]] = max(last[parents[number]], last[number])
    columns = {
        "shard": pa.array([ids[0]] * len(nodes), id_type),
        "number": pa.array(range(len(nodes)), pa.int64()),
        "parent": pa.array(parents, pa.int64()),
        "last": pa.array(last, pa.int64()),
        "depth": pa.array([n[0] for n in nodes], pa.int64()),
        "node": pa.array(paths, pa.binary()),
        "parent_node": pa.array([paths[p] if p >= 0 else None for p in parents], pa.binary()),
        "bytes": pa.array(size, pa.int64()),
        "members": pa.array([n[2].bit_count() for n in nodes], pa.int64()),
        "first_id": pa.array([ids[f] for f in firsts], id_type),
        "ended": pa.array([[ids[i] for i in _bits(n[3])] for n in nodes], pa.list_(id_type)),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees of neighbouring conversations, for rows in order of conversation and turn."""
    ids, turns, sizes, held = [], [], {}, 0
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("id", "digest", "bytes"))
        for id_, digest, size in zip(*columns):
            if not ids or ids[-1] != id_:
                if held >= SHARD_TURNS or len(ids) >= SHARD_CONVERSATIONS:
                    yield _shard_rows(ids, turns, sizes, batch.schema.field("id").type)
                    ids, turns, sizes, held = [], [], {}, 0
                ids.append(id_)
                turns.append([])
            if digest is not None:
                turns[-1].append(digest)
                sizes[digest] = size
                held += 1
        id_type = batch.schema.field("id").type
    if ids:
        yield _shard_rows(ids, turns, sizes, id_type)


def _subtrees(shard: pd.DataFrame) -> pd.DataFrame:
    """Sums over the subtrees of one shard.  A node counts only in the shard that holds its
    smallest member, which holds all its ancestors too."""
    shard = shard.sort_values("number", ignore_index=True)
    own = (shard.first_id == shard.conv_id).to_numpy()
    last = shard["last"].to_numpy()
    sums = {}
    for name, value in (("n_leaves", shard.n_children == 0), ("saved", (shard.n_convs - 1) * shard["bytes"])):
        total = np.concatenate([[0], np.cumsum(np.where(own, value, 0))])
        sums[name] = total[last] - total[:-1]
    above = shard.conv_id.to_numpy()[shard.parent.to_numpy()]
    return pd.DataFrame({"node": shard.node, "own": own, "above": above, **sums})[own | (sums["n_leaves"] > 0) | (sums["saved"] > 0)]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every distinct sequence of first turns, and which conversations end there.

    ``turns`` has ``conv_id, turn, role, text``; a conversation is ordered by ``turn``, nulls
    first, and turns are equal if role and text are.  ``conversations`` may list further
    ``conv_id``, for those without a turn.  Returns two tables:

    * nodes: ``node`` (a digest of the sequence), ``conv_id`` (the smallest conversation that
      starts with it), ``depth``, ``parent_conv_id`` (null at the root), ``n_convs``,
      ``n_children``, ``n_leaves`` in the subtree, and ``saved_bytes``: the bytes of text that
      a model need not read again when conversations share the prefixes of the subtree.
    * ends: ``node, shard, conv_ids``, the conversations that have no further turn.  A node's
      lists hold ascending ids, and follow one another in order of ``shard``.

    Conversations are dealt out in ranges of ids and cut into shards of bounded size; only
    a single conversation must fit into a task.  A first turn or a whole conversation that
    very many share is one row per shard.

    A null role or text is an empty one.  Rows with a null ``conv_id`` are left out.  Turns
    with equal numbers are ordered by a digest of role and text; repeated rows are repeated
    turns.  Without any conversation there are no nodes.  Other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").alias("id"), "turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").alias("id")).distinct(), allowMissingColumns=True)
    kind = dict(rows.dtypes)["id"]
    shards = stored(
        rows.where("id is not null")
        .repartitionByRange("id")
        .sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "digest")
        .mapInArrow(
            _shards,
            f"shard {kind}, number bigint, parent bigint, last bigint, depth bigint, node binary, parent_node binary, "
            f"bytes bigint, members bigint, first_id {kind}, ended array<{kind}>",
        ),
        "shard-trees",
    )
    nodes = shards.groupBy("node", "parent_node", "depth").agg(F.sum("members").alias("n_convs"), F.min("first_id").alias("conv_id"))
    nodes = stored(nodes, "nodes")
    children = nodes.groupBy(F.col("parent_node").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").select(
        "node", "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children")
    )
    joined = shards.select("shard", "number", "parent", "last", "node", "bytes", "first_id").join(nodes.drop("depth"), "node")
    sums = (
        joined.groupBy("shard")
        .applyInPandas(_subtrees, f"node binary, own boolean, above {kind}, n_leaves bigint, saved bigint")
        .groupBy("node")
        .agg(F.max(F.when(F.col("own"), F.col("above"))).alias("above"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))
    )
    found = nodes.join(sums, "node").select(
        "node", "conv_id", "depth", F.when(F.col("depth") > 0, F.col("above")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_bytes"
    )
    ends = shards.where(F.size("ended") > 0).select("node", "shard", F.col("ended").alias("conv_ids"))
    return found, ends


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, running, done = None, None, []

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "digest"])

    for batch in batches:
        for next_node, conv_ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids").to_pylist()):
            if next_node == node:
                running.update(b",")
            else:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = next_node, hashlib.sha256()
            running.update(",".join(map(str, conv_ids)).encode())
        yield finished()
        done.clear()
    if running:
        done.append((node, running.hexdigest()))
        yield finished()


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node, digest``: the SHA-256 of each node's conversation ids in decimals, ascending and
    joined by commas.  The lists of a node are hashed one after the other, never gathered."""
    in_order = ends.repartition("node").sortWithinPartitions("node", "shard").select("node", "conv_ids")
    return in_order.mapInArrow(_digests, "node binary, digest string")

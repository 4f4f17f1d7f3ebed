"""The trie of conversations' beginnings, and what a prefix cache would save on each.

A node stands for one or more conversations that begin with the same turns; it is named by its
depth and the smallest id among them. Sums over everything below a node come from a centroid
decomposition, so that neither long chains nor wide branchings make much work:

1. In each component, the centroid is the deepest node with half of the component's weight at or
   below it. The sum of that part is added to every node from the centroid up to the top.
2. The centroid is taken out. What hung below it and what is left above are components of at most
   half the weight, and are treated alike.
3. Spark does this for all large components at the same time. Those of at most NODES_AT_ONCE
   nodes are finished by the same method within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from rentlens.llm.rows import map_rows

#: The most nodes of a component that one task finishes.
NODES_AT_ONCE = 512
#: Neighbouring ids that are joined before the ids of one node meet.
IDS_AT_ONCE = 1024


def _prefixes(turns: DataFrame, conv_col: str) -> DataFrame:
    """One row per turn: conv, depth, length, n_bytes, and a key of 128 bits for all turns so far.

    The key adds up hashes of each turn with its place, so that one running sum gives all prefixes."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), "turn", role.alias("role"), F.octet_length(text).cast("long").alias("n_bytes"),
        *(F.xxhash64(F.lit(seed), role, text).alias(f"text{seed}") for seed in (0, 1)))
    by_conv = Window.partitionBy("conv")
    ordered = by_conv.orderBy(F.asc_nulls_first("turn"), "role", "text0", "text1")
    rows = rows.withColumns({"depth": F.row_number().over(ordered).cast("long"),
                             "length": F.count(F.lit(1)).over(by_conv)})
    so_far = by_conv.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)

    def key(seed: int) -> Column:
        mixed = F.xxhash64("depth", F.col(f"text{seed}"))
        high, low = F.shiftrightunsigned(mixed, 32), mixed.bitwiseAND(F.lit(0xFFFFFFFF))
        return F.shiftleft(F.sum(high).over(so_far), 32).bitwiseXOR(F.sum(low).over(so_far))

    return rows.select("conv", "depth", "length", "n_bytes", key(0).alias("key0"), key(1).alias("key1"))


def locate(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The node of every turn of every conversation, written out.

    Returns conv, depth, length (turns of conv), node (smallest id that begins alike), parent (the node
    above, NULL at depth 1), following (the next node of conv), and of the node n_convs, n_bytes (of its
    last text) and weight (turns at or below it)."""
    rows, key = _prefixes(turns, conv_col), ["depth", "key0", "key1"]
    # Written out, so that the join may split nodes that very many conversations pass.
    nodes = rows.groupBy(*key).agg(
        F.min("conv").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.first("n_bytes").alias("n_bytes"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")).checkpoint()
    ordered = Window.partitionBy("conv").orderBy("depth")
    return rows.drop("n_bytes").join(nodes, key).drop("key0", "key1").withColumns({
        "parent": F.lag("node").over(ordered), "following": F.lead("node").over(ordered)}).checkpoint()


def subtree_sums(parents: list[int], values: list[tuple]) -> list[tuple]:
    """For each node of one tree, the sums of values at or below it, by centroid decomposition.

    parents has each node's parent, which stands before it; that of the first is ignored."""
    width = range(len(values[0]))
    sums = [[0] * len(width) for _ in values]
    components = [list(range(len(parents)))]
    while components:
        nodes = components.pop()
        size = dict.fromkeys(nodes, 1)
        for node in reversed(nodes[1:]):
            size[parents[node]] += size[node]
        centroid = max(node for node in nodes if 2 * size[node] >= len(nodes))
        pieces, branch = {}, {centroid: centroid}
        for node in nodes:
            if node != centroid:
                above = branch.get(parents[node]) if node != nodes[0] else None
                branch[node] = node if above == centroid else above
                pieces.setdefault(branch[node], []).append(node)
        below = [node for node in nodes if branch[node] is not None]
        total = [sum(values[node][i] for node in below) for i in width]
        node = centroid
        while True:
            for i in width:
                sums[node][i] += total[i]
            if node == nodes[0]:
                break
            node = parents[node]
        components += pieces.values()
    return [tuple(total) for total in sums]


def _split_large(state: DataFrame, paths: DataFrame, most: int) -> DataFrame | None:
    """One round for all components of more than `most` nodes; None if there are none."""
    top = ["top", "top_depth"]
    large = state.groupBy(*top).agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("total")).where(
        F.col("n") > most).checkpoint()
    if large.isEmpty():
        return None
    centroids = state.join(large, top).where("2 * weight >= total").groupBy(*top).agg(
        F.max_by(F.struct("node", "depth", "weight"), "depth").alias("centroid")).select(
        *top, F.col("centroid.node").alias("c_node"), F.col("centroid.depth").alias("c_depth"),
        F.col("centroid.weight").alias("c_weight")).checkpoint()
    # A node is at or below the centroid if a conversation through it passes the centroid.
    passing = paths.select(F.col("conv").alias("node"), F.col("depth").alias("c_depth"), F.col("node").alias("c_node"),
                           "following", F.lit(True).alias("passes"))
    placed = state.join(centroids, top, "left").join(passing, ["node", "c_depth", "c_node"], "left").withColumn(
        "below", F.expr("passes IS NOT NULL AND depth >= c_depth"))
    sums = placed.where("below").groupBy("c_node", "c_depth", "c_weight", "top_depth").agg(
        F.sum("leaves").alias("c_leaves"), F.sum("saved").alias("c_saved"))
    upward = paths.select("conv", "depth", "node").join(
        sums, (F.col("conv") == F.col("c_node")) & F.col("depth").between(F.col("top_depth"), F.col("c_depth"))).select(
        "node", "depth", "c_leaves", "c_saved", F.col("c_weight").alias("gone"))
    inner = F.expr("below AND depth > c_depth")
    at_centroid = F.expr("below AND depth = c_depth")

    def added(more: str, own: str, total: str) -> Column:
        """The centroid becomes a component of its own, so its sum must not count its own value twice."""
        return F.col(more) + F.coalesce(total, F.lit(0)) - F.when(at_centroid, F.col(own)).otherwise(0)

    return placed.join(upward, ["node", "depth"], "left").select(
        "node", "depth", "parent", "n_convs", "leaves", "saved",
        (F.col("weight") - F.coalesce("gone", F.lit(0))).alias("weight"),
        added("more_leaves", "leaves", "c_leaves").alias("more_leaves"),
        added("more_saved", "saved", "c_saved").alias("more_saved"),
        F.when(inner, F.col("following")).when(at_centroid, F.col("node")).otherwise(F.col("top")).alias("top"),
        F.when(inner, F.col("c_depth") + 1).when(at_centroid, F.col("depth")).otherwise(F.col("top_depth")).alias("top_depth"),
    ).checkpoint()


def _finish_small(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Add the sums within each component; rows come by component, from the top down."""
    for _, group in groupby(rows, key=lambda row: row[:2]):
        nodes = [row[2:] for row in group]
        place = {node[:2]: i for i, node in enumerate(nodes)}
        parents = [place.get((parent, depth - 1), -1) for _, depth, parent, *_ in nodes]
        sums = subtree_sums(parents, [node[4:6] for node in nodes])
        for (node, depth, parent, n_convs, _, _, leaves, saved), (own_leaves, own_saved) in zip(nodes, sums):
            yield node, depth, parent, n_convs, leaves + own_leaves, saved + own_saved


def prefix_trie(located: DataFrame, conversations: DataFrame, conv_col: str = "conv_id",
                most: int = NODES_AT_ONCE) -> DataFrame:
    """Every node of the trie with what is at or below it.

    located is the result of locate; conversations has the ids of all conversations, also those
    without turns. Returns conv_id (the smallest that passes the node), depth, parent_conv_id (NULL for
    the root, at depth 0), n_convs, n_children, n_leaves and saved_tokens: the bytes of text that need
    not be read again if each node is read once. Turns are taken by number, those without one first,
    equal numbers by role; NULL roles and texts are empty; turns without a conversation's id are left out.
    """
    nodes = located.where("conv = node")
    # Conversations that begin no node of their own repeat the path of another one.
    paths = located.join(nodes.select("conv").distinct().checkpoint(), "conv", "left_semi").select(
        "conv", "depth", "node", "following").checkpoint()
    state = nodes.join(paths.where("depth = 1").select("conv", F.col("node").alias("top")), "conv").select(
        "node", "depth", "parent", "n_convs", (F.col("weight") == F.col("n_convs")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), "weight", F.lit(0).cast("long").alias("more_leaves"),
        F.lit(0).cast("long").alias("more_saved"), "top", F.lit(1).cast("long").alias("top_depth")).checkpoint()
    children = state.where("depth > 1").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))

    while (smaller := _split_large(state, paths, most)) is not None:
        state = smaller
    id_type = state.schema["node"].dataType
    result = T.StructType([T.StructField("node", id_type), T.StructField("depth", T.LongType()),
                           T.StructField("parent", id_type), *(T.StructField(name, T.LongType()) for name in (
                               "n_convs", "n_leaves", "saved_tokens"))])
    summed = map_rows(state.select("top", "top_depth", "node", "depth", "parent", "n_convs", "leaves", "saved",
                                   "more_leaves", "more_saved").repartition("top", "top_depth")
                      .sortWithinPartitions("top", "top_depth", "depth"), _finish_small, result)
    smallest = F.lit(_first(conversations, conv_col)).cast(id_type)
    below = summed.join(children, ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", F.coalesce("parent", smallest).alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")
    everything = conversations.agg(F.count_distinct(conv_col).alias("n_convs"))
    return below.unionByName(_root(everything, state, smallest))


def _first(conversations: DataFrame, conv_col: str):
    return conversations.agg(F.min(conv_col)).first()[0]


def _root(everything: DataFrame, state: DataFrame, smallest: Column) -> DataFrame:
    """The root's row, from the number of conversations and the nodes; none without conversations."""
    total = lambda column: F.sum(column).cast("long")
    parts = everything.select("n_convs", *(F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    return parts.unionByName(state.agg(
        F.lit(0).cast("long").alias("n_convs"), F.count_if(F.col("depth") == 1).alias("n_children"),
        total("leaves").alias("n_leaves"), total("saved").alias("saved_tokens"))).agg(
        F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens")).where("n_convs > 0").select(
        smallest.alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens")


def with_endings(trie: DataFrame, located: DataFrame, conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Add ends_sha256 to every node of the trie: the digest of the ids that end there, ascending, comma-joined.

    It tells whether two versions of a corpus repeat the same conversations."""
    turnless = conversations.select(F.col(conv_col).alias("conv")).where("conv IS NOT NULL").distinct().join(
        located.select("conv").distinct(), "conv", "left_anti")
    smallest = F.lit(_first(conversations, conv_col)).cast("long")
    ends = located.where("depth = length").select("node", "depth", "conv").union(
        turnless.select(smallest, F.lit(0).cast("long"), "conv"))
    # A node may end very many conversations: their ids are joined in short runs before they meet.
    runs = ends.groupBy("node", "depth", F.floor(F.col("conv") / IDS_AT_ONCE).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids"))

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (node, depth), group in groupby(rows, key=lambda row: row[:2]):
            whole = sha256(next(group)[2].encode())
            for row in group:
                whole.update(f",{row[2]}".encode())
            yield node, depth, whole.hexdigest()

    ordered = runs.repartition("node", "depth").sortWithinPartitions("node", "depth", "run")
    digests = map_rows(ordered.select("node", "depth", "ids"), digest, T.StructType.fromDDL(
        "conv_id long, depth long, ends_sha256 string"))
    return trie.join(digests, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))

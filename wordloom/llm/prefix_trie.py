"""The trie of conversation beginnings, with totals of every subtree.

Conversations that begin with the same turns share a path of nodes, one for each
turn. A model that reads them as a tree processes each node's turn once, so a
subtree's saved cost is what its shared turns would cost again and again.

A node is known by a 128-bit hash of all turns up to it, the exclusive or of a
hash per turn and place. Totals go up the trie in bands of ``BAND`` levels: a node
sends its numbers only to its ancestors within its own band, at most ``BAND``
rows. The tops of the bands form a trie of their own with ``BAND`` times fewer
levels, whose totals are found the same way first. Rounds therefore grow with the
logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.positions import numbered, running
from wordloom.session import materialize

BAND = 16
# Parents that hold at least this share of all nodes are joined by broadcast: there
# can't be more of them than its inverse.
HOT_SHARE = 1e-4


def _turns(turns: DataFrame, cost: Column) -> DataFrame:
    """Every turn as a place in the trie: conv_id, depth, node, parent, cost. The
    texts themselves are hashed where they are and never move."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(1), role).alias("b"), cost.alias("cost")
    )
    rows = materialize(numbered(hashed, "conv_id", ["turn", "a", "b"], "depth"), "turns")
    own = {"x": F.xxhash64("depth", "a", "b"), "y": F.xxhash64("b", "depth", "a")}
    for name, value in own.items():
        rows = running(rows, "conv_id", ["depth"], value, name, "xor")
    parent = [F.col(name).bitwiseXOR(value).alias(name) for name, value in own.items()]
    return rows.select(
        "conv_id", "depth", F.struct("x", "y").alias("node"), F.struct(*parent).alias("parent"), F.col("cost").cast("long").alias("cost")
    )


def _lines(rows: DataFrame) -> DataFrame:
    """Add to every place its ``band``, and ``line``, the nodes above it from the top
    of the band down to its parent."""
    band = F.floor((F.col("depth") - 1) / BAND)
    above = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("band", band).withColumn("line", F.collect_list("parent").over(above))


def _subtree_totals(rows: DataFrame, own: DataFrame, names: list[str], deepest: int) -> DataFrame:
    """``node`` and the totals of the columns ``names`` of ``own`` over it and all
    below it. ``rows`` has the ``conv_id``, ``depth``, ``node`` and ``parent`` of
    every place below the root."""
    placed = materialize(_lines(rows).select("conv_id", "depth", "node", "band", "line"), "lines")
    nodes = placed.groupBy("node").agg(F.any_value("band").alias("band"), F.any_value("line").alias("line"))
    nodes = nodes.join(own, "node")
    sums = [F.sum(name).cast("long").alias(name) for name in names]
    if deepest > BAND:
        # What lies between the top of a band and the next one; then what lies below that.
        tops = nodes.groupBy(F.col("line")[0].alias("node")).agg(*sums)
        upper = placed.filter(F.col("depth") % BAND == 0)
        upper = upper.select("conv_id", (F.col("depth") / BAND).cast("long").alias("depth"), "node", F.col("line")[0].alias("parent"))
        zero = [F.coalesce(name, F.lit(0)).alias(name) for name in names]
        tops = upper.select("node").distinct().join(tops, "node", "left").select("node", *zero)
        below = _subtree_totals(upper, tops, names, deepest // BAND)
        below = below.select("node", *[F.col(name).alias(f"{name}_below") for name in names])
        whole = [(F.col(name) + F.coalesce(f"{name}_below", F.lit(0))).alias(name) for name in names]
        nodes = nodes.join(below, "node", "left").select("node", "band", "line", *whole)
    # The top of a band is also the lowest level of the band above, which counts it; the root has none above.
    line = F.when(F.col("band") == 0, F.col("line")).otherwise(F.slice("line", 2, BAND))
    reached = nodes.select(F.explode(F.concat(line, F.array("node"))).alias("node"), *names)
    return reached.groupBy("node").agg(*sums)


def _parents_ids(nodes: DataFrame) -> DataFrame:
    """Per node, its own key and its parent's conv_id. Nodes below a parent with
    very many children don't meet in one task."""
    ids = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    hot = F.broadcast(nodes.filter(F.col("n_children") >= HOT_SHARE * nodes.count()).select(F.col("node").alias("parent")))
    below = nodes.select("node", "parent")
    return (
        below.join(hot, "parent", "left_anti").join(ids, "parent")
        .union(below.join(F.broadcast(ids.join(hot, "parent", "left_semi")), "parent"))
        .select("node", "parent_conv_id")
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """The trie of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``; other columns are ignored). ``conversations`` (``conv_id``) names
    those that may have no turns; they end at the root.

    The first result has a row per node: ``node``; ``conv_id``, the smallest of the
    conversations that pass or end there; ``depth``; ``parent_conv_id``, null for
    the root; ``n_convs``; ``n_children``; ``n_leaves`` and ``saved``, over its
    subtree. A node saves its turn's ``cost`` (the UTF-8 bytes of its text unless
    given) for each conversation but one. The second result says at which ``node``
    every ``conv_id`` ends.

    Null roles and texts count as empty. A null turn comes first; turns with the
    same number follow each other by a hash, and repeated rows are repeated turns.
    Rows without a conversation id form one conversation, whose id never shows.
    Without conversations there are no nodes.
    """
    cost = F.octet_length(F.coalesce("text", F.lit(""))) if cost is None else cost
    rows = materialize(_turns(turns, cost), "places")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    nothing = F.lit(0).cast("long")
    root = F.struct(nothing.alias("x"), nothing.alias("y"))
    starts = ids.distinct().select(
        "conv_id", nothing.alias("depth"), root.alias("node"), F.lit(None).alias("parent"), nothing.alias("cost")
    )
    places = rows.unionByName(starts)
    ends = places.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    nodes = places.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.struct(F.max("parent.x").alias("x"), F.max("parent.y").alias("y")).alias("parent"),
        F.count("*").alias("n_convs"),
        F.max("cost").alias("cost"),
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = materialize(nodes, "nodes")
    leaf = (F.col("n_children") == 0).cast("long")
    own = nodes.select("node", leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("cost")).alias("saved"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(rows.drop("cost"), own, ["n_leaves", "saved"], deepest)
    found = nodes.join(_parents_ids(nodes), "node", "left").join(totals, "node", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", leaf).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved"),
    )
    return found, ends


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in ascending order
    and joined by commas: node, ends_sha256.

    Ids are sorted and joined in ranges. One task then reads the joined texts of a
    node in order, some thousand ids in a row, and holds one of them at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table({"x": batch.column("x"), "y": batch.column("y"), "id": batch.column("conv_id")})
            rows = rows.append_column("text", rows["id"].cast(pa.string()))
            # Sorted rows: a group's ids stay in their order.
            found = rows.group_by(["x", "y"], use_threads=False).aggregate([("id", "min"), ("text", "list")])
            texts = pa.array([",".join(ids) for ids in found["text_list"].to_pylist()], pa.string())
            yield from pa.table({"x": found["x"], "y": found["y"], "first": found["id_min"], "text": texts}).to_batches()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        schema = pa.schema({"x": pa.int64(), "y": pa.int64(), "ends_sha256": pa.string()})
        row = lambda: {"x": node[0], "y": node[1], "ends_sha256": state.hexdigest()}
        for batch in batches:
            done = []
            for x, y, text in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "text"))):
                if (x, y) == node:
                    state.update(b",")
                else:
                    done += [row()] if node else []
                    node, state = (x, y), hashlib.sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if node:
            yield pa.RecordBatch.from_pylist([row()], schema)

    keys = ["x", "y"]
    rows = ends.filter("conv_id is not null").select("node.x", "node.y", "conv_id")
    joined = rows.repartitionByRange(*keys, "conv_id").sortWithinPartitions(*keys, "conv_id").mapInArrow(
        join, "x long, y long, first long, text string"
    )
    ordered = joined.repartition(*keys).sortWithinPartitions(*keys, "first").select(*keys, "text")
    return ordered.mapInArrow(digest, "x long, y long, ends_sha256 string").select(
        F.struct(*keys).alias("node"), "ends_sha256"
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie with a digest of the conversations that end at each:
    conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256. A token is a byte of text."""
    nodes, ends = prefix_trie(turns, conversations)
    none = hashlib.sha256().hexdigest()
    return nodes.join(end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )

"""A hash tree over a dataset, with which any row can later be checked against one root.

Rows are the leaves of one tree for each part of the dataset, and the parts' top nodes
those of a last tree. Eight neighbours have one parent. Each level is a table whose windows look a
fixed number of rows back and ahead: masked by a node's slot in its run and by the run's
length, these columns are its siblings, and the first node of each run hashes all of them
into the parent. Windows cover whole runs and never a whole part, so a large part spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoplens.llm.storage import stored

FAN_OUT, RUNS_PER_WINDOW = 8, 64
#: The low bits of monotonically_increasing_id count a partition's rows, the others partitions.
ROW_BITS = 33
PROOF = "array<struct<left:string,right:string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values: each is ``-`` if null, else its text with the text's byte count before it."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``_at``, a node's place in its ``_tree`` by ``order``, and ``_size``, the tree's number of nodes."""
    keys = ["_tree", *order]
    spread = stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_row", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright("_row", ROW_BITS)))
    tree = Window.partitionBy("_tree")
    parts = (spread.groupBy("_tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
             .select("_tree", "_part", F.sum("_rows").over(tree).alias("_size"),
                     (F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift")))
    return spread.join(parts, ["_tree", "_part"]).withColumn("_at", F.col("_row") + F.col("_shift")).drop(
        "_part", "_row", "_shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds ``_left`` and ``_right``, the joined siblings before and after each node, and ``_parent`` to the first of a run."""
    slot = F.col("_at") % FAN_OUT
    length = F.least(F.lit(FAN_OUT), F.col("_size") - F.col("_at") + slot)
    rows = Window.partitionBy("_tree", F.floor(F.col("_at") / (FAN_OUT * RUNS_PER_WINDOW))).orderBy("_at")
    steps = range(1, FAN_OUT)
    left = F.concat_ws("", *[F.when(slot >= k, F.lag("_node", k).over(rows)) for k in reversed(steps)])
    right = F.concat_ws("", *[F.when(slot + k < length, F.lead("_node", k).over(rows)) for k in steps])
    return nodes.withColumns({"_left": left, "_right": right}).withColumn("_parent", F.when(
        slot == 0, F.when(F.col("_size") > 1, F.sha2(F.concat("_node", "_right"), 256)).otherwise(F.col("_node"))))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees, leaves first, up to one node for each tree, which is the last level."""
    levels, most = [], nodes.agg(F.max("_size")).first()[0] or 0
    while most > 1:
        levels.append(stored(_with_siblings(nodes)))
        up = lambda name: F.floor((F.col(name) + FAN_OUT - 1) / FAN_OUT).cast("long").alias(name)
        nodes = levels[-1].where("_parent is not null").select(
            "_tree", up("_at"), up("_size"), F.col("_parent").alias("_node"))
        most = -(-most // FAN_OUT)
    return [*levels, nodes]


def _proofs(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The leaves with the columns of ``top``, which has a row for each tree, and the siblings on the way there before ``_proof``."""
    carried = [name for name in top.columns if name not in ("_tree", "_proof")]
    above = top.withColumn("_run", F.lit(0).cast("long"))
    for k, level in reversed(list(enumerate(levels[:-1]))):
        own = F.when(F.col("_size") > 1, F.array(F.struct(F.col("_left").alias("left"), F.col("_right").alias("right")))
                     ).otherwise(F.array().cast(PROOF))
        kept = level.columns if k == 0 else ["_tree", "_at"]
        above = (level.withColumn("_run", F.floor(F.col("_at") / FAN_OUT).cast("long"))
                 .join(above, ["_tree", "_run"])
                 .select(*kept, *carried, F.concat(own, "_proof").alias("_proof")))
        if k:
            above = above.withColumnRenamed("_at", "_run")
    return above if len(levels) > 1 else levels[0].join(above.drop("_run"), "_tree")


def manifest(leaves: DataFrame, part: str = "lang", order: str = "doc_id") -> DataFrame:
    """The tree over rows that carry their hash in ``leaf``; adds ``subroot``, ``root`` and ``proof``.

    Each value of ``part``, null included, is a tree of its own, with its leaves in ascending
    ``order``; equal ones follow their hashes, and equal rows are interchangeable. While a
    tree has several nodes, every eight neighbours (at its end fewer, even one) become the hash of
    their joined hashes. ``subroot`` is what remains: for a part of one row, its leaf. The
    subroots in order of ``part``, null first, give ``root`` the same way. ``proof`` lists the siblings
    before and after the node at each step from leaf to root, for ``folded``. Other columns
    stay, but for names that begin with an underscore or equal an added one. No rows give none.
    """
    added = ("subroot", "root", "proof")
    kept = [name for name in leaves.columns if name.lower() not in added and not name.startswith("_")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))  # in the order of part, null first
    nodes = stored(leaves.select(*kept, tree.alias("_tree"), F.col("leaf").alias("_node")))
    rows = _levels(_placed(nodes, [order, "_node"]))
    subroots = stored(rows[-1].select(F.lit("").alias("_tree"), F.col("_tree").alias("_part_key"), "_node"))
    parts = _levels(_placed(subroots, ["_part_key"]))
    root = parts[-1].select("_tree", F.col("_node").alias("root"), F.array().cast(PROOF).alias("_proof"))
    top = _proofs(parts, root).select(F.col("_part_key").alias("_tree"), F.col("_node").alias("subroot"), "root", "_proof")
    return _proofs(rows, stored(top)).select(*kept, "subroot", "root", F.col("_proof").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def joined_siblings(proof: Column) -> Column:
    """All hashes of a proof as one text, from leaf to root and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")

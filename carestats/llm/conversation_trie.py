"""The prefix trie of conversations, with totals for every subtree.

Conversations that open with the same turns share the nodes of these turns, as they would share
a cache or a packed training example. Totals of subtrees come from a centroid decomposition of
the edges between nodes and their parents:

* The piece below a node that ``n`` conversations pass, 2^k <= n < 2^(k+1), has as its centroid
  the last node that at least 2^k of them still pass. The nodes from there up to the top of the
  piece are a single path, since two branches of that size would make 2^(k+1).
* Cutting the piece along that path leaves pieces of smaller k, which are split alike. No node
  has more than log2(conversations) pieces around it, however deep it lies.
* The total of each piece is added where it hangs on the paths above it, and running totals from
  the centroid to the top give every node the total of its subtree.

The level k of a node follows from its number of conversations alone, so all pieces of all
levels are split and summed together, without a loop over levels. Long paths and conversations
are summed in blocks: no task needs a whole one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestats.session import new_run_dir

#: Neighbouring rows of a conversation or path, or ids of members, that one task takes together.
BLOCK = 4_096
WORD = r"[^\x20\x09-\x0D]+"
#: Conversations whose ids share their twenties take their opening from the first of them.
FAMILY, OPENINGS = 20, 4


def _stored(rows: DataFrame) -> DataFrame:
    path = new_run_dir(rows.sparkSession, "conversation-trie")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def running_totals(rows: DataFrame, group: list[str], block: Column, order: list[str], totals: dict[str, Column], add: str = "sum") -> DataFrame:
    """``rows`` with a running total of each of ``totals`` within its group, in ``order``.

    ``block`` cuts a group into consecutive parts and grows with ``order``. Each part is summed
    by itself, then the totals of the parts before it are added. ``add`` is sum or bit_xor.
    """
    add_up = getattr(F, add)
    joined = (lambda a, b: a + b) if add == "sum" else (lambda a, b: a.bitwiseXOR(b))
    rows = rows.withColumn("__block", block)
    before = Window.partitionBy(*group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*group, "__block").agg(*[add_up(value).alias(f"__{name}") for name, value in totals.items()]).select(
        *group, "__block", *[F.coalesce(add_up(f"__{name}").over(before), F.lit(0)).alias(f"__{name}") for name in totals]
    )
    within = Window.partitionBy(*group, "__block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = rows.withColumns({name: add_up(value).over(within) for name, value in totals.items()})
    return own.join(carried, [*group, "__block"]).withColumns({name: joined(F.col(name), F.col(f"__{name}")) for name in totals}).drop(
        "__block", *[f"__{name}" for name in totals]
    )


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, at (from 1), two hashes of role and text, and the words of the text.

    Turns are ordered by ``turn``, null first; turns with the same number by their hashes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63) + 1)).alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    return running_totals(_stored(turns), ["conv_id"], F.floor(F.col("turn") / BLOCK), ["turn", "h1", "h2"], {"at": F.lit(1).cast("long")}).drop("turn")


def with_shared_openings(turns: DataFrame) -> DataFrame:
    """Every conversation with its first turns replaced by those of the first one of its family.

    Conversation c takes the first h turns of c - c % 20 in place of its own first h ones, h being
    the checksum of c modulo 4. Returns a row ``at`` 0 for each conversation and one per turn.
    """
    turns = _stored(turns)
    own = turns.select("conv_id").distinct().withColumn("h", F.crc32(F.col("conv_id").cast("string")) % OPENINGS).withColumn(
        "first_id", F.col("conv_id") - F.col("conv_id") % FAMILY
    )
    opening = turns.where((F.col("conv_id") % FAMILY == 0) & (F.col("at") < OPENINGS)).withColumnRenamed("conv_id", "first_id")
    taken = own.join(opening, "first_id").where("at <= h").select("conv_id", "h", "at", "h1", "h2", "words")
    found = own.join(taken.groupBy("conv_id").agg(F.count("*").alias("n_taken")), "conv_id", "left").select(
        "conv_id", "h", F.coalesce("n_taken", F.lit(0)).alias("n_taken")
    )
    kept = turns.join(found, "conv_id").where("at > h").withColumn("at", F.col("at") - F.col("h") + F.col("n_taken"))
    columns = ["conv_id", "at", "h1", "h2", "words"]
    return kept.select(columns).union(taken.select(columns)).union(conversation_tops(own))


def conversation_tops(conversations: DataFrame) -> DataFrame:
    """The row ``at`` 0 of every conversation, with or without turns."""
    nothing = F.lit(0).cast("long")
    return conversations.select("conv_id").distinct().select("conv_id", *[nothing.alias(name) for name in ("at", "h1", "h2", "words")])


def _ids_hash(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids in ``conv_id``, ascending and comma-joined.

    Ids are first joined in blocks of near ids; the hash then reads block after block.
    """
    blocks = ends.groupBy("node_id", "depth", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []

        def batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)], ["node_id", "depth", "ends_sha256"])

        for part in batches:
            for *own, ids in zip(*(part[c].to_pylist() for c in ("node_id", "depth", "ids")), strict=True):
                if own == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield batch(done)
                done = []
        if node:
            yield batch([(*node, state.hexdigest())])

    sorted_blocks = blocks.repartition("node_id", "depth").sortWithinPartitions("node_id", "depth", "block").select("node_id", "depth", "ids")
    return sorted_blocks.mapInArrow(read, "node_id long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has conv_id, at, h1, h2 and words: a row ``at`` 0 for every conversation and one per
    turn, as ``numbered_turns`` and ``conversation_tops`` give them. A node is known by conv_id,
    the smallest conversation that starts with it, and its depth; its last turn is turn ``depth``
    of that conversation. Returns also parent_conv_id, n_convs (conversations that start with it),
    n_children, n_leaves (nodes without children in its subtree), saved_tokens (words that the
    subtree's nodes spare, as each stores its last turn once) and ends_sha256 (the hashed ids of
    the conversations that end there). Without conversations there are no nodes.
    """
    # A prefix is known by its turns' hashes, each mixed with its place, so that it can be built in blocks.
    placed = turns.withColumns({f"t{i}": F.when(F.col("at") > 0, F.xxhash64("at", "h1", "h2", F.lit(i))).otherwise(F.lit(0)) for i in (1, 2)})
    prefixes = _stored(
        running_totals(placed, ["conv_id"], F.floor(F.col("at") / BLOCK), ["at"], {"p1": F.col("t1"), "p2": F.col("t2")}, "bit_xor")
        .select("conv_id", F.col("at").alias("depth"), "p1", "p2", "words")
    )
    # Written before it is joined, so that Spark may split the prefixes that very many conversations share.
    found = _stored(prefixes.groupBy("depth", "p1", "p2").agg(F.min("conv_id").alias("node_id"), F.count("*").alias("n_convs")))
    level = F.length(F.bin("n_convs")) - 1
    on_path = _stored(prefixes.join(found, ["depth", "p1", "p2"]).select("conv_id", "depth", "node_id", "n_convs", level.alias("level"), "words"))

    ends = on_path.groupBy("conv_id").agg(F.max_by(F.struct("node_id", "depth"), "depth").alias("end")).select("conv_id", "end.*")
    parents = on_path.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node_id").alias("parent_id"))
    nodes = on_path.where("conv_id = node_id").drop("conv_id").join(parents.withColumnRenamed("conv_id", "node_id"), ["node_id", "depth"], "left")
    children = nodes.where("depth > 0").groupBy(F.col("parent_id").alias("node_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("words")
    nodes = _stored(
        nodes.join(children, ["node_id", "depth"], "left").fillna(0, ["n_children"])
        .withColumns({"leaf": (F.col("n_children") == 0).cast("long"), "saved": saved})
    )

    # The part of a conversation's path on each level lies on one centroid path, known by its top node.
    parts = on_path.groupBy("conv_id", "level").agg(
        F.min("depth").alias("top_depth"), F.min_by("node_id", "depth").alias("top_id"), F.max("depth").alias("hangs_at")
    ).withColumnRenamed("conv_id", "node_id")
    path = ["top_id", "top_depth"]
    own = nodes.join(parts.drop("hangs_at"), ["node_id", "level"]).select(*path, "depth", "leaf", "saved", F.col("node_id").alias("id"))
    pieces = nodes.groupBy("node_id", F.col("level").alias("piece_level")).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    hanging = pieces.join(parts, "node_id").where("level > piece_level").select(*path, F.col("hangs_at").alias("depth"), "leaf", "saved", F.lit(None).cast("long").alias("id"))
    at_nodes = own.union(hanging).groupBy(*path, "depth").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"), F.max("id").alias("node_id"))
    upwards = at_nodes.withColumn("up", -F.col("depth"))
    totals = running_totals(upwards, path, F.floor(F.col("up") / BLOCK), ["up"], {"n_leaves": F.col("leaf"), "saved_tokens": F.col("saved")})

    return (
        nodes.join(totals.select("node_id", "depth", "n_leaves", "saved_tokens"), ["node_id", "depth"])
        .join(_ids_hash(ends), ["node_id", "depth"], "left")
        .select(
            F.col("node_id").alias("conv_id"), "depth", F.col("parent_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )


def conversation_trie(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trie of all conversations, each with the opening of its family."""
    conversations = spark.read.parquet(f"{source_dir}/conversations.parquet")
    return prefix_trie(with_shared_openings(numbered_turns(conversations)))

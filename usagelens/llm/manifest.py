"""A Merkle manifest of a dataset: one root digest, and for each row a proof that it belongs to it.

A row's leaf is the digest of its values. The leaves of one source, by ascending
``doc_id``, form a tree whose nodes digest up to ``FAN`` consecutive children; the roots of
all sources, by name, form one more tree above them. A proof lists what stands left and
right of a row's path at each level, so that anyone who has the row can fold it back into
the root.

Trees are cut into segments of ``DEPTH`` levels. Building goes upwards: a segment gathers
at most ``FAN ** DEPTH`` digests, stores which children each digest was made of, and hands
its top on. Proofs go downwards: a request starts at the root, looks its digest up in the
stored records, follows the digits of its rank and collects the children that it does not
choose; at the foot of a segment it is a request to the one below. The collected levels are
reversed at the end. A source with a third of all rows is thus spread over many segments,
and no task sees more than a few of them.

Nulls count as values of their own, in rows and as a source. Rows that repeat a ``doc_id``
are ordered by their digest; each has its own leaf and proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import stored

FAN, DEPTH = 3, 6
LEVELS = "array<struct<left: string, right: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the strings, one after another."""
    return F.sha2(F.concat(*parts), 256)


def leaf(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(node: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, node, lambda x, level: digest(level["left"], x, level["right"]))


def ranked(rows: DataFrame, tree: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with their ``rank`` (from 0) in their tree by ``order``, and the tree's ``size``.

    Rows are sorted into ranges and numbered within them; the counts of earlier ranges are
    added, so that no tree is sorted in one task.
    """
    keys = [*tree, *order]
    spread = rows.repartitionByRange(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(*keys)
    placed = stored(spread.withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()), name)
    counts = placed.groupBy("part", *tree).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    # One row for each range and tree: few for a large tree, one for most small ones.
    of_tree = Window.partitionBy(*tree)
    before = F.coalesce(F.sum("n").over(of_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = counts.select("part", *tree, (before - F.col("first")).alias("shift"), F.sum("n").over(of_tree).alias("size"))
    shifts = shifts.select("shift", "size", *[F.col(c).alias(f"of_{c}") for c in ("part", *tree)])
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("part", *tree)]
    return placed.join(shifts, same).select(*rows.columns, (F.col("place") + F.col("shift")).alias("rank"), "size")


def levels_above(size: int) -> int:
    """How often ``size`` nodes must be joined by ``FAN`` until one is left."""
    n = 0
    while size > 1:
        size, n = -(-size // FAN), n + 1
    return n


def segments(nodes: DataFrame) -> DataFrame:
    """Joins the nodes (tree, rank, size, digest, extra) of each segment; returns its top and its records.

    ``records`` lists each digest of the segment with the digests that it was made of.
    """
    part = F.floor(F.col("rank") / FAN**DEPTH).alias("rank")
    members = F.sort_array(F.collect_list(F.struct(F.col("rank").alias("at"), "digest", "extra"))).alias("members")
    gathered = nodes.groupBy("tree", part, "size").agg(members)
    record = pa.struct([("digest", pa.string()), ("children", pa.list_(pa.string()))])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops, records = [], []
            digests = batch.column("members").flatten().field("digest").to_pylist()
            at = 0
            for count, size in zip(pa.compute.list_value_length(batch.column("members")).to_pylist(), batch.column("size").to_pylist()):
                level, made = digests[at : at + count], []
                at += count
                for _ in range(min(DEPTH, levels_above(size))):
                    groups = [level[k : k + FAN] for k in range(0, len(level), FAN)]
                    level = [hashlib.sha256("".join(g).encode()).hexdigest() for g in groups]
                    made += [{"digest": d, "children": g} for d, g in zip(level, groups)]
                tops.append(level[0])
                records.append(made)
            columns = [*batch.columns, pa.array(tops, pa.string()), pa.array(records, pa.list_(record))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "top", "records"])

    described = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in gathered.schema.fields)
    return gathered.mapInArrow(join, f"{described}, top string, records array<struct<digest: string, children: array<string>>>")


def descend(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Follows requests (tree, wanted, path) through the segments of ``store`` to each of their members.

    ``path`` holds the levels above the wanted digest, the root's first. Returns tree, rank,
    digest, extra and path of the members, with the ``root_*`` columns of the requests.
    """
    kept = [c for c in requests.columns if c.startswith("root_")]
    level = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    found = store.join(requests.withColumnRenamed("tree", "asked"), (F.col("tree") == F.col("asked")) & (F.col("top") == F.col("wanted")))
    found = found.select("tree", "size", "top", "records", "members", "path", *kept)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, members = batch.select(["tree", "size", "top", "records", "path"]).to_pylist(), batch.column("members")
            for k, row in enumerate(rows):
                children = {r["digest"]: r["children"] for r in row["records"]}
                own = members[k].values
                height, paths = min(DEPTH, levels_above(row["size"])), []
                for rank in own.field("at").to_pylist():
                    node, path = row["top"], list(row["path"])
                    for digit in (rank // FAN**d % FAN for d in reversed(range(height))):
                        run = children[node]
                        path.append({"left": "".join(run[:digit]), "right": "".join(run[digit + 1 :])})
                        node = run[digit]
                    paths.append(path)
                same = [pa.repeat(batch.column(c)[k], len(own)) for c in ("tree", *kept)]
                columns = [*same, own.field("at"), own.field("digest"), own.field("extra"), pa.array(paths, level)]
                yield pa.RecordBatch.from_arrays(columns, ["tree", *kept, "rank", "digest", "extra", "path"])

    extra = store.schema["members"].dataType.elementType["extra"].dataType.simpleString()
    constant = "".join(f"{c} string, " for c in kept)
    return found.mapInArrow(follow, f"tree long, {constant}rank long, digest string, extra {extra}, path {LEVELS}")


def grow(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The stored segments of all trees, from the leaves up; the last ones hold the roots."""
    rounds = []
    while True:
        store = stored(segments(nodes), f"{name}_{len(rounds)}")
        rounds.append(store)
        if not store.where(F.col("size") > FAN**DEPTH).limit(1).count():
            return rounds
        # Trees that are done are complete in this round; the others go on with their tops.
        smaller = F.ceil(F.col("size") / FAN**DEPTH)
        nodes = store.where(F.col("size") > FAN**DEPTH).select("tree", "rank", smaller.alias("size"), F.col("top").alias("digest"), F.lit(None).cast("int").alias("extra"))


def proofs_below(requests: DataFrame, rounds: list[DataFrame]) -> DataFrame:
    """Sends requests for the roots of trees down to all leaves."""
    kept = [c for c in requests.columns if c.startswith("root_")]
    open_requests = requests
    for store in reversed(rounds[1:]):
        reached = descend(open_requests, store).select("tree", F.col("digest").alias("wanted"), "path", *kept)
        # Roots of lower trees aren't in this round; they ask the next one.
        open_requests = reached.union(open_requests.join(store.select(F.col("top").alias("wanted")), "wanted", "left_anti").select(reached.columns))
    return descend(open_requests, rounds[0])


def prove(rows: DataFrame, leaf_column: str, source: str = "source", key: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """key, source, leaf, subroot (of its source), root and proof of each row, and the columns to ``keep``.

    ``proof`` has one level for each node on the way up, with the digests that stand left
    and right of the path.
    """
    carried = {key: "key", source: "source"} | {c: f"keep_{i}" for i, c in enumerate(keep)}
    leaves = rows.select(F.col(leaf_column).alias("digest"), *[F.col(c).alias(n) for c, n in carried.items()])
    leaves = ranked(leaves, ["source"], ["key", "digest"], "leaves")
    sources = ranked(leaves.select("source").distinct(), [], ["source"], "sources")
    numbered = sources.select(F.col("rank").alias("tree"), F.col("source").alias("named"))
    nodes = leaves.join(numbered, F.col("source").eqNullSafe(F.col("named")))
    nodes = nodes.select("tree", "rank", "size", "digest", F.struct(*carried.values()).alias("extra"))
    rounds = grow(nodes, "segments")

    tops = [r.where(F.col("size") <= FAN**DEPTH).select(F.col("tree").alias("rank"), F.col("top").alias("digest")) for r in rounds]
    subroots = tops[0]
    for more in tops[1:]:
        subroots = subroots.union(more)
    subroots = subroots.join(sources.select("rank", "size"), "rank")
    above = grow(subroots.select(F.lit(0).cast("long").alias("tree"), "rank", "size", "digest", F.lit(None).cast("int").alias("extra")), "source_segments")
    first = above[-1].select("tree", F.col("top").alias("wanted"), F.expr(f"cast(array() as {LEVELS})").alias("path"), F.col("top").alias("root_all"))
    to_sources = stored(proofs_below(first, above), "source_proofs")
    asked = to_sources.select(F.col("rank").alias("tree"), F.col("digest").alias("wanted"), "path", "root_all", F.col("digest").alias("root_source"))
    found = proofs_below(asked, rounds)
    return found.select(
        F.col("extra.key").alias(key),
        F.col("extra.source").alias(source),
        F.col("digest").alias("leaf"),
        F.col("root_source").alias("subroot"),
        F.col("root_all").alias("root"),
        F.reverse("path").alias("proof"),
        *[F.col(f"extra.{carried[c]}").alias(c) for c in keep],
    )

"""Exchanges between blocks of documents and ranges of hashed keys.

Documents are dealt to blocks by their id. Every block asks about its keys once,
in compressed ranges; the task that owns a range sees what all blocks sent and
answers each of them; the block then meets its answers and its documents again.
A key that stands in a third of all documents is sent once a block, no task holds
more than its own range, and nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.sequences import pack, pack_sorted, pack_texts, unpack, unpack_sorted

#: From the documents of a block: sets of distinct keys, 63 bits wide and ascending, each with its keys' counts.
#: Keys whose low bits are all zero take less room in a set of their own.
KeyCounts = Callable[[pa.Table], list[tuple[np.ndarray, np.ndarray]]]


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions, which sets the number of blocks and key ranges."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_blocks(docs: DataFrame, *others: Column) -> DataFrame:
    """doc_id, text and the block of each document, after any other columns asked for.

    There are a few small blocks for each shuffle partition, so that a task holds
    few texts at a time.
    """
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(3 * partitions(docs))).cast("int").alias("block")
    return docs.select(*others, "doc_id", "text", block).repartition(partitions(docs), "block")


def with_packed_texts(docs: DataFrame) -> DataFrame:
    """The documents with each text compressed, which takes less room in an exchange than Spark's own compression leaves."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: pack_texts(batch.column(c)) if c == "text" else batch.column(c) for c in batch.schema.names}
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"{c} {'binary' if c == 'text' else kind}" for c, kind in docs.dtypes)
    return docs.mapInArrow(pack_batches, schema)


def in_order(table: pa.Table) -> pa.Table:
    """The documents of a block in an order that does not depend on how they arrived."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def range_edges(keys: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` equal ranges of 63-bit values begins in the ascending ``keys``."""
    return np.searchsorted(keys >> np.uint64(31), (np.arange(n + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(n))


def exchange(
    blocks: DataFrame,
    ask: Callable[[pa.Table], pa.Table],
    asked: str,
    answer: Callable[[pa.Table], pa.Table],
    answered: str,
    finish: Callable[[pa.Table, pa.Table], pa.Table],
    finished: str,
) -> DataFrame:
    """``finish(documents, answers)`` of every block.

    ``ask`` and ``answer`` return the columns ``asker`` (a block) and ``part`` (a
    key range) and others, as the schemas ``asked`` and ``answered`` say.
    """
    keys = "asker int, part int, "
    questions = blocks.groupBy("block").applyInArrow(ask, keys + asked)
    answers = questions.repartition(partitions(blocks), "part").groupBy("part").applyInArrow(answer, keys + answered)
    return blocks.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(finish, finished)


def with_totals(
    blocks: DataFrame, key_counts: KeyCounts, use: Callable[[pa.Table, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """``use(documents, totals)`` of every block; totals over the corpus belong to the keys of ``key_counts``, set by set."""
    n = partitions(blocks)

    def ask(table: pa.Table) -> pa.Table:
        sets = [(keys, counts.astype(np.uint32), range_edges(keys, n)) for keys, counts in key_counts(table)]
        parts = [k for k in range(n) if any(edges[k + 1] > edges[k] for _, _, edges in sets)]
        of_part = lambda k: [(keys[e[k] : e[k + 1]], counts[e[k] : e[k + 1]]) for keys, counts, e in sets]
        return pa.table(
            {
                "asker": pa.array([table["block"][0].as_py()] * len(parts), pa.int32()),
                "part": pa.array(parts, pa.int32()),
                "keys": pa.array([[pack_sorted(keys) for keys, _ in of_part(k)] for k in parts], pa.list_(pa.binary())),
                "counts": pa.array([[pack(counts) for _, counts in of_part(k)] for k in parts], pa.list_(pa.binary())),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        keys = [[unpack_sorted(x) for x in sets] for sets in table["keys"].to_pylist()]
        counts = np.concatenate([unpack(x, np.uint32) for sets in table["counts"].to_pylist() for x in sets])
        _, place = np.unique(np.concatenate([k for sets in keys for k in sets]), return_inverse=True)
        totals = np.bincount(place, weights=counts)[place].astype(np.int64)
        ends = iter(np.cumsum([len(k) for sets in keys for k in sets]))
        blobs = [[pack(totals[b - len(k) : b]) for k, b in zip(sets, ends)] for sets in keys]
        return pa.table({"asker": table["asker"], "part": table["part"], "totals": pa.array(blobs, pa.list_(pa.binary()))})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        parts = answers.sort_by("part")["totals"].to_pylist() if answers.num_rows else []
        totals = [unpack(x, np.int64) for blobs in zip(*parts) for x in blobs]
        return use(table, np.concatenate(totals) if totals else np.zeros(0, np.int64))

    return exchange(blocks, ask, "keys array<binary>, counts array<binary>", answer, "totals array<binary>", finish, schema)

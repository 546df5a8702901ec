"""How much of a platform's standing in the scorecard may be chance.

The scored items are drawn anew many times, each platform's as often as it has
items, and every drawing gets its own type thresholds and platform shares. The
items are counted by platform, type and score first, and whole counts are drawn
from a multinomial distribution, so the work grows with the different scores and
not with the items. A platform's resamples are spread over many tasks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions.columns import share
from usagelens.operators.joins import attach

#: Resamples of one platform that a task draws at a time.
AT_ONCE = 50


def resampled_scores(scores: DataFrame, resamples: int = 2000, seed: int = 0) -> DataFrame:
    """Per resample, how often (``n``) each platform's items of a type and score were drawn.

    Draws depend on the seed, the platform and the resample alone, so a repeated task
    gives the same rows.
    """

    def draw(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("item_type", "ascending"), ("score", "ascending")])
        counts = cells["n"].to_numpy()
        first = cells["first"][0].as_py()
        rng = np.random.default_rng([seed, zlib.crc32((cells["platform"][0].as_py() or "").encode()), first])
        drawn = rng.multinomial(counts.sum(), counts / counts.sum(), size=min(AT_ONCE, resamples - first))
        resample, cell = np.nonzero(drawn)
        columns = {c: cells[c].take(pa.array(cell)) for c in ("platform", "item_type", "score")}
        return pa.table({"resample": pa.array(resample + first, pa.int32()), **columns, "n": drawn[resample, cell]})

    cells = scores.groupBy("platform", "item_type", F.col("score").cast("double").alias("score")).agg(F.count(F.lit(1)).alias("n"))
    spread = cells.withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1), F.lit(AT_ONCE))))
    schema = "resample int, platform string, item_type string, score double, n long"
    return spread.groupBy("platform", "first").applyInArrow(draw, schema)


def top_share_intervals(drawn: DataFrame, outside: float = 0.05) -> DataFrame:
    """Per platform, the bounds that leave out ``outside`` of its resampled top-tenth shares, half on each side."""
    by = ["resample", "item_type"]
    thresholds = drawn.groupBy(*by).agg(F.percentile("score", 0.9, F.col("n")).alias("p90"))
    top = F.sum(F.when(F.col("score") >= F.col("p90"), F.col("n")).otherwise(0))
    shares = attach(drawn, thresholds, by).groupBy("platform", "resample").agg(share(top, F.sum("n")).alias("share"))
    bounds = shares.groupBy("platform").agg(F.percentile("share", [outside / 2, 1 - outside / 2]).alias("bounds"))
    return bounds.select("platform", F.col("bounds")[0].alias("low"), F.col("bounds")[1].alias("high"))

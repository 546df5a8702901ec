"""Where downloads come from, by country.

Country reports give yearly totals per platform, item type, country and metric.
Totals are strict sums: a list entry with an unknown part is unknown and ranks
last. Top lists keep ties, and shares are of the listed countries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.config import DEFAULTS, Params
from usagelens.functions.columns import strict_sum
from usagelens.operators.joins import keep_keys
from usagelens.operators.ranking import share_of_group, top_k_with_ties

FOCUS_A, FOCUS_B = "A", "B"
PEER_THESES = "peer theses"
PEER_OTHER = "peer other"


def distinct_country_rows(country_reports: DataFrame) -> DataFrame:
    """Country report rows with exact repeats (all columns) removed."""
    return country_reports.distinct()


def _ranked_list(rows: DataFrame, by: list[str], k: int) -> DataFrame:
    totals = rows.groupBy(*by, "country").agg(strict_sum("period_total").cast("long").alias("downloads"))
    top = top_k_with_ties(totals, "downloads", k, by, rank_name="country_rank")
    top = top.withColumn("country_rank", F.col("country_rank").cast("int"))
    return share_of_group(top, "downloads", by)


def platform_origins(rows: DataFrame, platform: str, params: Params = DEFAULTS) -> DataFrame:
    """Top countries of one platform over all item types and years."""
    own = rows.where((F.col("platform") == platform) & (F.col("metric") == params.metric))
    return _ranked_list(own, [], params.top_countries).select("country", "downloads", "country_rank", "share")


def focus_origins_by_type(rows: DataFrame, platform: str, params: Params = DEFAULTS) -> DataFrame:
    """Top countries of one platform, separately per item type."""
    own = rows.where((F.col("platform") == platform) & (F.col("metric") == params.metric))
    return _ranked_list(own, ["item_type"], params.top_countries).select(
        "item_type", "country", "downloads", "country_rank", "share"
    )


def _peer_segment(params: Params):
    t = F.col("item_type")
    return F.when(t == params.split_type, F.lit("theses")).when(t.isNotNull(), F.lit("other"))


def peer_origins(rows: DataFrame, peers: DataFrame, params: Params = DEFAULTS, small_peers: bool = False) -> DataFrame:
    """Top countries of the peer platforms, for theses and for other item types."""
    peer_rows = keep_keys(rows.where(F.col("metric") == params.metric), peers, ["platform"], broadcast=small_peers)
    tagged = peer_rows.withColumn("segment", _peer_segment(params)).where(F.col("segment").isNotNull())
    return _ranked_list(tagged, ["segment"], params.top_countries).select(
        "segment", "country", "downloads", "country_rank", "share"
    )


def origin_comparison(rows: DataFrame, peers: DataFrame, params: Params = DEFAULTS, small_peers: bool = False) -> DataFrame:
    """The four top lists of the comparison in one pass over the country rows.

    Each row is tagged with every segment it belongs to (a focus platform can
    also be a peer) and exploded, so one aggregate and one ranking serve all
    four lists. The focus platforms are segments ``A`` and ``B``.
    """
    metric_rows = rows.where(F.col("metric") == params.metric)
    peer_names = peers.select(F.col("platform").alias("_peer"), F.lit(True).alias("_is_peer"))
    if small_peers:
        peer_names = F.broadcast(peer_names)
    marked = metric_rows.join(peer_names, F.col("platform") == F.col("_peer"), "left")
    is_peer = F.coalesce(F.col("_is_peer"), F.lit(False))
    t = F.col("item_type")
    segments = F.array_compact(
        F.array(
            F.when(F.col("platform") == params.focus_a, F.lit(FOCUS_A)),
            F.when(F.col("platform") == params.focus_b, F.lit(FOCUS_B)),
            F.when(is_peer & (t == params.split_type), F.lit(PEER_THESES)),
            F.when(is_peer & t.isNotNull() & (t != params.split_type), F.lit(PEER_OTHER)),
        )
    )
    tagged = marked.select(F.explode(segments).alias("segment"), "country", "period_total")
    return _ranked_list(tagged, ["segment"], params.top_countries).select("segment", "country", "downloads", "share")


def focus_peer_gap(comparison: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Each focus platform's country shares against its matching peer list.

    The research platform pairs with the peers' other items and the theses
    platform with the peers' theses. Countries listed on either side appear.
    """
    pairs = [(FOCUS_A, PEER_OTHER), (FOCUS_B, PEER_THESES)]
    out = None
    for focus, peer in pairs:
        f = comparison.where(F.col("segment") == focus).select(
            F.col("country").alias("_fc"), F.col("share").alias("focus_share"), F.lit(True).alias("_in_focus")
        )
        p = comparison.where(F.col("segment") == peer).select(
            F.col("country").alias("_pc"), F.col("share").alias("peer_share")
        )
        joined = f.join(p, F.col("_fc").eqNullSafe(F.col("_pc")), "full").select(
            F.lit(focus).alias("segment"),
            F.when(F.col("_in_focus"), F.col("_fc"))
            .otherwise(F.col("_pc"))
            .alias("country"),
            "focus_share",
            "peer_share",
        )
        out = joined if out is None else out.unionByName(joined)
    return out.withColumn("gap", F.col("focus_share") - F.col("peer_share"))

"""usagelens: compare content platforms by how their items are downloaded.

From monthly download reports the library works out each item's downloads in
the year starting with its first download, places items in top 10, 25 and 50 %
tiers within their own type, and produces platform scorecards, item-type mixes
and top-country comparisons against a chosen group of peers. Every step is a
DataFrame transformation of Spark built-ins.
"""

from usagelens.config import DEFAULTS, Params

__all__ = ["DEFAULTS", "Params"]

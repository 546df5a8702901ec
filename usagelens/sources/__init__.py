"""Sources and sinks: Parquet report tables, CSV report files, published tables."""

from usagelens.sources.tables import (
    COUNTRY_REPORTS,
    ITEM_REPORTS,
    PLATFORM_REGISTRY,
    REPORT_FILES,
    current_table,
    publish_table,
    read_table,
    shared_dir,
    table_path,
)

__all__ = [
    "COUNTRY_REPORTS",
    "ITEM_REPORTS",
    "PLATFORM_REGISTRY",
    "REPORT_FILES",
    "current_table",
    "publish_table",
    "read_table",
    "shared_dir",
    "table_path",
]

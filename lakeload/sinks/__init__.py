"""Sinks: Parquet tables, staging and curated datasets, reject logs, clustered copies."""

from lakeload.sinks.files import (
    bulk_load,
    layout_report,
    write_clustered,
    write_curated,
    write_rejects,
    write_staging,
)
from lakeload.sinks.tables import ParquetTable, append_to_catalog

__all__ = [
    "ParquetTable",
    "append_to_catalog",
    "bulk_load",
    "layout_report",
    "write_clustered",
    "write_curated",
    "write_rejects",
    "write_staging",
]

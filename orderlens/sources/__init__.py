"""Sources and sinks: declared schemas, Parquet and CSV readers, committed result tables."""

from orderlens.sources.schemas import CUSTOMERS, MILESTONES, ORDERS, PAYMENTS, REVIEWS, SCHEMAS
from orderlens.sources.sinks import job_folder, publish, read_published, work_root
from orderlens.sources.tables import MarketTables, MissingColumnError, read_csv_table, read_table

__all__ = [
    "CUSTOMERS",
    "MILESTONES",
    "ORDERS",
    "PAYMENTS",
    "REVIEWS",
    "SCHEMAS",
    "MarketTables",
    "MissingColumnError",
    "job_folder",
    "publish",
    "read_csv_table",
    "read_published",
    "read_table",
    "work_root",
]

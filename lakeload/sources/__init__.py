"""Sources: Excel workbooks, delimited text, Parquet and SQL databases."""

from lakeload.sources.excel import decode_workbooks, read_excel

__all__ = ["decode_workbooks", "read_excel"]

"""Reading and writing the tables the jobs work on."""

from nextproduct.sources.tables import read_table

__all__ = ["read_table"]

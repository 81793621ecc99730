"""Read input tables and landed files, and write results."""

from refreshops.sources.store import TableStore
from refreshops.sources.tables import DataDir, Tables
from refreshops.sources.working_copies import WorkingCopies

__all__ = ["DataDir", "TableStore", "Tables", "WorkingCopies"]

"""Table schemas, file formats and the folders results are written to."""

from ratewise.sources.tables import SCHEMAS, read_table
from ratewise.sources.csv import export_single_csv, read_csv_header, read_headerless, write_csv
from ratewise.sources.storage import job_dir, publish_snapshot, read_snapshot

__all__ = [
    "SCHEMAS",
    "read_table",
    "export_single_csv",
    "read_csv_header",
    "read_headerless",
    "write_csv",
    "job_dir",
    "publish_snapshot",
    "read_snapshot",
]

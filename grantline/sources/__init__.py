"""Readers, writers and storage layouts.

* ``feeds``     - the six raw feeds, read by column name with the null-token rule.
* ``files``     - headed CSV/TSV text and JSON report files.
* ``tables``    - publishing cleaned tables under names, and lookup layouts.
* ``workspace`` - the shared folder jobs write to when no folder is given.
"""

from grantline.sources.feeds import FEEDS, Feed, read_feed, read_feed_tsv
from grantline.sources.files import read_clean_csv, write_clean_csv, write_json_report
from grantline.sources.tables import publish_table, sql_over_tables, write_lookup_layout, lookup
from grantline.sources.workspace import reliable_checkpoint, shared_dir, work_path

__all__ = [
    "FEEDS",
    "Feed",
    "read_feed",
    "read_feed_tsv",
    "read_clean_csv",
    "write_clean_csv",
    "write_json_report",
    "publish_table",
    "sql_over_tables",
    "reliable_checkpoint",
    "write_lookup_layout",
    "lookup",
    "shared_dir",
    "work_path",
]

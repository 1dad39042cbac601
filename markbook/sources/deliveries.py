"""Feed discovery in a source folder.

Each feed is either a Parquet table such as `grade_feed.parquet`, or CSV files with headers such as
`grades*.csv` or `grades/*.csv`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from markbook.schemas import FEEDS, STUDENT_FEED, Feed, to_ddl
from markbook.sources.csv_files import read_csv_delivery
from markbook.sources.feeds import Delivery
from markbook.sources.files import Folder, escape_glob
from markbook.sources.tables import TABLE_SCHEMAS


class IncompleteDeliveryError(LookupError):
    """Raised when a source folder is missing a required `feed` or contains it as both Parquet and CSV."""

    def __init__(self, feed: Feed, reason: str) -> None:
        super().__init__(f"{feed.table} {reason}")
        self.feed = feed


def find_feeds(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Map each feed's label to its path or glob in `source_dir`. Only student snapshots are optional."""
    folder = Folder(spark, source_dir)
    if not folder.exists():
        raise FileNotFoundError(f"{source_dir} does not exist")
    feed_paths = {}
    for feed in FEEDS:
        patterns = (
            f"{feed.table}.parquet",
            f"{{{feed.label}*.csv,{feed.label}/*.csv}}",
        )
        matched_patterns = list(filter(folder.last_match, patterns))
        if len(matched_patterns) > 1:
            raise IncompleteDeliveryError(
                feed, f"is ambiguous: {source_dir} holds both {' and '.join(patterns)}"
            )
        if matched_patterns:
            feed_paths[feed.label] = (
                f"{escape_glob(folder.location)}/{matched_patterns[0]}"
            )
        elif feed is not STUDENT_FEED:
            raise IncompleteDeliveryError(
                feed, f"is absent: {source_dir} holds neither {' nor '.join(patterns)}"
            )
    return feed_paths


def read_delivery(
    spark: SparkSession, path: str, feed: Feed, multiline: bool = False
) -> Delivery:
    """Read a feed as Parquet if `path` ends in `.parquet`, and as CSV otherwise."""
    if path.rstrip("/").endswith(".parquet"):
        return Delivery(
            spark.read.schema(to_ddl(TABLE_SCHEMAS[feed.table])).parquet(path)
        )
    return read_csv_delivery(spark, path, feed, multiline)

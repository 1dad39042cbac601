"""Versioned warehouse manifests that record which Parquet folders make up each table."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import Any

from markbook.sources.files import Folder


class ConcurrentUpdateError(RuntimeError):
    """Another job committed first. None of this update's changes are visible; retry it."""


@dataclass
class StoredTable:
    """A table's schema and data locations. `staging` tables hold internal state and quarantined rows, not output.

    If only some of a folder's files are still in use, `folders` lists those files instead.
    """

    columns: dict[str, str]
    folders: list[str] = field(default_factory=list)
    staging: bool = False


@dataclass
class Manifest:
    """Metadata for one committed version of a warehouse.

    `marks` holds the progress markers of loads and streams, `resets` counts how many times the
    warehouse was reset, and `namespace` is its SQL catalog namespace, if registered.
    """

    version: int = 0
    resets: int = 0
    namespace: str | None = None
    tables: dict[str, StoredTable] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, root: Folder) -> Manifest:
        """Return the latest manifest under `root`, or an empty one if none exists.

        Versions are contiguous, so an exponential search finds the latest without listing them all.
        """
        version, step = 0, 1
        while root.exists(_manifest_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if root.exists(_manifest_path(version + step)):
                version += step
        if not version:
            return cls()
        content = json.loads(root.read_text(_manifest_path(version)))
        tables = {
            table: StoredTable(**entry)
            for table, entry in content.pop("tables").items()
        }
        return cls(tables=tables, **content)

    def publish(self, root: Folder) -> None:
        """Commit this manifest as the next version."""
        self.version += 1
        try:
            root.publish_text(_manifest_path(self.version), json.dumps(asdict(self)))
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{root.location} changed during this update"
            ) from error


def _manifest_path(version: int) -> str:
    return f"manifests/{version:012d}.json"

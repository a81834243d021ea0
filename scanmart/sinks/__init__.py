"""Writers: published mart snapshots and dated report bundles."""

from scanmart.sinks.snapshots import SnapshotStore
from scanmart.sinks.bundle import export_bundle

__all__ = ["SnapshotStore", "export_bundle"]

"""Writers for quarantine datasets."""

from ridecast.sinks.quarantine import overwrite_quarantine, write_versioned_quarantine

__all__ = ["overwrite_quarantine", "write_versioned_quarantine"]

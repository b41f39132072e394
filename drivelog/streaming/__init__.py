"""Structured Streaming form of the export: reorder, gate and bracket per dataset as messages
arrive, flush at each dataset's end marker. See ``drivelog.streaming.align``."""

__all__ = [
           ]

"""Image format detection from leading bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading bytes of each encoding, as hex: JPEG start-of-image and the PNG signature.
SIGNATURES = {"jpg": "FFD8FF", "png": "89504E470D0A1A0A"}


def sniff_format(data: Column) -> Column:
    """``jpg`` or ``png`` by the payload's leading bytes, NULL otherwise (also empty or NULL)."""
    expr = None
    for name, sig in SIGNATURES.items():
        hit = F.hex(F.substring(data, 1, len(sig) // 2)) == F.lit(sig)
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr


def is_compressed(fmt: Column) -> Column:
    """A frame is compressed when its declared format contains ``compressed``."""
    return F.coalesce(F.instr(fmt, "compressed") > 0, F.lit(False))

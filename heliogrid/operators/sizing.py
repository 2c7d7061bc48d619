"""Size-checked broadcasting and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.session import checkpoint_dir

# Largest number of rows a join side may have and still be broadcast. The
# sides broadcast here are narrow (ids and coordinates, under 100 bytes a row),
# so this keeps a broadcast well under a few hundred megabytes.
MAX_BROADCAST_ROWS = 2_000_000


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage.

    The data survives the loss of any executor, and later stages (and
    iterations) do not recompute the scans that produced it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, materialize: bool = True) -> DataFrame:
    """Count ``df`` and mark it for broadcast only if it is small enough.

    With ``materialize`` the side is first checkpointed, so the count and the
    join do not both recompute an expensive lineage; a plain table scan can
    skip that. Beyond the bound the side is returned unmarked, so the join
    falls back to a shuffle join on its keys.
    """
    side = cut_lineage(df) if materialize else df
    if side.count() <= max_rows:
        return F.broadcast(side)
    return side

"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root

# Row bound under which a dimension (catalogue, ticker map, watchlist, company
# list, per-company document index) is broadcast. These tables hold a few short
# text columns, so the bound keeps a broadcast within tens of megabytes.
BROADCAST_MAX_ROWS = 500_000


class Dimension:
    """A small side of joins whose row count was checked once.

    Projections and de-duplications of a checked dimension hold no more rows
    than it does, so they inherit its broadcast decision without another check.
    """

    def __init__(self, df: DataFrame, small: bool):
        self.df = df
        self.small = small

    def side(self, *columns: str, distinct: bool = False) -> DataFrame:
        """The dimension (or some of its columns) as a join side, broadcast when small."""
        d = self.df.select(*columns) if columns else self.df
        if distinct:
            d = d.distinct()
        return F.broadcast(d) if self.small else d


def bounded_dimension(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = False,
                      bound_by: DataFrame | None = None) -> Dimension:
    """Check that ``df`` holds at most ``max_rows`` rows; the check reads at most ``max_rows + 1``.

    ``bound_by`` is a stored table ``df`` is derived from without multiplying
    rows (filters, projections, de-duplication, lookups on a unique key): its
    row count bounds ``df``'s and is read from a plain scan. With
    ``materialize`` the rows are first written with ``checkpoint()`` to the
    session's shared checkpoint folder, so an expensive dimension is computed
    once for the check and the joins. Above the bound the dimension joins by
    shuffle instead of exhausting executor memory.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    counted = df if bound_by is None else bound_by
    n = counted.limit(max_rows + 1).count()
    return Dimension(df, n <= max_rows)


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, materialize: bool = False,
                         bound_by: DataFrame | None = None) -> DataFrame:
    """``df`` as a join side, marked for broadcast only when it holds at most ``max_rows`` rows."""
    return bounded_dimension(df, max_rows, materialize, bound_by).side()

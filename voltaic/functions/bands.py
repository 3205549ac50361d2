"""Outside-temperature bands.

The lower edge of each band is inclusive. A missing or NaN temperature falls
into the hottest band, as the published tables do; pass ``null_label`` to
give missing ones a band of their own instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges in degrees C and the labels of the bands they delimit.
BAND_EDGES = [0.0, 10.0, 20.0, 30.0]
BAND_LABELS = ["1. < 0C", "2. 0-10C", "3. 10-20C", "4. 20-30C", "5. 30C+"]
# Short labels used by the chart grids.
SHORT_BAND_LABELS = ["< 0", "0-10", "10-20", "20-30", "30+"]


def temp_band(
    col: Column | str,
    labels: list[str] = BAND_LABELS,
    edges: list[float] = BAND_EDGES,
    null_label: str | None = None,
) -> Column:
    """Label of the band that ``col`` falls in (``len(edges) + 1`` labels)."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for edge, label in zip(edges, labels):
        cond = c < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(labels[-1]))
    if null_label is not None:
        expr = F.when(c.isNull(), F.lit(null_label)).otherwise(expr)
    return expr

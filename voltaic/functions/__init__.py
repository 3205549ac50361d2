"""Column expressions used across the operators; all are JVM-side built-ins."""

from voltaic.functions.bands import BAND_LABELS, SHORT_BAND_LABELS, temp_band
from voltaic.functions.geo import haversine_km
from voltaic.functions.numeric import round_half_away, safe_pct

__all__ = [
    "BAND_LABELS",
    "SHORT_BAND_LABELS",
    "temp_band",
    "haversine_km",
    "round_half_away",
    "safe_pct",
]

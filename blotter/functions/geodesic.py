"""Distance on the WGS-84 ellipsoid as a built-in column expression.

Uses the Andoyer-Lambert first-order flattening correction to the spherical
distance (Meeus, *Astronomical Algorithms*, chapter "The Earth's Globe"). On
city-sized distances its error against Vincenty's inverse method stays below
1 m (relative error under 1e-5). It is about 14 m off at 12,600 km and
degrades towards antipodal points, where it is not meant to be used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in km and flattening.
WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563

# Floor for denominators, so equal points give exactly 0 without dividing by zero.
_TINY = 1e-300


def _col(c: Column | str | float) -> Column:
    if isinstance(c, str):
        return F.col(c)
    if isinstance(c, Column):
        return c
    return F.lit(float(c))


def geodesic_km(lat1: Column | str | float, lon1: Column | str | float,
                lat2: Column | str | float, lon2: Column | str | float) -> Column:
    """Ellipsoidal distance in km between two points in degrees; null if any input is null."""
    # Half sums and differences are taken in degrees before converting, so
    # mirror-image points give bit-identical distances and ties stay ties.
    a1, o1, a2, o2 = _col(lat1), _col(lon1), _col(lat2), _col(lon2)
    big_p = F.pow(F.sin(F.radians((a1 + a2) / 2)), 2)
    big_g = F.pow(F.sin(F.radians((a1 - a2) / 2)), 2)
    big_l = F.pow(F.sin(F.radians((o1 - o2) / 2)), 2)
    s = big_g * (1 - big_l) + (1 - big_p) * big_l
    c = (1 - big_g) * (1 - big_l) + big_p * big_l
    omega = F.atan2(F.sqrt(s), F.sqrt(c))
    r = F.sqrt(s * c) / F.greatest(omega, F.lit(_TINY))
    h1 = (3 * r - 1) * big_p * (1 - big_g) / F.greatest(2 * c, F.lit(_TINY))
    h2 = (3 * r + 1) * (1 - big_p) * big_g / F.greatest(2 * s, F.lit(_TINY))
    return 2 * omega * WGS84_A_KM * (1 + WGS84_F * (h1 - h2))


# The same formula in SQL, for engines that run plain SQL over the same tables.
GEODESIC_KM_SQL = """
2 * atan2(sqrt({s}), sqrt({c})) * 6378.137 * (1 + (1 / 298.257223563) * (
  (3 * sqrt({s} * {c}) / greatest(atan2(sqrt({s}), sqrt({c})), 1e-300) - 1) * {P} * (1 - {G}) / greatest(2 * {c}, 1e-300)
  - (3 * sqrt({s} * {c}) / greatest(atan2(sqrt({s}), sqrt({c})), 1e-300) + 1) * (1 - {P}) * {G} / greatest(2 * {s}, 1e-300)))
"""


def geodesic_km_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL text of :func:`geodesic_km` over four column expressions in degrees."""
    big_p = f"pow(sin(radians(({lat1} + {lat2}) / 2)), 2)"
    big_g = f"pow(sin(radians(({lat1} - {lat2}) / 2)), 2)"
    big_l = f"pow(sin(radians(({lon1} - {lon2}) / 2)), 2)"
    s = f"({big_g} * (1 - {big_l}) + (1 - {big_p}) * {big_l})"
    c = f"((1 - {big_g}) * (1 - {big_l}) + {big_p} * {big_l})"
    return "(" + GEODESIC_KM_SQL.format(s=s, c=c, P=big_p, G=big_g).strip() + ")"

"""Column functions: parsing, code tables and geodesic distance.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from blotter.functions.codes import (
    DESCENT_LABELS,
    KNOWN_DESCENT_CODES,
    PARTS_OF_DAY,
    decode_descent,
    is_firearm,
    is_present,
    normal_location,
    part_of_day,
)
from blotter.functions.geodesic import geodesic_km
from blotter.functions.parsing import (
    REPORT_TIME_FORMAT,
    parse_money,
    parse_report_time,
    read_int,
    read_zip5,
    utc_date,
)

"""Constants for the service region and default dates for jobs."""

UTC_OFFSET_S = 2 * 3600

# Inclusive bounds, in WGS84 degrees, within which the national grid projection is used.
LONGITUDE_BOUNDS = (12, 23)
LATITUDE_BOUNDS = (47, 52)

# The town centre as (longitude, latitude).
CENTRE = (14.420917, 50.087008)

SERVICE_DATE = "2025-07-08"
OBSERVED_DATE = "2025-07-11"

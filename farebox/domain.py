"""Constants for the taxi service and its data pipeline."""

# Bounding box of the New York City service area, in degrees (inclusive).
LATITUDE_BOUNDS = (40.477, 40.917)
LONGITUDE_BOUNDS = (-74.259, -73.700)

# Fare parameters. Distance is planar, with the same scale on both axes.
KM_PER_DEGREE = 111
RATES_PER_KM = (1.8, 3.2)
MINIMUM_FARE = 3.0

# Decimal precision of stored ride values.
COORDINATE_DECIMALS = 6
AMOUNT_DECIMALS = 2

# Ride statuses and their relative frequencies, out of 20 rides.
COMPLETED = "completed"
CANCELLED = "cancelled"
IN_PROGRESS = "in_progress"
STATUS_WEIGHTS = {COMPLETED: 14, CANCELLED: 3, IN_PROGRESS: 3}

# Account id formats as (prefix, minimum digits), and the number of generated accounts.
DRIVER_ID_FORMAT = ("driver_", 3)
PASSENGER_ID_FORMAT = ("passenger_", 4)
NUM_DRIVERS = 200
NUM_PASSENGERS = 500

# Log message categories.
WELL_FORMED = "well_formed"
BLANK = "blank"
MALFORMED = "malformed"

# Pipeline settings.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
NUM_LOG_PARTITIONS = 4
MAX_OUT_OF_ORDER_SECONDS = 5
COMMIT_INTERVAL_SECONDS = 30
REFRESH_INTERVAL_SECONDS = 30
FRESHNESS_SLA_SECONDS = COMMIT_INTERVAL_SECONDS + REFRESH_INTERVAL_SECONDS
STALL_THRESHOLD_SECONDS = 2 * COMMIT_INTERVAL_SECONDS
TARGET_FILE_BYTES = 128 * 1024 * 1024
NUM_TOP_DRIVERS = 10

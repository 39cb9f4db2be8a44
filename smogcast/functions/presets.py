"""Domain constants: valid ranges, default readings, index breakpoints and category bands.

These values define the semantics of the cleaning, forecasting and calibration jobs, so they are
kept together here in their natural order.
"""

from __future__ import annotations

# Pollutant columns (feed names), in the order the feeds deliver them.
POLLUTANTS = [
    "pm2_5", "pm10", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide",
    "ozone", "dust", "aerosol_optical_depth",
]

# Weather measurement columns (doubles), in feed order.
WEATHER_DOUBLES = [
    "temperature_2m", "relative_humidity_2m", "dew_point_2m", "precipitation", "pressure_msl",
    "surface_pressure", "cloud_cover", "cloud_cover_low", "cloud_cover_mid", "cloud_cover_high",
    "wind_speed_10m", "wind_gusts_10m", "wind_direction_10m",
]

TARGET = "us_aqi"

# Physically valid inclusive ranges; values outside become null.
VALID_RANGES = {
    "pm2_5": (0.0, 2000.0),
    "pm10": (0.0, 4000.0),
    "carbon_monoxide": (0.0, 15000.0),
    "nitrogen_dioxide": (0.0, 1000.0),
    "sulphur_dioxide": (0.0, 1000.0),
    "ozone": (0.0, 600.0),
    "dust": (0.0, 5000.0),
    "aerosol_optical_depth": (0.0, 10.0),
    "us_aqi": (0.0, 1000.0),
    "relative_humidity_2m": (0.0, 100.0),
    "dew_point_2m": (-40.0, 50.0),
    "wind_gusts_10m": (0.0, 200.0),
    "precipitation": (0.0, 500.0),
    "pressure_msl": (900.0, 1100.0),
    "cloud_cover": (0.0, 100.0),
}

# Columns whose negatives are raised to zero.
NON_NEGATIVE = POLLUTANTS + ["us_aqi"]

# Columns capped at whole-table order statistics, and the two quantile levels.
WINSOR_COLUMNS = POLLUTANTS + ["us_aqi", "dew_point_2m", "wind_gusts_10m"]
WINSOR_LOWER = 0.005
WINSOR_UPPER = 0.997

# Columns dropped before cleaning when present (derived indices and unused extras).
DROP_COLUMNS = [
    "eu_aqi", "eu_aqi_pm10", "eu_aqi_pm25", "rain_mm", "solar_radiation_wm2",
    "us_aqi_no2", "us_aqi_pm10", "us_aqi_pm25", "week_of_year",
]

# Defaults for forecast-payload readings that are absent, short or null.
PAYLOAD_DEFAULTS = {
    "pm2_5": 50.0,
    "pm10": 80.0,
    "carbon_monoxide": 500.0,
    "nitrogen_dioxide": 30.0,
    "sulphur_dioxide": 10.0,
    "ozone": 50.0,
    "dust": 10.0,
    "aerosol_optical_depth": 0.3,
    "relative_humidity_2m": 60.0,
    "dew_point_2m": 15.0,
    "wind_speed_10m": 15.0,
    "wind_gusts_10m": 20.0,
    "wind_direction_10m": 180.0,
    "pressure_msl": 1013.0,
    "surface_pressure": 1013.0,
    "cloud_cover": 30.0,
    "cloud_cover_low": 0.0,
    "cloud_cover_mid": 0.0,
    "cloud_cover_high": 0.0,
    "is_day": 1,
}

# Weather variables carried by a forecast weather body, and pollutants of the pollution body.
PAYLOAD_WEATHER_VARS = [
    "relative_humidity_2m", "dew_point_2m", "wind_speed_10m", "wind_gusts_10m",
    "wind_direction_10m", "pressure_msl", "surface_pressure", "cloud_cover", "cloud_cover_low",
    "cloud_cover_mid", "cloud_cover_high", "is_day",
]
PAYLOAD_POLLUTION_VARS = POLLUTANTS

# Most hours a calibrated forecast returns per request.
FORECAST_MAX_HOURS = 48

# Manual what-if request fields: inclusive valid ranges, in validation order.
SCENARIO_RANGES = [
    ("pm2_5", 0.0, 2000.0),
    ("pm10", 0.0, 4000.0),
    ("o3", 0.0, 600.0),
    ("no2", 0.0, 1000.0),
    ("so2", 0.0, 1000.0),
    ("co", 0.0, 15000.0),
    ("dust", 0.0, 5000.0),
    ("aod", 0.0, 10.0),
    ("humidity", 0.0, 100.0),
    ("dew_point", -40.0, 50.0),
    ("pressure", 900.0, 1100.0),
    ("cloud_cover", 0.0, 100.0),
    ("wind_gusts", 0.0, 200.0),
    ("precipitation", 0.0, 500.0),
    ("is_raining", 0, 1),
    ("heavy_rain", 0, 1),
    ("is_weekend", 0, 1),
    ("month", 1, 12),
]

# Defaults that fill null what-if fields.
SCENARIO_DEFAULTS = {
    "pm2_5": 50.0, "pm10": 80.0, "co": 500.0, "no2": 30.0, "so2": 10.0, "o3": 50.0,
    "dust": 10.0, "aod": 0.3, "humidity": 60.0, "dew_point": 15.0, "wind_gusts": 20.0,
    "pressure": 1013.0, "cloud_cover": 30.0, "precipitation": 0.0, "is_raining": 0,
    "heavy_rain": 0,
}

# Request field name -> feed name.
SCENARIO_TO_FEED = {
    "pm2_5": "pm2_5", "pm10": "pm10", "co": "carbon_monoxide", "no2": "nitrogen_dioxide",
    "so2": "sulphur_dioxide", "o3": "ozone", "dust": "dust", "aod": "aerosol_optical_depth",
    "humidity": "relative_humidity_2m", "dew_point": "dew_point_2m", "wind_gusts": "wind_gusts_10m",
    "precipitation": "precipitation", "pressure": "pressure_msl", "cloud_cover": "cloud_cover",
}

# Feed name -> unit-suffixed name used by the uncalibrated forecaster.
UNIT_SUFFIXED = {
    "pm2_5": "pm2_5_ugm3", "pm10": "pm10_ugm3", "carbon_monoxide": "co_ugm3",
    "nitrogen_dioxide": "no2_ugm3", "sulphur_dioxide": "so2_ugm3", "ozone": "o3_ugm3",
    "dust": "dust_ugm3", "aerosol_optical_depth": "aod", "relative_humidity_2m": "humidity_percent",
    "dew_point_2m": "dew_point_c", "wind_gusts_10m": "wind_gusts_kmh",
    "pressure_msl": "pressure_msl_hpa", "cloud_cover": "cloud_cover_percent",
}

# Indian (CPCB) breakpoints: (c_lo, c_hi, i_lo, i_hi) per segment; the first matching segment wins.
PM25_BREAKPOINTS = [
    (0, 30, 0, 50), (30, 60, 51, 100), (60, 90, 101, 200),
    (90, 120, 201, 300), (120, 250, 301, 400), (250, 5000, 401, 5000),
]
PM10_BREAKPOINTS = [
    (0, 50, 0, 50), (50, 100, 51, 100), (100, 250, 101, 200),
    (250, 350, 201, 300), (350, 430, 301, 400), (430, 5000, 401, 5000),
]
# Slope applied above the last segment.
ABOVE_SCALE_SLOPE = 1.5

# Indian index categories: upper bound (inclusive), name, emoji, colour.
INDIAN_CATEGORIES = [
    (50, "Good", "🟢", "#00e400"),
    (100, "Satisfactory", "🟡", "#ffff00"),
    (200, "Moderate", "🟠", "#ff7e00"),
    (300, "Poor", "🔴", "#ff0000"),
    (400, "Very Poor", "🟣", "#8f3f97"),
    (None, "Severe", "🟤", "#7e0023"),
]

# US index categories: upper bound (inclusive), name.
US_CATEGORIES = [
    (50, "Good"), (100, "Moderate"), (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"), (300, "Very Unhealthy"), (None, "Hazardous"),
]

# Indian PM2.5 bands: upper bound (inclusive), name.
PM25_INDIA_BANDS = [
    (30, "Good"), (60, "Satisfactory"), (90, "Moderate"), (120, "Poor"),
    (250, "Very_Poor"), (None, "Severe"),
]

# Humidity bands (upper bound exclusive) and wind-gust bands (km/h, upper bound exclusive).
HUMIDITY_BANDS = [(30, "Dry"), (60, "Comfortable"), (80, "Humid"), (None, "Very_Humid")]
WIND_BANDS = [(5, "Calm"), (15, "Light"), (30, "Moderate"), (50, "Strong"), (None, "Very_Strong")]

# Rain thresholds (mm).
RAIN_THRESHOLD = 0.0
HEAVY_RAIN_THRESHOLD = 7.5

# Seasons by month and time-of-day bands by hour [start, end).
SEASONS = [((12, 1, 2), "Winter"), ((3, 4, 5), "Summer"), ((6, 7, 8, 9), "Monsoon")]
SEASON_OTHER = "Post_Monsoon"
TIME_OF_DAY = [
    (5, 9, "Early_Morning"), (9, 12, "Morning"), (12, 15, "Afternoon"),
    (15, 18, "Evening"), (18, 21, "Night"),
]
TIME_OF_DAY_OTHER = "Late_Night"

# Festival period, inclusive month-day bounds, every year.
FESTIVAL_START = (10, 15)
FESTIVAL_END = (11, 15)
# Crop-residue burning months.
CROP_BURNING_MONTHS = (10, 11)

# Severe-episode thresholds (raw PM2.5 / PM10) that trigger the index floor.
SEVERE_PM25 = 250.0
SEVERE_PM10 = 350.0

# Seasonal multipliers by month group: North class, then every other class.
SEASONAL_MULTIPLIERS = [
    ((11, 12, 1), 1.18, 1.08),
    ((2, 3, 4, 5), 1.10, 1.05),
    ((6, 7, 8, 9), 0.96, 0.94),
    ((10,), 1.14, 1.05),
]
# Weather damping: cloud weight and full-scale %, wind weight and full-scale km/h, clip bounds.
DAMPING_CLOUD_WEIGHT = 0.35
DAMPING_CLOUD_FULL = 100.0
DAMPING_WIND_WEIGHT = 0.25
DAMPING_WIND_FULL = 30.0
DAMPING_MIN = 0.65
DAMPING_MAX = 1.0
# PM10 gets this share of the PM2.5 adjustment; NO2 in North and Metro rises by this times damping.
PM10_BIAS_SHARE = 0.97
NO2_URBAN_BIAS = 0.08
URBAN_CLASSES = ("North", "Metro")

# Label strata edges (right-closed bins).
STRATA_EDGES = [0, 50, 100, 150, 200, 300, 500, 1000]

# Acceptance thresholds: criterion, comparison, threshold.
ACCEPTANCE = [("r2", ">=", 0.90), ("rmse", "<=", 15.0), ("mae", "<=", 10.0), ("within_25", ">=", 90.0)]

# Within-N-points accuracy levels.
WITHIN_LEVELS = [5, 10, 25, 50]

# Smallest divisor of the percentage error of the AQI models.
MAPE_EPS = 2.220446049250313e-16
# Offset of the percentage error of the load forecasts.
LOAD_MAPE_EPS = 1e-8

# Generation-mix shares of the mean forecast load.
GENERATION_SHARES = [
    ("nuclear", 0.18), ("coal", 0.19), ("natural_gas", 0.40), ("hydro", 0.07),
    ("wind", 0.10), ("solar", 0.04), ("other", 0.02),
]

# Load-forecast presets: name, lookback L, horizon H, most recent samples kept (None = all).
LOAD_PRESETS = [("daily", 72, 24, None), ("weekly", 168, 168, 50000), ("monthly", 336, 720, 20000)]
LOAD_LAGS = [1, 2, 3, 6, 12, 24, 48]
LOAD_TRAILING = [6, 12, 24, 48]
LOAD_MAPE_STEPS = [1, 6, 12, 18, 24]
LOAD_SPLIT = (0.70, 0.85)

# Backfill default window.
BACKFILL_START = "2022-08-05"
BACKFILL_END = "2025-12-09"

# Required features added to a selection when they are candidates.
REQUIRED_FEATURES = ["latitude", "longitude", "month", "city_encoded", "state_encoded", "is_weekend"]
TOP_FEATURES = 30

SEED = 42

# Features of the serving AQI model, in the order it takes them.
SERVING_FEATURES = [
    "wind_gusts_10m", "week_of_year", "state_encoded", "pm2_5", "sulphur_dioxide", "longitude", "surface_pressure",
    "latitude", "dust", "pressure_msl", "pm10", "cloud_cover", "nitrogen_dioxide", "year", "cloud_cover_low",
    "relative_humidity_2m", "month", "carbon_monoxide", "quarter", "wind_speed_10m", "is_day", "city_encoded", "day",
    "ozone", "cloud_cover_high", "is_weekend", "hour", "aerosol_optical_depth", "dew_point_2m", "cloud_cover_mid",
    "wind_direction_10m", "precipitation", "is_raining", "heavy_rain",
]

# Features derived from readings, places and dates by rule.
DERIVED_FEATURES = ["humidity_category", "wind_category", "is_raining", "heavy_rain", "aqi_category",
                    "pm25_category_india", "festival_period", "crop_burning_season"]

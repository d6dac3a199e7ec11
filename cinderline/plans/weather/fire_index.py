"""Compute the Canadian Forest Fire Weather Index (FWI) per location and day from weather lookups.

The equations follow Van Wagner and Pickett (1985); day lengths outside Canada follow Lawson and Armitage (2008).
Each of the three moisture codes depends on its previous day's value, a recurrence that window functions cannot express.
Spark aggregates the log to one row per location and day, and NumPy iterates over the days for a batch of locations.
"""

import numpy as np
import pyarrow as pa
from numpy import exp, log, maximum, minimum, sqrt
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderline.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day
from cinderline.functions.geo import has_valid_coordinates
from cinderline.operators.cleaning import classify_risk
from cinderline.operators.joins import lookup
from cinderline.plans.weather.lookups import read_log
from cinderline.sources.tables import read_table

# Standard start-of-season values for the fine fuel moisture code (FFMC), duff moisture code (DMC) and drought code (DC).
INITIAL_MOISTURE_CODES = (85.0, 6.0, 15.0)

# Monthly values (January to December), keyed by each zone's minimum latitude: effective daylight hours for the DMC,
# and the day-length adjustment for the DC.
DAY_LENGTHS = {
    30: (6.5, 7.5, 9.0, 12.8, 13.9, 13.9, 12.4, 10.9, 9.4, 8.0, 7.0, 6.0),
    10: (7.9, 8.4, 8.9, 9.5, 9.9, 10.2, 10.1, 9.7, 9.1, 8.6, 8.1, 7.8),
    -10: (9.0,) * 12,
    -30: (10.1, 9.6, 9.1, 8.5, 8.1, 7.8, 7.9, 8.3, 8.9, 9.4, 9.9, 10.2),
    -90: (11.5, 10.5, 9.2, 7.9, 6.8, 6.2, 6.5, 7.4, 8.7, 10.0, 11.2, 11.8),
}
DROUGHT_ADJUSTMENTS = {
    20: (-1.6, -1.6, -1.6, 0.9, 3.8, 5.8, 6.4, 5.0, 2.4, 0.4, -1.6, -1.6),
    -20: (1.4,) * 12,
    -90: (6.4, 5.0, 2.4, 0.4, -1.6, -1.6, -1.6, -1.6, -1.6, 0.9, 3.8, 5.8),
}

# Readings outside these ranges are invalid and would corrupt the moisture codes for all subsequent days.
PLAUSIBLE_WEATHER_RANGES = {
    "temperatura_c": (-90, 60),
    "umidade_relativa": (0, 100),
    "velocidade_vento_kmh": (0, 400),
    "precipitacao_mm": (0, 500),
}

# Precipitation accumulation period before each lookup; the public API reports 15-minute totals.
RAIN_PERIOD = MICROS_PER_HOUR // 4

Values = np.ndarray


def fine_fuel_moisture_code(
    prev_ffmc: Values, temperature: Values, humidity: Values, wind: Values, rain: Values
) -> Values:
    """Compute the FFMC, the moisture code for litter and fine fuels, which dry within a day."""
    moisture = 147.2 * (101 - prev_ffmc) / (59.5 + prev_ffmc)
    effective_rain = maximum(rain - 0.5, 0)
    moisture_gain = (
        42.5
        * effective_rain
        * exp(-100 / (251 - moisture))
        * (1 - exp(-6.93 / maximum(effective_rain, 1e-9)))
    )
    moisture = minimum(
        moisture
        + moisture_gain
        + 0.0015 * maximum(moisture - 150, 0) ** 2 * sqrt(effective_rain),
        250,
    )
    humidity_term = exp((humidity - 100) / 10)
    temperature_term = 0.18 * (21.1 - temperature) * (1 - exp(-0.115 * humidity))
    drying_equilibrium = 0.942 * humidity**0.679 + 11 * humidity_term + temperature_term
    wetting_equilibrium = (
        0.618 * humidity**0.753 + 10 * humidity_term + temperature_term
    )
    equilibrium = np.where(
        moisture > drying_equilibrium,
        drying_equilibrium,
        maximum(wetting_equilibrium, moisture),
    )
    humidity_factor = np.where(
        moisture > drying_equilibrium, humidity / 100, 1 - humidity / 100
    )
    rate = (
        (
            0.424 * (1 - humidity_factor**1.7)
            + 0.0694 * sqrt(wind) * (1 - humidity_factor**8)
        )
        * 0.581
        * exp(0.0365 * temperature)
    )
    moisture = equilibrium + (moisture - equilibrium) * 10**-rate
    return minimum(59.5 * (250 - moisture) / (147.2 + moisture), 101)


def duff_moisture_code(
    prev_dmc: Values,
    temperature: Values,
    humidity: Values,
    rain: Values,
    day_length: Values,
) -> Values:
    """Compute the DMC, the moisture code for loose organic layers, which dry within weeks."""
    log_dmc = log(maximum(prev_dmc, 1))
    effective_rain = 0.92 * maximum(rain, 1.5) - 1.27
    slopes = [100 / (0.5 + 0.3 * prev_dmc), 14 - 1.3 * log_dmc]
    slope = np.select([prev_dmc <= 33, prev_dmc <= 65], slopes, 6.2 * log_dmc - 17.2)
    free_moisture = exp(5.6348 - prev_dmc / 43.43) + 1000 * effective_rain / (
        48.77 + slope * effective_rain
    )
    dmc_after_rain = np.where(
        rain > 1.5, maximum(244.72 - 43.43 * log(free_moisture), 0), prev_dmc
    )
    return (
        dmc_after_rain
        + 1.894e-4 * maximum(temperature + 1.1, 0) * (100 - humidity) * day_length
    )


def drought_code(
    prev_dc: Values, temperature: Values, rain: Values, adjustment: Values
) -> Values:
    """Compute the DC, the moisture code for deep, compact layers, which dry over a season."""
    moisture = 800 * exp(-prev_dc / 400) + 3.937 * (0.83 * maximum(rain, 2.8) - 1.27)
    dc_after_rain = np.where(rain > 2.8, maximum(400 * log(800 / moisture), 0), prev_dc)
    return (
        dc_after_rain
        + maximum(0.36 * maximum(temperature + 2.8, 0) + adjustment, 0) / 2
    )


def _compute_moisture_codes(places: pa.Array) -> pa.Array:
    """Compute the daily FFMC, DMC and DC from each location's date-ordered inputs."""
    day_counts = places.value_lengths().to_numpy()
    inputs = places.flatten().flatten().to_numpy().reshape(day_counts.sum(), -1)
    offsets = np.append(0, np.cumsum(day_counts))
    prev_codes = np.tile(INITIAL_MOISTURE_CODES, (len(places), 1))
    codes = np.empty((len(inputs), len(INITIAL_MOISTURE_CODES)))
    for day in range(day_counts.max()):
        active_locations = np.flatnonzero(day_counts > day)
        (ffmc, dmc, dc), row_indices = (
            prev_codes[active_locations].T,
            offsets[active_locations] + day,
        )
        temperature, humidity, wind, rain, day_length, adjustment = inputs[
            row_indices
        ].T
        codes[row_indices, 0] = fine_fuel_moisture_code(
            ffmc, temperature, humidity, wind, rain
        )
        codes[row_indices, 1] = duff_moisture_code(
            dmc, temperature, humidity, rain, day_length
        )
        codes[row_indices, 2] = drought_code(dc, temperature, rain, adjustment)
        prev_codes[active_locations] = codes[row_indices]
    daily_codes = pa.StructArray.from_arrays(list(codes.T), ["ffmc", "dmc", "dc"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), daily_codes)


def _initial_spread_index() -> Column:
    moisture = 147.2 * (101 - F.col("ffmc")) / (59.5 + F.col("ffmc"))
    return (
        0.208
        * F.exp(0.05039 * F.col("wind"))
        * 91.9
        * F.exp(-0.1386 * moisture)
        * (1 + moisture**5.31 / 4.93e7)
    )


def _buildup_index() -> Column:
    dmc, dc = F.col("dmc"), F.col("dc")
    weight = F.coalesce(F.try_divide(0.8 * dc, dmc + 0.4 * dc), F.lit(0.0))
    adjusted_dmc = dmc - (1 - weight) * (0.92 + (0.0114 * dmc) ** 1.7)
    return F.when(dmc <= 0.4 * dc, dmc * weight).otherwise(
        F.greatest(adjusted_dmc, F.lit(0.0))
    )


def _fire_weather_index() -> Column:
    bui = F.col("bui")
    fuel_factor = F.when(bui <= 80, 0.626 * bui**0.809 + 2).otherwise(
        1000 / (25 + 108.64 * F.exp(-0.023 * bui))
    )
    intensity = 0.1 * F.col("isi") * fuel_factor
    return F.when(
        intensity > 1, F.exp(2.72 * (0.434 * F.log(intensity)) ** 0.647)
    ).otherwise(intensity)


def _lookup_by_zone_and_month(zones: dict[int, tuple[float, ...]]) -> Column:
    monthly_values = F.coalesce(
        *(
            F.when(F.col("lat") >= min_lat, F.expr(f"array{values}"))
            for min_lat, values in zones.items()
        )
    )
    return F.element_at(monthly_values, F.month("day")).cast("double")


def noon_weather(
    locations: DataFrame, lookups: DataFrame, rain_period: int = RAIN_PERIOD
) -> DataFrame:
    """Return daily rainfall and each other measure's valid reading nearest noon, per known location and local solar day.

    Each precipitation reading covers `rain_period` microseconds. Readings are averaged per hour, then across hours
    with data, and that rate is extrapolated to a full day so that rainfall does not depend on lookup frequency.
    A day is dropped only if one of the four measures has no reading within its plausible range.
    """
    valid_measures = {
        name: F.when(F.col(name).between(*bounds), F.col(name))
        for name, bounds in PLAUSIBLE_WEATHER_RANGES.items()
    }
    *noon_columns, rain_column = valid_measures
    valid_locations = locations.filter(has_valid_coordinates("lat", "lon")).select(
        "location_id", "lat", "lon"
    )
    readings = lookup(
        lookups.withColumns(valid_measures),
        valid_locations,
        ["location_id"],
        costly=True,
    )

    solar_time = F.unix_micros("requested_at") + F.floor(
        F.col("lon") / 15 * MICROS_PER_HOUR
    )
    day = utc_day(F.timestamp_micros(solar_time)).alias("day")
    time_of_day = F.pmod(solar_time, F.lit(MICROS_PER_DAY))
    noon_sort_key = (F.abs(time_of_day - 12 * MICROS_PER_HOUR), "response_id")
    hourly = readings.groupBy(
        "location_id", "lat", day, F.floor(time_of_day / MICROS_PER_HOUR)
    ).agg(
        *(
            F.min(F.when(F.isnotnull(name), F.struct(*noon_sort_key, name))).alias(name)
            for name in noon_columns
        ),
        F.avg(F.col(rain_column).cast("decimal(9,4)")).alias(rain_column),
    )
    daily = hourly.groupBy("location_id", "lat", "day").agg(
        *(F.min(name)[name].alias(name) for name in noon_columns),
        (F.avg(rain_column).cast("double") * (MICROS_PER_DAY / rain_period)).alias(
            rain_column
        ),
    )
    return daily.dropna()


def daily_fire_index(daily_weather: DataFrame) -> DataFrame:
    """Compute each day's moisture codes (`ffmc`, `dmc`, `dc`), indexes (`isi`, `bui`, `indice_fwi`) and risk class.

    `daily_weather` has the output schema of `noon_weather`. Codes carry forward unchanged across days without data.
    """
    inputs = F.array(
        *PLAUSIBLE_WEATHER_RANGES,
        _lookup_by_zone_and_month(DAY_LENGTHS),
        _lookup_by_zone_and_month(DROUGHT_ADJUSTMENTS),
    )
    # Each location's array holds at most one entry per calendar day, regardless of lookup frequency.
    entries = F.collect_list(F.struct("day", inputs.alias("inputs")))
    series = daily_weather.groupBy("location_id").agg(
        F.array_sort(entries).alias("days")
    )
    codes = F.arrow_udf(
        _compute_moisture_codes, "array<struct<ffmc: double, dmc: double, dc: double>>"
    )(F.col("days.inputs"))
    with_codes = series.withColumn("codes", codes).selectExpr(
        "location_id", "inline(arrays_zip(days, codes))"
    )
    with_codes = with_codes.selectExpr(
        "location_id", "days.day", "days.inputs[2] AS wind", "codes.*"
    )
    with_indexes = with_codes.withColumns(
        {"isi": _initial_spread_index(), "bui": _buildup_index()}
    ).drop("wind")
    return classify_risk(with_indexes.withColumn("indice_fwi", _fire_weather_index()))


def fwi_from_weather(
    spark: SparkSession, data_dir: str, rain_period: int = RAIN_PERIOD
) -> DataFrame:
    """Compute the daily FWI for each location so that current weather can also be assigned a risk class."""
    locations = read_table(spark, data_dir, "locations")
    return daily_fire_index(
        noon_weather(locations, read_log(spark, data_dir), rain_period)
    )

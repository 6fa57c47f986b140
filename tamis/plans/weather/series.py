"""Auditing, cleaning and summarising each station's daily time series.

After deduplication a station has at most one row per day, so the size of every window and group
here is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    dayofmonth,
    explode,
    expr,
    isnull,
    lag,
    least,
    map_from_entries,
    month,
    percentile,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from tamis.functions.dates import period_end, period_number
from tamis.functions.numeric import (
    finite_or_null,
    is_finite,
    nan_to_null,
    nullify_out_of_range,
)
from tamis.operators.duplicates import count_duplicates, distinct_rows
from tamis.operators.lookup import summarise
from tamis.operators.outliers import FENCE_TOLERANCE, is_mad_outlier, tukey_fences
from tamis.operators.reshape import pivot_longer, pivot_wider
from tamis.operators.timeseries import (
    series_window,
    find_calendar_gaps,
    choose_calendar_partition_count,
    fill_calendar,
    interpolate,
)
from tamis.sources.tables import Output, read_table

MEASURES = {
    "temp": "temp_moy_c",
    "humidity": "humidite_pct",
    "rain": "precip_mm",
    "wind": "vent_ms",
}

# In Celsius: plausible daily means for this climate, and the cutoff below which a reading is an
# error code.
VALID_TEMPERATURE_RANGE = (0, 50)
MIN_VALID_READING = -50

# The first and last month of the rainy season.
RAINY_SEASON = (7, 10)

_STATION_KEYS = ["station"]


def _load_readings(spark: SparkSession, source: str, *measures: str) -> DataFrame:
    """Load raw readings for the given measures (all by default), replacing NaN with null."""
    measure_cols = (
        nan_to_null(name).alias(name) for name in measures or MEASURES.values()
    )
    return read_table(spark, source, "meteo").select("station", "jour", *measure_cols)


def _deduplicate_by_station(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and repartition by station for windows over the full date range."""
    n_partitions = choose_calendar_partition_count(readings, "jour", _STATION_KEYS)
    return distinct_rows(readings).repartition(n_partitions, *_STATION_KEYS)


def weather_audit(spark: SparkSession, source: str) -> DataFrame:
    """Audit each station for duplicates, missing dates, nulls and out-of-range temperatures."""
    first_day = F.min("jour")
    last_day = F.max("jour")
    n_days = count("*")
    return summarise(
        count_duplicates(_load_readings(spark, source)),
        _STATION_KEYS,
        first_day=first_day,
        last_day=last_day,
        n_days=n_days,
        n_absent=datediff(last_day, first_day) + 1 - n_days,
        n_repeated=F.sum("copies") - n_days,
        **{
            f"n_{alias}_missing": count_if(isnull(name))
            for alias, name in MEASURES.items()
        },
        n_temp_impossible=count_if(
            ~col("temp_moy_c").between(*VALID_TEMPERATURE_RANGE)
        ),
    )


def station_calendar_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List the ranges of consecutive dates for which a station has no rows."""
    days = read_table(spark, source, "meteo").select("station", "jour").distinct()
    return find_calendar_gaps(days, "jour", _STATION_KEYS)


def weather_clean(
    spark: SparkSession, source: str, output: str | None = None, max_gap_days: int = 5
) -> DataFrame:
    """Nullify out-of-range temperatures, fill in missing dates and interpolate short gaps."""
    valid_temp = nullify_out_of_range("temp_moy_c", *VALID_TEMPERATURE_RANGE)
    readings = _deduplicate_by_station(
        _load_readings(spark, source).withColumn("temp_moy_c", valid_temp)
    )
    is_temp_null = isnull("temp_moy_c")
    days = fill_calendar(readings, "jour", _STATION_KEYS).withColumn(
        "temp_imputee", is_temp_null
    )
    cleaned = interpolate(
        days, "jour", ["temp_moy_c", "humidite_pct"], max_gap_days, _STATION_KEYS
    )
    audit_metrics = {
        "days": count("*"),
        "temperatures_flagged": count_if("temp_imputee"),
        "temperatures_still_missing": count_if(is_temp_null),
    }
    return Output(spark, output).publish_with_journal(
        "weather_clean", cleaned, audit_metrics
    )


def station_climate_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean temperature and rainfall per year for each calendar month a station spans."""
    readings = _load_readings(spark, source, "temp_moy_c", "precip_mm").distinct()
    monthly_summary = summarise(
        readings.withColumn("month_no", month("jour")),
        ["station", "month_no"],
        first=F.min("jour"),
        last=F.max("jour"),
        temp=avg(nullify_out_of_range("temp_moy_c", MIN_VALID_READING)),
        rain=F.sum("precip_mm"),
    )
    stations = summarise(
        monthly_summary,
        _STATION_KEYS,
        first=F.min("first"),
        last=F.max("last"),
        by_month=map_from_entries(
            collect_list(struct("month_no", struct("temp", "rain")))
        ),
    )
    start = period_number("first", "month")
    end = period_number("last", "month")
    station_months = stations.withColumn(
        "period", explode(sequence(start, least(end, start + 11)))
    )
    month_no = month(period_end("period", "month"))
    n_years = year("last") - year("first") + 1
    month_stats = try_element_at("by_month", month_no)
    return station_months.select(
        "station",
        month_no.alias("month_no"),
        n_years.alias("n_years"),
        month_stats["temp"].alias("mean_temp"),
        (zeroifnull(month_stats["rain"]) / n_years).alias("yearly_rain"),
    )


def station_month_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Pivot uncleaned readings to one row per station, month and measure, with a column per day."""
    readings = _load_readings(spark, source).distinct()
    with_date_parts = readings.withColumns(
        {"month_end": F.last_day("jour"), "day": dayofmonth("jour")}
    )
    group_cols = ["station", "month_end"]
    measures = {name: name for name in MEASURES.values()}
    # Repartition by station and month while rows are narrow, so the pivot needs no further shuffle.
    unpivoted = pivot_longer(
        with_date_parts.repartition(*group_cols),
        [*group_cols, "day"],
        measures,
        "measure",
        "value",
    )
    day_cols = {f"day_{day:02d}": day for day in range(1, 32)}
    return pivot_wider(unpivoted, [*group_cols, "measure"], day_cols, "day", "value")


def station_past_features(spark: SparkSession, source: str) -> DataFrame:
    """Build daily temperature forecasting features using only each station's past readings."""
    valid_temp = nullify_out_of_range("temp_moy_c", *VALID_TEMPERATURE_RANGE)
    readings = _deduplicate_by_station(
        _load_readings(spark, source, "temp_moy_c", "precip_mm")
    )
    days = fill_calendar(
        readings.withColumn("temp_moy_c", valid_temp), "jour", _STATION_KEYS
    )
    window = series_window("jour", _STATION_KEYS)
    temp = col("temp_moy_c")
    prior_week = window.rowsBetween(-7, -1)
    prior_days = window.rowsBetween(Window.unboundedPreceding, -1)
    month_window = Window.partitionBy("station", month("jour")).orderBy(year("jour"))
    prior_years = month_window.rangeBetween(Window.unboundedPreceding, -1)
    last_rain_date = F.max(when(finite_or_null("precip_mm") > 0, col("jour"))).over(
        prior_days
    )
    return days.select(
        "station",
        "jour",
        temp,
        month("jour").between(*RAINY_SEASON).alias("rainy_season"),
        lag(temp).over(window).alias("temp_yesterday"),
        when(count(temp).over(prior_week) == 7, avg(temp).over(prior_week)).alias(
            "temp_mean_7"
        ),
        avg(temp).over(prior_years).alias("usual_temp"),
        datediff("jour", last_rain_date).alias("days_since_rain"),
    )


def station_wind_outliers(
    spark: SparkSession, source: str, top_n: int = 5
) -> DataFrame:
    """List each station's wind speed outliers and its ``top_n`` highest readings for review."""
    wind = col("vent_ms")
    station_window = Window.partitionBy("station")
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    return (
        _load_readings(spark, source, "vent_ms")
        .filter(is_finite(wind))
        .distinct()
        .withColumn(
            "wind_rank", row_number().over(station_window.orderBy(wind.desc(), "jour"))
        )
        .withColumn(
            "quartiles", percentile(wind, [0.25, 0.5, 0.75]).over(station_window)
        )
        .withColumn("mad", F.median(F.abs(wind - median)).over(station_window))
        .select(
            "station",
            "jour",
            wind,
            (~wind.between(*tukey_fences(q1, q3, slack=FENCE_TOLERANCE))).alias(
                "tukey_outlier"
            ),
            is_mad_outlier(wind, median, col("mad")).alias("mad_outlier"),
            "wind_rank",
        )
        .filter(expr("tukey_outlier OR mad_outlier") | (col("wind_rank") <= top_n))
    )

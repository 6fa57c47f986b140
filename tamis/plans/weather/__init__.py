"""Plans for daily weather station time series and weather API responses."""

from tamis.plans.weather.series import (
    station_calendar_gaps,
    station_climate_profile,
    station_month_sheet,
    station_past_features,
    station_wind_outliers,
    weather_audit,
    weather_clean,
)
from tamis.plans.weather.service import station_json_flatten

__all__ = [
    "station_calendar_gaps",
    "station_climate_profile",
    "station_json_flatten",
    "station_month_sheet",
    "station_past_features",
    "station_wind_outliers",
    "weather_audit",
    "weather_clean",
]

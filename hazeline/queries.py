"""All dataset queries in one namespace. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from hazeline.plans.ingest.flow import hourly_ingest_flow
from hazeline.plans.ingest.historical import (
    archive_csv_scan,
    historical_silver_load,
    historical_silver_upsert,
)
from hazeline.plans.ingest.hourly import hourly_silver_load
from hazeline.plans.ingest.hourly_upkeep import (
    hourly_silver_catch_up,
    hourly_silver_dedup,
    hourly_silver_upsert,
)
from hazeline.plans.ingest.landing import land_api_payloads, land_saved_answers
from hazeline.plans.insights.aqi_history import (
    aqi_calendar_7d_avg,
    aqi_category_days,
    aqi_category_transitions,
    aqi_seasonal_trend,
    aqi_worst_months,
    aqi_year_over_year,
    pollution_episodes,
    seasonal_anomaly_days,
    worst_days_top10,
)
from hazeline.plans.insights.daily_pollutants import (
    dominant_pollutant_daily,
    particulate_exceedance,
    pollutant_ranking,
)
from hazeline.plans.insights.dashboard import (
    city_ranking_monthly,
    country_aqi_rollup,
    dashboard_daily_extract,
)
from hazeline.plans.insights.hourly_patterns import (
    particulate_rolling_24h,
    pollutant_correlation,
    pollutant_percentiles,
    weekly_cycle_profile,
)
from hazeline.plans.insights.local_sources import local_source_increments
from hazeline.plans.insights.maps import particulate_daily_map
from hazeline.plans.insights.regions import regional_smog_clusters
from hazeline.plans.insights.sketches import (
    approx_distinct_readings,
    approx_pollutant_quantiles,
    approx_weekly_aqi_quantiles,
)
from hazeline.plans.insights.standards import (
    ozone_8h_daily_max,
    particulate_nowcast,
    screened_daily_means,
)
from hazeline.plans.models.imputation import aqi_imputation_model
from hazeline.plans.models.next_day import aqi_next_day_forecast, unhealthy_day_warning
from hazeline.plans.models.reconstruction import coverage_gap_reconstruction
from hazeline.plans.models.station_bias import station_bias_fit
from hazeline.plans.models.station_profiles import station_profile_clusters
from hazeline.plans.models.trend import aqi_trend_model
from hazeline.plans.quality.bronze_audits import (
    archive_gate_report,
    archive_parse_audit,
    bronze_type_drift,
    fetch_outcomes,
    hourly_gate_report,
)
from hazeline.plans.quality.consistency import (
    aqi_consistency_audit,
    bronze_silver_reconciliation,
    stale_answer_report,
    station_register_audit,
)
from hazeline.plans.quality.coverage import (
    coverage_gaps,
    hourly_completeness,
    hourly_gap_fill,
)
from hazeline.plans.quality.data_tests import (
    accepted_category_failures,
    aqi_range_failures,
    negative_pollutant_failures,
    not_null_failures,
    unique_failures,
)
from hazeline.plans.quality.freshness import (
    ingest_lag_report,
    source_freshness,
    station_freshness,
)
from hazeline.plans.quality.sensors import (
    station_level_shifts,
    station_peer_outliers,
    stuck_station_runs,
)
from hazeline.plans.quality.silver_audits import (
    repeated_hour_bias,
    silver_column_profile,
    source_overlap_agreement,
    staging_parse_failures,
)
from hazeline.plans.warehouse.browse import silver_date_range_scan, silver_preview
from hazeline.plans.warehouse.build import backfill_to_marts, warehouse_build
from hazeline.plans.warehouse.dictionary import warehouse_catalog
from hazeline.plans.warehouse.history import aqi_revision_history
from hazeline.plans.warehouse.incremental import (
    mart_daily_aqi_incremental,
    mart_daily_aqi_revised,
)
from hazeline.plans.warehouse.marts import (
    mart_daily_aqi,
    mart_pollutants,
    mart_pollutants_merged,
)
from hazeline.plans.warehouse.staging import stg_historical, stg_hourly
from hazeline.streaming.aggregates import (
    stream_daily_aqi,
    stream_latest_conditions,
    stream_sliding_particulates,
)
from hazeline.streaming.ingest import stream_hourly_ingest, stream_reading_dedup
from hazeline.streaming.monitors import (
    stream_aqi_alerts,
    stream_feed_silences,
    stream_seasonal_excess,
)

__all__ = [
    "accepted_category_failures",
    "approx_distinct_readings",
    "approx_pollutant_quantiles",
    "approx_weekly_aqi_quantiles",
    "aqi_calendar_7d_avg",
    "aqi_category_days",
    "aqi_category_transitions",
    "aqi_consistency_audit",
    "aqi_imputation_model",
    "aqi_next_day_forecast",
    "aqi_range_failures",
    "aqi_revision_history",
    "aqi_seasonal_trend",
    "aqi_trend_model",
    "aqi_worst_months",
    "aqi_year_over_year",
    "archive_csv_scan",
    "archive_gate_report",
    "archive_parse_audit",
    "backfill_to_marts",
    "bronze_silver_reconciliation",
    "bronze_type_drift",
    "city_ranking_monthly",
    "country_aqi_rollup",
    "coverage_gap_reconstruction",
    "coverage_gaps",
    "dashboard_daily_extract",
    "dominant_pollutant_daily",
    "fetch_outcomes",
    "historical_silver_load",
    "historical_silver_upsert",
    "hourly_completeness",
    "hourly_gap_fill",
    "hourly_gate_report",
    "hourly_ingest_flow",
    "hourly_silver_catch_up",
    "hourly_silver_dedup",
    "hourly_silver_load",
    "hourly_silver_upsert",
    "ingest_lag_report",
    "land_api_payloads",
    "land_saved_answers",
    "local_source_increments",
    "mart_daily_aqi",
    "mart_daily_aqi_incremental",
    "mart_daily_aqi_revised",
    "mart_pollutants",
    "mart_pollutants_merged",
    "negative_pollutant_failures",
    "not_null_failures",
    "ozone_8h_daily_max",
    "particulate_daily_map",
    "particulate_exceedance",
    "particulate_nowcast",
    "particulate_rolling_24h",
    "pollutant_correlation",
    "pollutant_percentiles",
    "pollutant_ranking",
    "pollution_episodes",
    "regional_smog_clusters",
    "repeated_hour_bias",
    "screened_daily_means",
    "seasonal_anomaly_days",
    "silver_column_profile",
    "silver_date_range_scan",
    "silver_preview",
    "source_freshness",
    "source_overlap_agreement",
    "staging_parse_failures",
    "stale_answer_report",
    "station_bias_fit",
    "station_freshness",
    "station_level_shifts",
    "station_peer_outliers",
    "station_profile_clusters",
    "station_register_audit",
    "stg_historical",
    "stg_hourly",
    "stream_aqi_alerts",
    "stream_daily_aqi",
    "stream_feed_silences",
    "stream_hourly_ingest",
    "stream_latest_conditions",
    "stream_reading_dedup",
    "stream_seasonal_excess",
    "stream_sliding_particulates",
    "stuck_station_runs",
    "unhealthy_day_warning",
    "unique_failures",
    "warehouse_build",
    "warehouse_catalog",
    "weekly_cycle_profile",
    "worst_days_top10",
]

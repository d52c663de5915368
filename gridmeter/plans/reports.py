"""Report jobs over a folder of meter tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmeter.operators import anomalies, approx, billing, enrich, hours, learn, profiles, quality, runs, summary, usage
from gridmeter.operators.devices import readings_with_devices
from gridmeter.session import run_location
from gridmeter.sources import tables


def _r(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.readings(spark, data_dir)


def _t(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.tariffs(spark, data_dir)


def _d(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.devices(spark, data_dir)


# Enrichment and filters


def enriched_readings(spark, data_dir):
    return enrich.enrich(_r(spark, data_dir))


def derived_current(spark, data_dir):
    return enrich.derive_current(_r(spark, data_dir))


def clean(spark, data_dir):
    return enrich.clean_readings(_r(spark, data_dir))


def with_devices(spark, data_dir):
    return readings_with_devices(_r(spark, data_dir), _d(spark, data_dir))


# Profiles


def peak_by_hour(spark, data_dir):
    return profiles.peak_by_hour(_r(spark, data_dir))


def load_curve(spark, data_dir):
    return profiles.load_curve(_r(spark, data_dir))


def device_load_profile(spark, data_dir):
    return profiles.device_load_profile(_r(spark, data_dir))


def device_peak_hour(spark, data_dir):
    return profiles.device_peak_hour(_r(spark, data_dir))


def weekend_uplift_by_device(spark, data_dir):
    return profiles.weekend_uplift_by_device(_r(spark, data_dir))


def daily_energy(spark, data_dir):
    return profiles.daily_energy(_r(spark, data_dir))


def cumulative_energy(spark, data_dir):
    return profiles.cumulative_energy(_r(spark, data_dir))


def weekly_energy_by_device(spark, data_dir):
    return profiles.weekly_energy_by_device(_r(spark, data_dir))


def monthly_energy_by_device(spark, data_dir):
    return profiles.monthly_energy_by_device(_r(spark, data_dir))


def hourly_device_energy(spark, data_dir):
    return profiles.hourly_device_energy(_r(spark, data_dir))


def top_consumers(spark, data_dir):
    return profiles.top_consumers(_r(spark, data_dir))


def peak_demand_by_device(spark, data_dir):
    return profiles.peak_demand_by_device(_r(spark, data_dir))


def peak_by_hour_by_property_type(spark, data_dir):
    return profiles.peak_by_hour_by_property_type(_r(spark, data_dir), _d(spark, data_dir))


def load_curve_by_property_type(spark, data_dir):
    return profiles.load_curve_by_property_type(_r(spark, data_dir), _d(spark, data_dir))


# Anomalies


def anomaly_by_week(spark, data_dir):
    return anomalies.anomaly_by_week(_r(spark, data_dir))


def anomaly_by_iso_year_week(spark, data_dir):
    return anomalies.anomaly_by_iso_year_week(_r(spark, data_dir))


def device_week_anomalies(spark, data_dir):
    return anomalies.device_week_anomalies(_r(spark, data_dir))


def anomaly_matrix(spark, data_dir):
    return anomalies.anomaly_matrix(_r(spark, data_dir))


def anomaly_rate_by_device(spark, data_dir):
    return anomalies.anomaly_rate_by_device(_r(spark, data_dir))


def anomaly_rate_by_property_type(spark, data_dir):
    return anomalies.anomaly_rate_by_property_type(_r(spark, data_dir), _d(spark, data_dir))


# Billing


def tariff_hour_map(spark, data_dir):
    return billing.tariff_hour_map(_t(spark, data_dir))


def priced_readings(spark, data_dir):
    return billing.priced_readings(_r(spark, data_dir), _t(spark, data_dir))


def cost_by_device(spark, data_dir):
    return billing.cost_by_device(_r(spark, data_dir), _t(spark, data_dir), _d(spark, data_dir))


def device_comparison(spark, data_dir):
    return billing.device_comparison(_r(spark, data_dir), _t(spark, data_dir), _d(spark, data_dir))


def cost_by_property_type(spark, data_dir):
    return billing.cost_by_property_type(_r(spark, data_dir), _t(spark, data_dir), _d(spark, data_dir))


def energy_by_tariff_band(spark, data_dir):
    return billing.energy_by_tariff_band(_r(spark, data_dir), _t(spark, data_dir))


def daily_cost_by_device(spark, data_dir):
    return billing.daily_cost_by_device(_r(spark, data_dir), _t(spark, data_dir))


def cumulative_cost(spark, data_dir):
    return billing.cumulative_cost(_r(spark, data_dir), _t(spark, data_dir))


def tariff_band_share(spark, data_dir):
    return billing.tariff_band_share(_r(spark, data_dir), _t(spark, data_dir))


def monthly_cost_by_device(spark, data_dir):
    return billing.monthly_cost_by_device(_r(spark, data_dir), _t(spark, data_dir), _d(spark, data_dir))


# Sustained load


def run_groups(spark, data_dir):
    return runs.run_groups(_r(spark, data_dir))


def sustained_runs(spark, data_dir):
    return runs.sustained_runs(_r(spark, data_dir))


def sustained_runs_with_gap(spark, data_dir):
    return runs.sustained_runs_with_gap(_r(spark, data_dir))


def high_consumption(spark, data_dir):
    return runs.high_consumption(_r(spark, data_dir))


def run_summary_by_device(spark, data_dir):
    return runs.run_summary_by_device(_r(spark, data_dir))


def sustained_runs_by_week(spark, data_dir):
    return runs.sustained_runs_by_week(_r(spark, data_dir))


# Quality


def reading_constraint_check(spark, data_dir):
    return quality.reading_constraint_check(_r(spark, data_dir))


def device_register_check(spark, data_dir):
    return quality.device_register_check(_d(spark, data_dir))


def duplicate_reading_keys(spark, data_dir):
    return quality.duplicate_reading_keys(_r(spark, data_dir))


def distinct_readings(spark, data_dir):
    return quality.distinct_readings(_r(spark, data_dir))


def orphan_device_readings(spark, data_dir):
    return quality.orphan_device_readings(_r(spark, data_dir), _d(spark, data_dir))


def devices_without_readings(spark, data_dir):
    return quality.devices_without_readings(_r(spark, data_dir), _d(spark, data_dir))


def voltage_quality_by_device(spark, data_dir):
    return quality.voltage_quality_by_device(_r(spark, data_dir))


def current_consistency_check(spark, data_dir):
    return quality.current_consistency_check(_r(spark, data_dir))


def reading_gaps(spark, data_dir):
    return quality.reading_gaps(_r(spark, data_dir))


def daily_completeness(spark, data_dir):
    return quality.daily_completeness(_r(spark, data_dir))


# Overview


def table_counts(spark, data_dir):
    return summary.table_counts(
        {"readings": _r(spark, data_dir), "tariff_rates": _t(spark, data_dir), "devices": _d(spark, data_dir)}
    )


def dataset_summary(spark, data_dir):
    return summary.dataset_summary(_r(spark, data_dir))


def sample_readings(spark, data_dir):
    return summary.sample_readings(_r(spark, data_dir))


def sorted_readings(spark, data_dir):
    return summary.sorted_readings(_r(spark, data_dir))


# Two suppliers' tariffs


def tariff_comparison(spark, data_dir):
    return billing.tariff_comparison(_r(spark, data_dir), _t(spark, data_dir), tables.other_tariffs(spark, data_dir), _d(spark, data_dir))


def tariff_comparison_by_property_type(spark, data_dir):
    return billing.tariff_comparison_by_property_type(
        _r(spark, data_dir), _t(spark, data_dir), tables.other_tariffs(spark, data_dir), _d(spark, data_dir)
    )


# Complete hours and forecasts


def gap_filled_hourly_energy(spark, data_dir):
    return hours.gap_filled_hourly_energy(_r(spark, data_dir))


def hourly_energy_forecast(spark, data_dir):
    return hours.hourly_energy_forecast(_r(spark, data_dir), run_location(spark, "hourly_energy_forecast") + "/model")


def monthly_invoices(spark, data_dir):
    return usage.monthly_invoices(gap_filled_hourly_energy(spark, data_dir), _t(spark, data_dir), _d(spark, data_dir))


def network_peak_shares(spark, data_dir):
    return usage.network_peak_shares(gap_filled_hourly_energy(spark, data_dir))


def peer_comparison(spark, data_dir):
    return usage.peer_comparison(gap_filled_hourly_energy(spark, data_dir), _d(spark, data_dir))


def consumption_shifts(spark, data_dir):
    return usage.consumption_shifts(gap_filled_hourly_energy(spark, data_dir))


# Approximate aggregates


def approx_hourly_wattage_quantiles(spark, data_dir):
    return approx.approx_hourly_wattage_quantiles(_r(spark, data_dir))


def approx_device_wattage_p95(spark, data_dir):
    return approx.approx_device_wattage_p95(_r(spark, data_dir))


def approx_active_devices_per_day(spark, data_dir):
    return approx.approx_active_devices_per_day(_r(spark, data_dir))


# Learned models


def anomaly_classifier(spark, data_dir):
    return learn.anomaly_classifier(_r(spark, data_dir), run_location(spark, "anomaly_classifier") + "/model")


def load_shape_clusters(spark, data_dir):
    return learn.load_shape_clusters(_r(spark, data_dir))

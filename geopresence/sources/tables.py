"""Readers for the Parquet tables the jobs consume.

A folder holds one ``<name>.parquet`` per table.  Reading is lazy; column
pruning and filter push-down reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import join_path

ZONE_FEATURES = "zone_features"
BUNDLE_FILES = "bundle_files"
CODE_LISTS = "code_lists"
CODE_REQUESTS = "code_requests"
SELECTION_ACTIONS = "selection_actions"
VEHICLES = "vehicles"
TELEMETRY_RAW = "telemetry_raw"
BATTERY_READINGS = "battery_readings"
VEHICLE_BATTERIES = "vehicle_batteries"
LAYER_FILES = "layer_files"
CODE_FILES = "code_files"


def table_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the project's tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def zone_features(self) -> DataFrame:
        return self._read(ZONE_FEATURES)

    @property
    def bundle_files(self) -> DataFrame:
        return self._read(BUNDLE_FILES)

    @property
    def code_lists(self) -> DataFrame:
        return self._read(CODE_LISTS)

    @property
    def code_requests(self) -> DataFrame:
        return self._read(CODE_REQUESTS)

    @property
    def selection_actions(self) -> DataFrame:
        return self._read(SELECTION_ACTIONS)

    @property
    def vehicles(self) -> DataFrame:
        return self._read(VEHICLES)

    @property
    def telemetry_raw(self) -> DataFrame:
        return self._read(TELEMETRY_RAW)

    @property
    def layer_files(self) -> DataFrame:
        return self._read(LAYER_FILES)

    @property
    def code_files(self) -> DataFrame:
        return self._read(CODE_FILES)

    @property
    def battery_readings(self) -> DataFrame:
        return self._read(BATTERY_READINGS)

    @property
    def vehicle_batteries(self) -> DataFrame:
        return self._read(VEHICLE_BATTERIES)

"""Jobs over interactive map sessions, one per named query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import requests, sessions, zones
from ..sources.tables import Tables


class _Inputs:
    def __init__(self, spark: SparkSession, folder: str):
        t = Tables(spark, folder)
        self.actions = t.selection_actions
        self.features = t.zone_features
        self.catalog = zones.zone_catalog(self.features)
        self._t = t

    @property
    def requested(self) -> DataFrame:
        return requests.requested_codes(self._t.code_lists, self._t.code_requests)


def search_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue hits of every search."""
    i = _Inputs(spark, folder)
    return sessions.search_zones(i.actions, i.catalog)


def default_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The default pick offered after every search."""
    i = _Inputs(spark, folder)
    return sessions.default_selection(i.actions, i.catalog)


def select_all_or_none(spark: SparkSession, folder: str) -> DataFrame:
    """Selection size after every select-all or clear."""
    i = _Inputs(spark, folder)
    return sessions.select_all_or_none(i.actions, i.catalog)


def session_selection_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The selection each session ends with."""
    i = _Inputs(spark, folder)
    return sessions.session_selection_replay(i.actions, i.catalog, i.requested)


def missing_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Selected codes owning no feature, per session."""
    i = _Inputs(spark, folder)
    return sessions.missing_selected(i.actions, i.catalog, i.requested)


def session_export_maps(spark: SparkSession, folder: str) -> DataFrame:
    """What every exported map shows."""
    i = _Inputs(spark, folder)
    return sessions.session_export_maps(i.actions, i.catalog, i.requested, i.features)


def resolve_session_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's selection: its picks, else its applied list, else the default."""
    i = _Inputs(spark, folder)
    return sessions.resolved_selections(i.actions, i.catalog, i.requested)

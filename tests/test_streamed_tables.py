"""Streams read a table alike whether it is one file or a folder of part files."""

from __future__ import annotations

import pytest

from geopresence.plans import streams
from geopresence.sources.tables import Tables
from sparkfixtures import assert_same_rows

JOBS = [streams.streaming_hourly_message_counts, streams.streaming_vehicle_latest_state, streams.telemetry_stream_buffer]


@pytest.mark.parametrize("job", JOBS)
def test_table_of_part_files(spark, sf0001, tmp_path, job):
    Tables(spark, sf0001).telemetry_raw.repartition(3).write.parquet(str(tmp_path / "telemetry_raw.parquet"))
    want = [tuple(r) for r in job(spark, sf0001).collect()]
    assert want
    assert_same_rows(job(spark, str(tmp_path)), want)

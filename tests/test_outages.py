"""Outages against a walk through each run's replies, in any order of reading."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest

from storewright import streaming
from storewright.plans.bronze import response_outcome
from storewright.session import use_utc
from storewright.sources.files import scan_parquet
from storewright.sources.landing import read_landing
from storewright.streaming import outages

from test_streaming import _run_in_two_halves


def walked(replies):
    """Outages of replies ``(endpoint, run, seq, received, failed)``."""
    found = set()
    for (endpoint, run), own in groupby(sorted(replies), key=lambda r: r[:2]):
        own = list(own)
        for failed, stretch in groupby(own, key=lambda r: r[4]):
            if failed:
                stretch = list(stretch)
                recovered = any(not r[4] for r in own if r[2] > stretch[-1][2])
                found.add((endpoint, run, stretch[0][2], stretch[0][3], stretch[-1][3], len(stretch), recovered))
    return found


def episodes(df):
    return {tuple(row[c] for c in ("endpoint", "run_at", "first_seq", "started_at", "ended_at", "failures", "recovered")) for row in df.collect()}


@pytest.mark.parametrize("span", [3, 65_536])
def test_outages_of_made_up_runs(spark, monkeypatch, span):
    use_utc(spark)
    monkeypatch.setattr(outages, "SPAN", span)
    day, rows = dt.datetime(2026, 3, 6), []
    for run, pattern in enumerate(["xxxxxxxxx", "..x..xx.xxx", "x", ".", "xx.xx.xx.", "." * 8 + "x"]):
        for i, mark in enumerate(pattern):
            rows.append((f"e{run % 2}", day + dt.timedelta(hours=run), 10 * i + run, day + dt.timedelta(hours=run, seconds=i), mark == "x"))
    outcomes = spark.createDataFrame([(*row, 20260306) for row in rows], "endpoint string, run_at timestamp, ingest_seq long, received_at timestamp, failed boolean, run_day int")
    assert episodes(streaming.outage_episodes(outcomes)) == walked(rows)


def test_streamed_outages_equal_a_walk_through_all_replies(spark, scratch, data_root):
    responses = read_landing(spark, f"{data_root}/sf0.001", "responses")

    def run(source):
        streaming.stream_outage_episodes(spark, source, f"{scratch}/outcomes", f"{scratch}/episodes", f"{scratch}/cp", max_files_per_trigger=2)

    _run_in_two_halves(responses, scratch, run)
    labelled = responses.select("endpoint", "run_at", "ingest_seq", "received_at", response_outcome(responses).alias("outcome")).distinct().collect()
    replies = [(*row[:4], row.outcome in ("error", "failed", "rate_limited")) for row in labelled]
    assert episodes(scan_parquet(spark, f"{scratch}/episodes")) == walked(replies) != set()

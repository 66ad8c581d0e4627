"""Structured Streaming jobs over appended log and reply files."""

from storewright.streaming.incremental import (
    achievement_facts,
    file_stream,
    incremental_achievement_facts,
    incremental_player_facts,
    incremental_review_facts,
    merge_into_partitions,
    stream_bronze_player_log,
    stream_response_outcomes,
)
from storewright.streaming.outages import outage_episodes, reply_outcomes, stream_outage_episodes

__all__ = [
    "achievement_facts",
    "file_stream",
    "incremental_achievement_facts",
    "incremental_player_facts",
    "incremental_review_facts",
    "merge_into_partitions",
    "outage_episodes",
    "reply_outcomes",
    "stream_bronze_player_log",
    "stream_outage_episodes",
    "stream_response_outcomes",
]

"""Declared schemas of the landing, bronze, silver and gold tables.

Schemas are fixed instead of inferred, so an absent field becomes a typed NULL
column and an empty input still yields an empty, typed table.
"""

from __future__ import annotations

from pyspark.sql import types as T

GENRE = T.StructType([T.StructField("id", T.StringType()), T.StructField("description", T.StringType())])
CATEGORY = T.StructType([T.StructField("id", T.LongType()), T.StructField("description", T.StringType())])

RELEASE_DATE = T.StructType(
    [T.StructField("coming_soon", T.BooleanType()), T.StructField("date", T.StringType())]
)
PRICE_OVERVIEW = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("initial", T.LongType()),
        T.StructField("final", T.LongType()),
        T.StructField("discount_percent", T.LongType()),
        T.StructField("final_formatted", T.StringType()),
    ]
)
PLATFORMS = T.StructType(
    [
        T.StructField("windows", T.BooleanType()),
        T.StructField("mac", T.BooleanType()),
        T.StructField("linux", T.BooleanType()),
    ]
)

# The store-details "data" object, as far as the warehouse reads it.
DETAILS_DATA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_free", T.BooleanType()),
        T.StructField("required_age", T.StringType()),
        T.StructField("short_description", T.StringType()),
        T.StructField("release_date", RELEASE_DATE),
        T.StructField("price_overview", PRICE_OVERVIEW),
        T.StructField("platforms", PLATFORMS),
        T.StructField("genres", T.ArrayType(GENRE)),
        T.StructField("categories", T.ArrayType(CATEGORY)),
        T.StructField("developers", T.ArrayType(T.StringType())),
        T.StructField("publishers", T.ArrayType(T.StringType())),
    ]
)

QUERY_SUMMARY = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "num_reviews",
            "review_score",
            "review_score_desc",
            "total_positive",
            "total_negative",
            "total_reviews",
        )
    ]
)

CATALOG_PAGE = T.StructType(
    [
        T.StructField(
            "response",
            T.StructType(
                [
                    T.StructField(
                        "apps",
                        T.ArrayType(
                            T.StructType(
                                [T.StructField("appid", T.LongType()), T.StructField("name", T.StringType())]
                            )
                        ),
                    ),
                    T.StructField("have_more_results", T.BooleanType()),
                ]
            ),
        )
    ]
)

DETAILS_ENVELOPE = T.MapType(
    T.StringType(),
    T.StructType([T.StructField("success", T.BooleanType()), T.StructField("data", T.StringType())]),
)

REVIEWS_PAYLOAD = T.StructType(
    [T.StructField("success", T.IntegerType()), T.StructField("query_summary", QUERY_SUMMARY)]
)

ACHIEVEMENTS_PAYLOAD = T.StructType(
    [
        T.StructField(
            "achievementpercentages",
            T.StructType(
                [
                    T.StructField(
                        "achievements",
                        T.ArrayType(
                            T.StructType(
                                [T.StructField("name", T.StringType()), T.StructField("percent", T.StringType())]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

# Landing tables: what the ingestion and cleaning jobs receive.
RESPONSES = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

APP_DETAILS = T.StructType(
    [
        T.StructField("source_appid", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("extracted_timestamp", T.StringType()),
        *DETAILS_DATA.fields,
        T.StructField("ingest_seq", T.LongType()),
    ]
)

REVIEW_SNAPSHOTS = T.StructType(
    [
        T.StructField("source_appid", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("extracted_timestamp", T.StringType()),
        T.StructField("success", T.IntegerType()),
        T.StructField("query_summary", QUERY_SUMMARY),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

PLAYER_LOG = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("player_count", T.StringType()),
        T.StructField("fetched_at", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

ACHIEVEMENT_LOG = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("achievement_name", T.StringType()),
        T.StructField("percent", T.StringType()),
        T.StructField("fetched_at", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)

APP_CATALOG = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TOP_LISTS = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("appid", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

LANDING = {
    "responses": RESPONSES,
    "app_catalog": APP_CATALOG,
    "top_lists": TOP_LISTS,
    "app_details": APP_DETAILS,
    "review_snapshots": REVIEW_SNAPSHOTS,
    "player_log": PLAYER_LOG,
    "achievement_log": ACHIEVEMENT_LOG,
}

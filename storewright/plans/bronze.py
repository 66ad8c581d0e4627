"""Bronze: landed API replies unpacked into dated snapshots and append-only logs.

The input is a table of replies ``(endpoint, appid, name, status, body,
run_at, received_at, ingest_seq)``; only status 200 with a parseable body
yields data. Each builder parses the body with ``from_json`` against a declared
schema or with ``try_parse_json``, so no reply is handled in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.functions.calendar import utc_date, utc_minute_label
from storewright.functions.json import is_json, is_json_object
from storewright.operators.rows import keep_first, keep_last, stamp_lineage
from storewright.schemas import (
    ACHIEVEMENTS_PAYLOAD,
    CATALOG_PAGE,
    DETAILS_DATA,
    DETAILS_ENVELOPE,
    REVIEWS_PAYLOAD,
)


#: An unquoted percent of an achievements reply; a backslash before the key means it stands inside a text.
PERCENT_NUMBER = r'(?<!\\)("percent"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def _replies(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter(F.col("endpoint") == F.lit(endpoint))


def _ok_json(responses: DataFrame, endpoint: str) -> DataFrame:
    return _replies(responses, endpoint).filter((F.col("status") == 200) & is_json(F.col("body")))


def _seq_where(flag: str) -> Column:
    return F.when(F.col(flag), F.col("ingest_seq"))


def bronze_catalog(responses: DataFrame) -> DataFrame:
    """Paged catalog replies concatenated into one dated snapshot per UTC day.

    Per run, pages are read in ``ingest_seq`` order up to the first page whose
    ``have_more_results`` is not true (included) or the first page without
    apps (excluded). A failed or unparseable page before that point fails the
    job. When runs share a day, only the latest run counts.
    """
    pages = _replies(responses, "catalog").select(
        "run_at",
        "ingest_seq",
        ((F.col("status") == 200) & is_json(F.col("body"))).alias("ok"),
        F.from_json("body", CATALOG_PAGE).getField("response").alias("r"),
    )
    apps = F.col("r").getField("apps")
    n_apps = F.coalesce(F.size(apps), F.lit(0))
    more = F.coalesce(F.col("r").getField("have_more_results"), F.lit(False))
    outline = pages.select(
        "run_at",
        "ingest_seq",
        "ok",
        F.when(F.col("ok"), n_apps).otherwise(F.lit(0)).alias("n_apps"),
        (F.col("ok") & (n_apps == 0)).alias("stops_before"),
        (F.col("ok") & (n_apps > 0) & ~more).alias("stops_after"),
    )
    run = Window.partitionBy("run_at")
    earlier = run.orderBy("ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    bounded = outline.select(
        "*",
        F.min(_seq_where("stops_before")).over(run).alias("_empty_at"),
        F.min(_seq_where("stops_after")).over(run).alias("_last_at"),
        F.coalesce(F.sum("n_apps").over(earlier), F.lit(0)).alias("offset"),
        F.max("run_at").over(Window.partitionBy(utc_date(F.col("run_at")))).alias("_day_run"),
    )
    inside = F.coalesce(F.col("ingest_seq") < F.col("_empty_at"), F.lit(True)) & F.coalesce(
        F.col("ingest_seq") <= F.col("_last_at"), F.lit(True)
    )
    failed = F.when(~F.col("ok"), F.raise_error(F.lit("catalog page failed before the end of its run")))
    checked = bounded.filter(inside).filter(failed.isNull())
    used = checked.filter(F.col("run_at") == F.col("_day_run"))
    page_apps = used.select("ingest_seq", "offset").join(
        pages.select("ingest_seq", "run_at", apps.alias("apps")), "ingest_seq", "inner"
    )
    element = F.col("_app")
    return page_apps.select(
        "run_at", "offset", F.posexplode("apps").alias("_p", "_app")
    ).select(
        utc_date(F.col("run_at")).alias("snapshot_date"),
        (F.col("offset") + F.col("_p")).cast(T.LongType()).alias("pos"),
        element.getField("appid").alias("appid"),
        element.getField("name").alias("name"),
        F.col("run_at").alias("ingested_at"),
    )


def bronze_top_lists(responses: DataFrame) -> DataFrame:
    """Each popularity list as ordered (rank, appid, name) rows, lists numbered per run."""
    lists = _replies(responses, "top_list").filter(
        (F.col("status") == 200) & is_json_object(F.col("body"))
    )
    numbered = lists.withColumn(
        "list_no", F.row_number().over(Window.partitionBy("run_at").orderBy("ingest_seq")).cast(T.IntegerType())
    )
    entries = numbered.select(
        "run_at",
        "list_no",
        F.posexplode(F.from_json("body", T.MapType(T.StringType(), T.StringType()))).alias("_p", "_key", "_value"),
    )
    return entries.select(
        "run_at",
        "list_no",
        (F.col("_p") + 1).cast(T.IntegerType()).alias("rank"),
        F.col("_key").try_cast(T.LongType()).alias("appid"),
        F.coalesce(F.get_json_object("_value", "$.name"), F.lit("")).alias("name"),
    )


def _details_entry(responses: DataFrame) -> Column:
    envelope = F.from_json("body", DETAILS_ENVELOPE)
    return F.try_element_at(envelope, F.col("appid").cast(T.StringType()))


def bronze_app_details(responses: DataFrame) -> DataFrame:
    """Successful details replies, the first per (UTC day, app) by arrival."""
    entry = _details_entry(responses)
    found = _ok_json(responses, "details").select(
        utc_date(F.col("run_at")).alias("snapshot_date"),
        F.col("appid").alias("source_appid"),
        F.col("received_at").alias("extracted_timestamp"),
        "ingest_seq",
        entry.alias("_entry"),
    )
    successful = found.filter(F.coalesce(F.col("_entry").getField("success"), F.lit(False)))
    rows = successful.select(
        "snapshot_date", "source_appid", "extracted_timestamp", "ingest_seq",
        F.col("_entry").getField("data").alias("data"),
    )
    return keep_first(rows, ["snapshot_date", "source_appid"])


def bronze_player_counts(responses: DataFrame) -> DataFrame:
    """One log row per reply whose response.result is 1; a missing count stays NULL."""
    parsed = _ok_json(responses, "player_counts").select(
        "appid",
        "name",
        "run_at",
        "ingest_seq",
        F.try_parse_json("body").alias("_v"),
    )
    result = F.try_variant_get(F.col("_v"), "$.response.result", "int")
    count = F.try_variant_get(F.col("_v"), "$.response.player_count", "bigint")
    rows = stamp_lineage(parsed.filter(result == 1), player_count=count, fetched_at=F.col("run_at"))
    return rows.select("appid", "name", "player_count", "fetched_at", "ingest_seq")


def bronze_reviews(responses: DataFrame) -> DataFrame:
    """Review replies with success 1, the first per (UTC day, app); whole body kept."""
    payload = F.from_json("body", REVIEWS_PAYLOAD)
    found = _ok_json(responses, "reviews").select(
        utc_date(F.col("run_at")).alias("snapshot_date"),
        F.col("appid").alias("source_appid"),
        F.col("name").alias("source_name"),
        F.col("received_at").alias("extracted_timestamp"),
        payload.getField("success").alias("success"),
        payload.getField("query_summary").alias("query_summary"),
        "body",
        "ingest_seq",
    )
    return keep_first(found.filter(F.col("success") == 1), ["snapshot_date", "source_appid"])


def bronze_achievements(responses: DataFrame) -> DataFrame:
    """One log row per element of achievementpercentages.achievements, in list order."""
    # Percents are quoted before parsing, so that their digits stay as written.
    body = F.regexp_replace("body", PERCENT_NUMBER, '$1"$2"')
    items = F.from_json(body, ACHIEVEMENTS_PAYLOAD).getField("achievementpercentages").getField(
        "achievements"
    )
    exploded = _ok_json(responses, "achievements").select(
        "appid", "name", "run_at", "ingest_seq", F.posexplode(items).alias("pos", "_item")
    )
    return exploded.select(
        "appid",
        "name",
        F.col("_item").getField("name").alias("achievement_name"),
        F.col("_item").getField("percent").alias("percent"),
        F.col("run_at").alias("fetched_at"),
        "ingest_seq",
        F.col("pos").cast(T.IntegerType()).alias("pos"),
    )


def bronze_owner_estimates(responses: DataFrame) -> DataFrame:
    """Non-empty owner-estimate objects, the first per (UTC day, requested app)."""
    kept = _replies(responses, "owner_estimates").filter(
        (F.col("status") == 200)
        & is_json_object(F.col("body"))
        & (F.size(F.json_object_keys("body")) > 0)
    )
    rows = kept.select(
        utc_date(F.col("run_at")).alias("snapshot_date"),
        F.col("appid").alias("requested_appid"),
        F.get_json_object("body", "$.appid").try_cast(T.LongType()).alias("appid"),
        F.col("received_at").alias("extracted_timestamp"),
        "body",
        "ingest_seq",
    )
    return keep_first(rows, ["snapshot_date", "requested_appid"])


def bronze_featured(responses: DataFrame) -> DataFrame:
    """One featured-lists document per UTC minute: the last to arrive in that minute."""
    kept = _replies(responses, "featured").filter(
        (F.col("status") == 200) & is_json_object(F.col("body"))
    )
    rows = kept.select(
        utc_minute_label(F.col("received_at")).alias("period"),
        F.col("received_at").alias("extracted_timestamp"),
        "body",
        "ingest_seq",
    )
    return keep_last(rows, ["period"])


def response_outcome(responses: DataFrame) -> Column:
    """The outcome label of each reply: ok, no_data, rate_limited, failed or error."""
    endpoint = F.col("endpoint")
    status = F.col("status")
    body = F.col("body")
    entry = _details_entry(responses)
    parsed = F.try_parse_json(body)
    no_data = (
        F.when(endpoint == "details", ~F.coalesce(entry.getField("success"), F.lit(False)))
        .when(
            endpoint == "reviews",
            ~F.coalesce(F.try_variant_get(parsed, "$.success", "int") == 1, F.lit(False)),
        )
        .when(
            endpoint == "player_counts",
            ~F.coalesce(F.try_variant_get(parsed, "$.response.result", "int") == 1, F.lit(False)),
        )
        .when(
            endpoint == "owner_estimates",
            ~F.coalesce(F.size(F.json_object_keys(body)) > 0, F.lit(False)),
        )
        .otherwise(F.lit(False))
    )
    return (
        F.when(status.isNull(), F.lit("error"))
        .when((status == 200) & ~is_json(body), F.lit("error"))
        .when((status == 200) & no_data, F.lit("no_data"))
        .when(status == 200, F.lit("ok"))
        .when((status == 403) & (endpoint == "achievements"), F.lit("no_data"))
        .when((status == 429) & (endpoint == "details"), F.lit("rate_limited"))
        .otherwise(F.lit("failed"))
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Replies counted per endpoint and outcome."""
    labelled = responses.select("endpoint", response_outcome(responses).alias("outcome"))
    return labelled.groupBy("endpoint", "outcome").agg(F.count(F.lit(1)).alias("replies"))


def resume_snapshot_merge(details: DataFrame) -> DataFrame:
    """Details records merged into day snapshots where the first stored record of a key wins."""
    first = keep_first(details, ["snapshot_date", "source_appid"])
    return first.select("snapshot_date", "source_appid", "ingest_seq", "extracted_timestamp")


def details_records(bronze_details: DataFrame) -> DataFrame:
    """Stored details snapshots unpacked into the flat details record layout."""
    data = F.from_json("data", DETAILS_DATA)
    return bronze_details.select(
        "source_appid",
        "snapshot_date",
        "extracted_timestamp",
        *[data.getField(f.name).alias(f.name) for f in DETAILS_DATA.fields],
        "ingest_seq",
    )


def review_records(bronze_reviews_df: DataFrame) -> DataFrame:
    """Stored review snapshots in the review record layout."""
    return bronze_reviews_df.select(
        "source_appid",
        "source_name",
        "snapshot_date",
        "extracted_timestamp",
        "success",
        "query_summary",
        "ingest_seq",
    )


def featured_appearances(featured: DataFrame) -> DataFrame:
    """Which apps appear in which featured lists, per collected document.

    Every top-level entry of a featured document that holds an ``items`` list
    is one list; each item with an id is one appearance, with its position.
    """
    lists = featured.select(
        "period",
        "extracted_timestamp",
        F.explode(F.from_json("body", T.MapType(T.StringType(), T.StringType()))).alias("list_key", "_list"),
    )
    item = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    header = T.StructType([T.StructField("id", T.StringType()), T.StructField("items", T.ArrayType(item))])
    parsed = lists.select("period", "extracted_timestamp", "list_key", F.from_json("_list", header).alias("_l"))
    items = parsed.select(
        "period",
        "extracted_timestamp",
        "list_key",
        F.col("_l.id").alias("list_id"),
        F.posexplode("_l.items").alias("_p", "_item"),
    )
    return items.filter(F.col("_item.id").isNotNull()).select(
        "period",
        "extracted_timestamp",
        "list_key",
        "list_id",
        (F.col("_p") + 1).cast(T.IntegerType()).alias("position"),
        F.col("_item.id").alias("appid"),
        F.col("_item.name").alias("name"),
    )


def owner_estimate_ranges(estimates: DataFrame) -> DataFrame:
    """Stored owner-estimate payloads parsed into owner ranges, playtime and tags per game.

    ``owners`` reads like '100,000 .. 200,000'; its bounds become integers.
    Tags become a map of tag to votes, with the most voted tag picked out.
    """
    body = F.col("body")
    owners = F.get_json_object(body, "$.owners")
    bounds = F.split(F.regexp_replace(owners, r"[,\s]", ""), r"\.\.")
    tags = F.from_json(F.get_json_object(body, "$.tags"), T.MapType(T.StringType(), T.LongType()))
    tag_entries = F.map_entries(tags)
    top_tag = F.array_max(
        F.transform(tag_entries, lambda e: F.struct(e["value"].alias("votes"), e["key"].alias("tag")))
    )
    return estimates.select(
        "snapshot_date",
        "requested_appid",
        F.coalesce(F.col("appid"), F.col("requested_appid")).alias("appid"),
        "extracted_timestamp",
        owners.alias("owners"),
        F.try_element_at(bounds, F.lit(1)).try_cast(T.LongType()).alias("owners_low"),
        F.try_element_at(bounds, F.lit(2)).try_cast(T.LongType()).alias("owners_high"),
        F.get_json_object(body, "$.average_forever").try_cast(T.LongType()).alias("average_playtime"),
        F.get_json_object(body, "$.median_forever").try_cast(T.LongType()).alias("median_playtime"),
        F.get_json_object(body, "$.ccu").try_cast(T.LongType()).alias("ccu"),
        tags.alias("tags"),
        top_tag.getField("tag").alias("top_tag"),
    )

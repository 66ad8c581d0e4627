"""Changes over time: catalog differences and price history across snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewright.functions.calendar import utc_date
from storewright.plans.silver import GAME_COLUMNS, flatten_game, latest_games


def catalog_changes(catalog: DataFrame) -> DataFrame:
    """Apps added, removed or renamed between the two newest catalog snapshots.

    The two newest dates form a table of at most two rows, broadcast into the
    scan (on a table partitioned by date this prunes every other snapshot).
    One aggregate per appid then replaces a full outer join: presence flags
    tell an absent app from a NULL name.
    """
    newest_first = Window.orderBy(F.col("snapshot_date").desc())
    two_dates = (
        catalog.select("snapshot_date")
        .distinct()
        .orderBy(F.col("snapshot_date").desc())
        .limit(2)
        .select(
            "snapshot_date",
            (F.row_number().over(newest_first) == 1).alias("_is_new"),
            F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))).alias("_dates"),
        )
        .filter(F.col("_dates") == 2)
    )
    rows = catalog.select("appid", "name", "snapshot_date").join(
        F.broadcast(two_dates), "snapshot_date", "inner"
    )
    in_new = F.col("_is_new")
    in_old = ~F.col("_is_new")
    per_app = rows.groupBy("appid").agg(
        F.bool_or(in_new).alias("_in_new"),
        F.bool_or(in_old).alias("_in_old"),
        F.max(F.when(in_old, F.col("name"))).alias("old_name"),
        F.max(F.when(in_new, F.col("name"))).alias("new_name"),
    )
    change = (
        F.when(F.col("_in_new") & ~F.col("_in_old"), F.lit("added"))
        .when(F.col("_in_old") & ~F.col("_in_new"), F.lit("removed"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
    )
    return per_app.select("appid", change.alias("change"), "old_name", "new_name").filter(
        F.col("change").isNotNull()
    )


def price_history(details: DataFrame) -> DataFrame:
    """Each game's first price and every change of price or currency across snapshots."""
    chosen = flatten_game(latest_games(details, per_snapshot=True)).select(
        "appid", "snapshot_date", "price_final", "currency"
    )
    previous = Window.partitionBy("appid").orderBy("snapshot_date")
    with_previous = chosen.select(
        "*",
        F.lag("price_final").over(previous).alias("previous_price"),
        F.lag("currency").over(previous).alias("_previous_currency"),
        F.row_number().over(previous).alias("_n"),
    )
    changed = (F.col("_n") == 1) | ~F.col("price_final").eqNullSafe(F.col("previous_price")) | ~F.col(
        "currency"
    ).eqNullSafe(F.col("_previous_currency"))
    return with_previous.filter(changed).select(
        "appid", "snapshot_date", "price_final", "currency", "previous_price"
    )


#: Days of log and prices that are joined together: a busy game is split into spans of time.
SPAN_DAYS = 16


def player_prices(players: DataFrame, details: DataFrame) -> DataFrame:
    """Each player observation with the price and discount in force when it was made.

    A price holds from the UTC day of its snapshot until the game's next snapshot,
    the last one without end. Prices are listed once per span of days they touch,
    so observations find theirs by game and span, and a game with a large share
    of the log is spread over its spans.
    """
    kept = latest_games(details, per_snapshot=True)
    discount = kept.select(F.col("source_appid").alias("appid"), "snapshot_date", F.col("price_overview.discount_percent").alias("discount_percent"))
    prices = flatten_game(kept).select("appid", "snapshot_date", "price_final", "currency").join(discount, ["appid", "snapshot_date"])
    span = lambda day: F.floor(F.unix_date(day) / SPAN_DAYS)
    until = F.lead("snapshot_date").over(Window.partitionBy("appid").orderBy("snapshot_date"))
    last_day = players.select(utc_date(F.max("fetched_at"))).scalar()
    held = prices.withColumn("until", until).withColumn("last", F.coalesce(F.date_sub("until", 1), F.greatest("snapshot_date", last_day)))
    spans = held.select(
        F.col("appid").alias("_appid"), F.col("snapshot_date").alias("price_date"), "price_final", "currency", "discount_percent", "last",
        F.explode(F.sequence(span(F.col("snapshot_date")), span(F.col("last")))).alias("_span"),
    )
    day = utc_date(F.col("fetched_at"))
    in_force = (F.col("appid") == F.col("_appid")) & (span(day) == F.col("_span")) & day.between(F.col("price_date"), F.col("last"))
    return players.join(spans, in_force, "left").select(
        "appid", "fetched_at", "player_count", "price_date", "price_final", "currency", "discount_percent"
    )


def merge_games(stored: DataFrame | None, details: DataFrame, source: str = "app_details") -> DataFrame:
    """The games table after every dated details snapshot that it hasn't seen: new games added, changed ones replaced whole.

    Each snapshot date is one load, numbered from the first date of ``details``.
    ``dwh_load_timestamp`` is the time of the load that added a game;
    ``dwh_last_updated`` and ``dwh_batch_id`` belong to the load that last added or
    changed it. Lists count by content and order, and nulls are equal.

    All loads are merged at once, by comparing each game with its previous load.
    Loads before the last stored change are in the table already; later ones are
    taken again, which changes nothing if they are too.
    """
    numbers = details.select("snapshot_date").distinct().withColumn("dwh_batch_id", F.row_number().over(Window.orderBy("snapshot_date")))
    if stored is not None:
        last_change = stored.select(F.max("dwh_last_updated")).scalar()
        details = details.where(F.coalesce(F.col("snapshot_date") >= utc_date(last_change), F.lit(True)))
    midnight = F.col("snapshot_date").cast("timestamp")
    loads = flatten_game(latest_games(details, per_snapshot=True)).join(numbers, "snapshot_date")
    stamps = ("dwh_load_timestamp", "dwh_last_updated", "dwh_batch_id")
    seen = lambda games, fresh: games.select("appid", F.struct(*GAME_COLUMNS).alias("game"), *stamps, F.lit(fresh).alias("fresh"))
    rows = seen(loads.withColumns({"dwh_load_timestamp": midnight, "dwh_last_updated": midnight}), True)
    if stored is not None:
        rows = seen(stored, False).unionByName(rows)
    order = ("fresh", "dwh_batch_id")
    before = F.lag("game").over(Window.partitionBy("appid").orderBy(*order))
    changes = rows.withColumn("before", before).where(~F.col("game").eqNullSafe(F.col("before")))
    merged = changes.groupBy("appid").agg(
        F.max_by(F.struct("game", *stamps[1:]), F.struct(*order)).alias("last"), F.min("dwh_load_timestamp").alias("dwh_load_timestamp")
    )
    return merged.select("last.game.*", "dwh_load_timestamp", *(f"last.{stamp}" for stamp in stamps[1:]), F.lit(source).alias("dwh_source"))

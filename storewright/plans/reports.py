"""Reports over the gold tables.

Facts are first aggregated to one row per game (or per game and day), then
joined to bridges, so a game with many observations never multiplies through
a many-to-many join. Global rankings and running totals are windows over
already-aggregated rows (one per genre, quarter or top-k candidate), never
over raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.operators.aggregates import approx_quantiles, pooled_ratio


def _latest(value: Column, instant: str = "fetched_at") -> Column:
    return F.max_by(value, F.col(instant))


def game_popularity(dim: DataFrame, players: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per game: player and review summaries (NULL when a fact has none)."""
    player_stats = players.groupBy("appid").agg(
        _latest(F.col("player_count")).alias("latest_players"),
        F.max("player_count").alias("peak_players"),
        F.avg("player_count").alias("mean_players"),
    )
    review_stats = reviews.groupBy("appid").agg(
        _latest(
            F.struct(
                F.col("total_reviews").alias("t"),
                F.col("total_positive").alias("p"),
                F.col("positive_ratio").alias("r"),
            )
        ).alias("_latest")
    ).select(
        "appid",
        F.col("_latest.t").alias("latest_total_reviews"),
        F.col("_latest.p").alias("latest_total_positive"),
        F.col("_latest.r").alias("latest_positive_ratio"),
    )
    return dim.select("appid", "name").join(player_stats, "appid", "left").join(review_stats, "appid", "left")


def fact_game_metrics(popularity: DataFrame, achievements: DataFrame) -> DataFrame:
    """The popularity of each game with its achievements at their latest collection (NULL when it has none)."""
    # Collections first: the key includes fetched_at, so a game with far more
    # achievements than any other is spread over its collections.
    per_collection = achievements.groupBy("appid", "fetched_at").agg(
        F.count(F.lit(1)).alias("n"), F.avg("percent").alias("mean")
    )
    achievement_stats = per_collection.groupBy("appid").agg(
        _latest(F.struct(F.col("n"), F.col("mean"))).alias("_latest")
    ).select(
        "appid",
        F.col("_latest.n").alias("achievement_count"),
        F.col("_latest.mean").alias("mean_completion"),
    )
    return popularity.join(achievement_stats, "appid", "left")


def report_top_games(popularity: DataFrame, k: int = 10) -> DataFrame:
    """Top k games by peak players (ties by appid), with their latest review ratio."""
    top = (
        popularity.filter(F.col("peak_players").isNotNull())
        .orderBy(F.col("peak_players").desc(), F.col("appid").asc())
        .limit(k)
    )
    ranked = Window.orderBy(F.col("peak_players").desc(), F.col("appid").asc())
    return top.select(
        F.row_number().over(ranked).alias("rank"),
        "appid",
        "name",
        "peak_players",
        "latest_positive_ratio",
    )


def _member_metrics(popularity: DataFrame, bridge: DataFrame, key: str) -> DataFrame:
    """Bridge pairs with a non-NULL key whose game is in the game dimension."""
    return bridge.filter(F.col(key).isNotNull()).join(popularity, "appid", "inner")


def _group_performance(
    popularity: DataFrame, dim: DataFrame, bridge: DataFrame, key: str, name: str
) -> DataFrame:
    members = _member_metrics(popularity, bridge, key)
    totals = members.groupBy(key).agg(
        F.count_distinct("appid").alias("games"),
        F.coalesce(F.sum("peak_players"), F.lit(0)).cast(T.LongType()).alias("total_peak_players"),
        pooled_ratio(F.col("latest_total_positive"), F.col("latest_total_reviews")).alias("positive_ratio"),
    )
    ranked = Window.orderBy(F.col("total_peak_players").desc())
    return totals.join(dim.select(key, name), key, "inner").select(
        key,
        name,
        "games",
        "total_peak_players",
        "positive_ratio",
        F.rank().over(ranked).cast(T.IntegerType()).alias("popularity_rank"),
    )


def report_genre_performance(popularity: DataFrame, dim: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per genre: games, summed peak players, pooled positive ratio and popularity rank."""
    return _group_performance(popularity, dim, bridge, "genre_id", "genre_name")


def report_category_performance(popularity: DataFrame, dim: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per store category: games, summed peak players, pooled positive ratio and popularity rank."""
    return _group_performance(popularity, dim, bridge, "category_id", "category_name")


def daily_peaks(players: DataFrame) -> DataFrame:
    """Each game's maximum player count per UTC day."""
    return players.groupBy("appid", "date_id").agg(F.max("player_count").alias("peak_players"))


def genre_days(members: DataFrame, players: DataFrame) -> DataFrame:
    """Per genre and day: its games with players and their summed daily peaks; pairs without a genre don't count."""
    per_day = daily_peaks(players).join(members.filter(F.col("genre_id").isNotNull()), "appid", "inner")
    return per_day.groupBy("genre_id", "date_id").agg(
        F.count_distinct("appid").alias("games"),
        F.sum("peak_players").cast(T.LongType()).alias("players"),
    )


def genre_changes(days: DataFrame, dim: DataFrame) -> DataFrame:
    """Genre days with the genre's name and the change of players from its previous day."""
    previous = Window.partitionBy("genre_id").orderBy("date_id")
    return days.join(dim.select("genre_id", "genre_name"), "genre_id", "left").select(
        "genre_id",
        "genre_name",
        "date_id",
        "games",
        "players",
        (F.col("players") - F.lag("players").over(previous)).alias("change"),
    )


def report_genre_trends(
    dim_game_df: DataFrame, dim: DataFrame, bridge: DataFrame, players: DataFrame
) -> DataFrame:
    """Per genre and day: summed daily peaks of its games and the change from its previous day."""
    members = bridge.join(dim_game_df.select("appid"), "appid", "left_semi")
    return genre_changes(genre_days(members, players), dim)


def _top_companies(
    popularity: DataFrame, dim: DataFrame, bridge: DataFrame, entity: str, k: int
) -> DataFrame:
    key, name = f"{entity}_id", f"{entity}_name"
    members = bridge.join(popularity, "appid", "inner")
    totals = members.groupBy(key).agg(
        F.count_distinct("appid").alias("games"),
        F.coalesce(F.sum("latest_total_reviews"), F.lit(0)).cast(T.LongType()).alias("total_reviews"),
        pooled_ratio(F.col("latest_total_positive"), F.col("latest_total_reviews")).alias("positive_ratio"),
    )
    order = [F.col("total_reviews").desc(), F.col(key).asc()]
    top = totals.join(dim.select(key, name), key, "inner").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        key,
        name,
        "games",
        "total_reviews",
        "positive_ratio",
    )


def report_top_publishers(popularity: DataFrame, dim: DataFrame, bridge: DataFrame, k: int = 10) -> DataFrame:
    """Top k publishers by total reviews of their games."""
    return _top_companies(popularity, dim, bridge, "publisher", k)


def report_top_developers(popularity: DataFrame, dim: DataFrame, bridge: DataFrame, k: int = 10) -> DataFrame:
    """Top k developers by total reviews of their games."""
    return _top_companies(popularity, dim, bridge, "developer", k)


def report_review_summary(dim_game_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per review score: games, summed totals and pooled ratio from each game's latest row."""
    latest = reviews.join(dim_game_df.select("appid"), "appid", "left_semi").groupBy("appid").agg(
        _latest(F.struct("review_score", "total_reviews", "total_positive")).alias("_r")
    )
    rows = latest.select("appid", "_r.*")
    return rows.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("games"),
        F.coalesce(F.sum("total_reviews"), F.lit(0)).cast(T.LongType()).alias("total_reviews"),
        F.coalesce(F.sum("total_positive"), F.lit(0)).cast(T.LongType()).alias("total_positive"),
        pooled_ratio(F.col("total_positive"), F.col("total_reviews")).alias("positive_ratio"),
    )


def report_price_trends(dim_game_df: DataFrame) -> DataFrame:
    """Per release year and currency: games, free games, and min, median and max price."""
    return dim_game_df.groupBy(
        F.year("release_date").alias("release_year"), F.col("currency")
    ).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.coalesce(F.col("is_free"), F.lit(False))).alias("free_games"),
        F.min("price_final").alias("min_price"),
        F.median("price_final").alias("median_price"),
        F.max("price_final").alias("max_price"),
    )


def _true_count(column: str) -> Column:
    """Rows whose flag is true; NULL counts as not."""
    return F.count_if(F.coalesce(F.col(column), F.lit(False)))


def report_release_trends(dim_game_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Releases per year and quarter, by platform, with a running total."""
    dated = dim_game_df.filter(F.col("release_date").isNotNull()).join(
        calendar.select(F.col("date").alias("release_date")), "release_date", "left_semi"
    )
    per_quarter = dated.groupBy(
        F.year("release_date").alias("year"), F.quarter("release_date").alias("quarter")
    ).agg(
        F.count(F.lit(1)).alias("releases"),
        _true_count("on_windows").alias("on_windows"),
        _true_count("on_mac").alias("on_mac"),
        _true_count("on_linux").alias("on_linux"),
    )
    running = Window.orderBy("year", "quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_quarter.withColumn("running_total", F.sum("releases").over(running).cast(T.LongType()))


def report_weekday_players(players: DataFrame, calendar: DataFrame) -> DataFrame:
    """Player activity by day of week over facts whose date is in the calendar."""
    per_game_day = players.groupBy("appid", "date_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("player_count").alias("total")
    )
    joined = per_game_day.join(calendar.select("date_id", "day_of_week", "day_name"), "date_id", "inner")
    return joined.groupBy("day_of_week", "day_name").agg(
        F.sum("n").cast(T.LongType()).alias("observations"),
        F.count_distinct("appid").alias("games"),
        (F.sum("total").cast("double") / F.sum("n")).alias("mean_players"),
    )


def report_developer_publisher_pairs(
    dim_game_df: DataFrame,
    developers: DataFrame,
    game_dev: DataFrame,
    publishers: DataFrame,
    game_pub: DataFrame,
) -> DataFrame:
    """Games per (developer, publisher) pair and whether the pair is self-published."""
    games = dim_game_df.select("appid")
    pairs = (
        game_dev.join(games, "appid", "left_semi")
        .join(game_pub, "appid", "inner")
        .groupBy("developer_id", "publisher_id")
        .agg(F.count_distinct("appid").alias("games"))
    )
    named = pairs.join(developers, "developer_id", "inner").join(publishers, "publisher_id", "inner")
    return named.select(
        "developer_id",
        "developer_name",
        "publisher_id",
        "publisher_name",
        "games",
        (F.col("developer_name") == F.col("publisher_name")).alias("self_published"),
    )


def report_top_games_per_genre(
    popularity: DataFrame, dim: DataFrame, bridge: DataFrame, k: int = 5
) -> DataFrame:
    """Per genre, the top k games by peak players (ties by appid).

    The rank filter is planned as a window group limit, so each map task keeps
    at most k rows per genre before the shuffle, even for a genre holding most
    games.
    """
    members = (
        bridge.join(dim.select("genre_id"), "genre_id", "left_semi")
        .join(popularity.filter(F.col("peak_players").isNotNull()), "appid", "inner")
    )
    order = Window.partitionBy("genre_id").orderBy(F.col("peak_players").desc(), F.col("appid").asc())
    ranked = members.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("genre_id", "rank", "appid", "name", "peak_players")


def daily_player_stats(players: DataFrame) -> DataFrame:
    """Per game and UTC day: observations, min, peak and mean players, and the peak's change."""
    per_day = players.groupBy("appid", "date_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("player_count").alias("min_players"),
        F.max("player_count").alias("peak_players"),
        F.avg("player_count").alias("mean_players"),
    )
    previous = Window.partitionBy("appid").orderBy("date_id")
    return per_day.withColumn("change", F.col("peak_players") - F.lag("peak_players").over(previous))


def approx_player_quantiles(players: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact observation count and approximate median and 95th percentile per game."""
    return approx_quantiles(
        players, ["appid"], "player_count", {"p50": 0.5, "p95": 0.95}, "observations", accuracy
    )


def approx_price_quantiles(dim_game_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact game count and approximate price quartiles and 95th percentile per currency."""
    priced = dim_game_df.filter(F.col("price_final").isNotNull() & F.col("currency").isNotNull())
    return approx_quantiles(
        priced,
        ["currency"],
        "price_final",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95},
        "games",
        accuracy,
    )


def rarest_achievements(achievements: DataFrame, k: int = 3) -> DataFrame:
    """Per game, the k rarest achievements at its latest collection (ties by name).

    The top k is ranked per (game, collection) first: that rank filter is a
    window group limit, so each map task keeps at most k rows per collection
    before any exchange, and a game with far more achievements than any other
    never moves as raw rows. Only those few rows per collection then compete
    for the game's latest collection.
    """
    per_collection = Window.partitionBy("appid", "fetched_at").orderBy(
        F.col("percent").asc(), F.col("achievement_name").asc()
    )
    top = achievements.withColumn("rank", F.row_number().over(per_collection)).filter(F.col("rank") <= k)
    latest = Window.partitionBy("appid")
    current = top.withColumn("_latest", F.max("fetched_at").over(latest)).filter(
        F.col("fetched_at") == F.col("_latest")
    )
    return current.select("appid", F.col("rank").cast(T.IntegerType()).alias("rank"), "achievement_name", "percent")


def review_growth(history: DataFrame) -> DataFrame:
    """Per game: total reviews at its first and last fetch, and the growth between them."""
    measured = history.filter(F.col("total_reviews").isNotNull())
    return measured.groupBy("appid").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by("total_reviews", "fetched_at").alias("first_total"),
        F.max_by("total_reviews", "fetched_at").alias("last_total"),
    ).withColumn("growth", F.col("last_total") - F.col("first_total"))


PLATFORMS = ("windows", "mac", "linux")


def report_platform_performance(popularity: DataFrame, dim_game_df: DataFrame) -> DataFrame:
    """Per platform: games that run on it, their summed peak players and pooled positive ratio.

    A game counts in every platform it supports; a NULL flag counts as not
    supported. The three platforms are unpivoted with ``stack`` so one
    aggregate covers them all.
    """
    flags = dim_game_df.select(
        "appid",
        F.expr(
            "stack(3, 'windows', on_windows, 'mac', on_mac, 'linux', on_linux) as (platform, supported)"
        ),
    ).filter(F.coalesce(F.col("supported"), F.lit(False)))
    members = flags.join(popularity, "appid", "inner")
    return members.groupBy("platform").agg(
        F.count_distinct("appid").alias("games"),
        F.coalesce(F.sum("peak_players"), F.lit(0)).cast(T.LongType()).alias("total_peak_players"),
        pooled_ratio(F.col("latest_total_positive"), F.col("latest_total_reviews")).alias("positive_ratio"),
    )


def report_publisher_sales(dim_game_df: DataFrame, dim: DataFrame, bridge: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per publisher and currency: its priced games' owner ranges, and these times their current prices.

    A game's owners are those of its newest estimate with both bounds; it counts
    fully for each of its publishers. A null currency is a group of its own.
    """
    ranges = estimates.where("owners_low IS NOT NULL AND owners_high IS NOT NULL").groupBy(F.col("requested_appid").alias("appid")).agg(
        F.max_by(F.struct(F.col("owners_low").alias("low"), F.col("owners_high").alias("high")), "snapshot_date").alias("owners")
    )
    priced = dim_game_df.where("price_final IS NOT NULL").select("appid", "currency", "price_final").join(ranges, "appid")
    sales = bridge.join(priced, "appid").groupBy("publisher_id", "currency").agg(
        F.count(F.lit(1)).alias("games"), F.sum("owners.low").alias("owners_min"), F.sum("owners.high").alias("owners_max"),
        F.sum(F.col("owners.low") * F.col("price_final")).alias("sales_min"), F.sum(F.col("owners.high") * F.col("price_final")).alias("sales_max"),
    )
    return sales.join(dim, "publisher_id").select(
        "publisher_id", "publisher_name", "currency", "games", "owners_min", "owners_max", "sales_min", "sales_max"
    )


def report_game_cube(dim_game_df: DataFrame, bridge: DataFrame, popularity: DataFrame) -> DataFrame:
    """Totals of games by genre, release year and free or paid, for every choice of these three.

    ``by_...`` tells what a row is grouped by; a null there is a value of its own.
    Rows without a genre come from games, not from their genres, so no game
    counts twice in them.
    """
    measures = popularity.select("appid", "peak_players", "latest_total_reviews", "latest_total_positive")
    games = dim_game_df.select("appid", F.year("release_date").alias("release_year"), "is_free").join(measures, "appid", "left")
    genres = bridge.where("genre_id IS NOT NULL").select("appid", "genre_id")
    year, free = F.col("release_year"), F.col("is_free")

    def totals(rows: DataFrame, always: list[Column]) -> DataFrame:
        sets = [[*always, *more] for more in ([], [year], [free], [year, free])]
        grouped = lambda column: F.grouping(column) == 0
        return rows.groupingSets(sets, *always, year, free).agg(
            F.lit(bool(always)).alias("by_genre"), grouped("release_year").alias("by_year"), grouped("is_free").alias("by_free"),
            F.count(F.lit(1)).alias("games"), F.coalesce(F.sum("peak_players"), F.lit(0)).alias("players"),
            F.coalesce(F.sum("latest_total_reviews"), F.lit(0)).alias("reviews"),
            pooled_ratio(F.col("latest_total_positive"), F.col("latest_total_reviews")).alias("positive_ratio"),
        )

    whole = totals(games, []).withColumn("genre_id", F.lit(None).cast("string"))
    return totals(games.join(genres, "appid", "left"), [F.col("genre_id")]).unionByName(whole).select(
        "by_genre", "by_year", "by_free", "genre_id", "release_year", "is_free", "games", "players", "reviews", "positive_ratio"
    )

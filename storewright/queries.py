"""Named queries over a folder of landing tables.

Every function here takes ``(spark, root)``, where ``root`` holds the landing
tables as ``<name>.parquet``, and returns a DataFrame. They compose the pure
builders of ``storewright.plans`` through ``Warehouse``, which derives each
silver and gold table once per call. Queries that write (loads, refreshes and
streams) work in a fresh folder under the session's shared folder.

The as-of date of the calendar, the demo backfill and the warehouse build is a
fixed parameter, never the clock.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewright.functions.calendar import utc_date
from storewright.plans import bronze as B
from storewright.plans import checks as C
from storewright.plans import companies as CO
from storewright.plans import gold as G
from storewright.plans import history as H
from storewright.plans import jobs as J
from storewright.plans import quality as Q
from storewright.plans import reports as R
from storewright.plans import silver as S
from storewright.plans import targets as TG
from storewright.session import fresh_work_dir, use_utc
from storewright.sources.files import scan_parquet, sink_log_append, stored_table
from storewright.sources.landing import landing_path, read_landing
from storewright import streaming as ST

AS_OF = dt.date(2026, 5, 31)


class Warehouse:
    """Lazily derived silver and gold tables of one landing folder.

    The games with their lists are written once per instance, when they are first
    asked for, and read back, as reports derive several dimensions and bridges from
    them. All other tables, the game dimension included, are plans, of which Spark
    runs only what a query needs.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date = AS_OF):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.as_of = as_of

    @cached_property
    def work(self) -> str:
        """The folder of this instance's written tables."""
        return fresh_work_dir(self.spark, "warehouse")

    def written(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table, replacing it whole, and read it back."""
        path = f"{self.work}/{name}"
        table.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def snapshot(self, name: str, rows: DataFrame, partition: str = "snapshot_date", keys: list[str] | None = None) -> DataFrame:
        """Write dated snapshots, where already stored ``keys`` win, and read them back."""
        return J.write_snapshot(self.spark, rows, f"{self.work}/{name}", partition, keys)

    def log(self, name: str, rows: DataFrame, keys: tuple[str, ...] = ("ingest_seq",)) -> DataFrame:
        """Append rows to a log by the day of their run, each once, and read the log back."""
        dated = rows.withColumn("run_date", utc_date(F.col("fetched_at")))
        sink_log_append(self.spark, dated, f"{self.work}/{name}", keys)
        return stored_table(self.spark, f"{self.work}/{name}", dated.schema).select(rows.columns)

    def companies(self, kind: str) -> tuple[DataFrame, DataFrame]:
        """A company dimension and its bridge, written together so that their ids agree."""
        dimension = self.written(f"gold/dim_{kind}", getattr(self, f"dim_{kind}"))
        bridge = G.game_developer if kind == "developer" else G.game_publisher
        return dimension, self.written(f"gold/game_{kind}", bridge(self.games, dimension))

    def landing(self, name: str) -> DataFrame:
        """A landing table of this folder, with its declared column types."""
        return read_landing(self.spark, self.root, name)

    @cached_property
    def responses(self) -> DataFrame:
        return self.landing("responses")

    @cached_property
    def cleaned_games(self) -> DataFrame:
        return S.silver_games(self.landing("app_details"))

    @cached_property
    def games(self) -> DataFrame:
        return self.written("silver/games", self.cleaned_games)

    @cached_property
    def player_counts(self) -> DataFrame:
        return S.silver_player_counts(self.landing("player_log"))

    @cached_property
    def reviews(self) -> DataFrame:
        return S.silver_reviews(self.landing("review_snapshots"))

    @cached_property
    def achievements(self) -> DataFrame:
        return S.silver_achievements(self.landing("achievement_log"))

    @cached_property
    def review_history(self) -> DataFrame:
        return S.review_history(self.landing("review_snapshots"))

    @cached_property
    def dim_game(self) -> DataFrame:
        return G.dim_game(self.cleaned_games)

    @cached_property
    def dim_genre(self) -> DataFrame:
        return G.dim_genre(self.games)

    @cached_property
    def game_genre(self) -> DataFrame:
        return G.game_genre(self.games)

    @cached_property
    def dim_category(self) -> DataFrame:
        return G.dim_category(self.games)

    @cached_property
    def game_category(self) -> DataFrame:
        return G.game_category(self.games)

    @cached_property
    def dim_developer(self) -> DataFrame:
        return G.dim_developer(self.games)

    @cached_property
    def game_developer(self) -> DataFrame:
        return G.game_developer(self.games, self.dim_developer)

    @cached_property
    def dim_publisher(self) -> DataFrame:
        return G.dim_publisher(self.games)

    @cached_property
    def game_publisher(self) -> DataFrame:
        return G.game_publisher(self.games, self.dim_publisher)

    @cached_property
    def dim_date(self) -> DataFrame:
        return G.dim_date(self.games, self.as_of)

    @cached_property
    def fact_player_count(self) -> DataFrame:
        return G.fact_player_count(self.player_counts)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return G.fact_reviews(self.reviews)

    @cached_property
    def fact_achievements(self) -> DataFrame:
        return G.fact_achievements(self.achievements)

    @cached_property
    def popularity(self) -> DataFrame:
        return R.game_popularity(self.dim_game, self.fact_player_count, self.fact_reviews)

    @cached_property
    def metrics(self) -> DataFrame:
        return R.fact_game_metrics(self.popularity, self.fact_achievements)


class StoredWarehouse:
    """The gold tables written by ``refresh_gold`` under ``gold_root``, for reports over stored data.

    It offers the same table properties as ``Warehouse``, so every report
    builder runs unchanged over the stored star schema instead of rebuilding
    silver and gold from the landing tables.
    """

    TABLES = (
        "dim_game",
        "dim_genre",
        "game_genre",
        "dim_category",
        "game_category",
        "dim_developer",
        "game_developer",
        "dim_publisher",
        "game_publisher",
        "dim_date",
        "fact_player_count",
        "fact_reviews",
        "fact_achievements",
    )

    def __init__(self, spark: SparkSession, gold_root: str):
        use_utc(spark)
        self.spark = spark
        self.gold_root = gold_root.rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in StoredWarehouse.TABLES:
            if name not in self._tables:
                self._tables[name] = scan_parquet(self.spark, f"{self.gold_root}/{name}")
            return self._tables[name]
        raise AttributeError(name)

    @cached_property
    def popularity(self) -> DataFrame:
        return R.game_popularity(self.dim_game, self.fact_player_count, self.fact_reviews)

    @cached_property
    def metrics(self) -> DataFrame:
        return R.fact_game_metrics(self.popularity, self.fact_achievements)


# Bronze ---------------------------------------------------------------------


def bronze_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Paged catalog replies as one dated snapshot per UTC day, in page order."""
    w = Warehouse(spark, root)
    return w.snapshot("catalog", B.bronze_catalog(w.responses))


def bronze_top_lists(spark: SparkSession, root: str) -> DataFrame:
    """Popularity-list replies as ordered (rank, appid, name) rows, lists numbered per run."""
    return B.bronze_top_lists(Warehouse(spark, root).responses)


def bronze_app_details(spark: SparkSession, root: str) -> DataFrame:
    """Successful store-details replies, the first per app and UTC day."""
    w = Warehouse(spark, root)
    return w.snapshot("details", B.bronze_app_details(w.responses), keys=["snapshot_date", "source_appid"])


def bronze_player_counts(spark: SparkSession, root: str) -> DataFrame:
    """One player-log row per successful player-count reply."""
    w = Warehouse(spark, root)
    return w.log("player_log", B.bronze_player_counts(w.responses))


def bronze_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review replies with success 1, the first per app and UTC day, whole payload kept."""
    w = Warehouse(spark, root)
    rows = B.bronze_reviews(w.responses)
    return w.snapshot("reviews", rows, keys=["snapshot_date", "source_appid"]).drop("ingest_seq")


def bronze_achievements(spark: SparkSession, root: str) -> DataFrame:
    """One achievement-log row per listed achievement, in list order."""
    w = Warehouse(spark, root)
    return w.log("achievement_log", B.bronze_achievements(w.responses), ("ingest_seq", "pos"))


def bronze_owner_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty owner-estimate payloads, the first per requested app and UTC day."""
    w = Warehouse(spark, root)
    rows = B.bronze_owner_estimates(w.responses)
    return w.snapshot("owner_estimates", rows, keys=["snapshot_date", "requested_appid"]).drop("ingest_seq")


def bronze_featured(spark: SparkSession, root: str) -> DataFrame:
    """One featured-lists document per collection minute, the last to arrive."""
    w = Warehouse(spark, root)
    return w.snapshot("featured", B.bronze_featured(w.responses), "period").drop("ingest_seq")


def response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Replies counted per endpoint and outcome (ok, no data, rate limited, failed, error)."""
    return B.response_outcomes(Warehouse(spark, root).responses)


def resume_snapshot_merge(spark: SparkSession, root: str) -> DataFrame:
    """Details records merged into day snapshots where the first stored record of an app wins."""
    w = Warehouse(spark, root)
    rows = B.resume_snapshot_merge(w.landing("app_details"))
    return w.snapshot("details", rows, keys=["snapshot_date", "source_appid"])


def featured_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Which apps appear in which featured lists, at which position, per collected document."""
    return B.featured_appearances(B.bronze_featured(Warehouse(spark, root).responses))


def owner_estimate_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Owner ranges, playtimes, concurrent users and tags parsed from owner-estimate payloads."""
    return B.owner_estimate_ranges(B.bronze_owner_estimates(Warehouse(spark, root).responses))


def catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apps added, removed or renamed between the two newest catalog snapshots."""
    return H.catalog_changes(Warehouse(spark, root).landing("app_catalog"))


def select_targets(spark: SparkSession, root: str) -> DataFrame:
    """Apps to poll: popular apps from the ranked lists up to a quota, then a seeded random fill."""
    w = Warehouse(spark, root)
    return TG.select_targets(w.landing("app_catalog"), w.landing("top_lists"))


# Silver ---------------------------------------------------------------------


def silver_games(spark: SparkSession, root: str) -> DataFrame:
    """The newest details snapshot cleaned into one typed row per game."""
    return Warehouse(spark, root).games


def silver_player_counts(spark: SparkSession, root: str) -> DataFrame:
    """The player log cleaned into one valid observation per game and collection instant."""
    w = Warehouse(spark, root)
    return w.written("silver/player_counts", w.player_counts)


def silver_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The newest review snapshot as typed totals, ratio and has-reviews flag per game and fetch."""
    w = Warehouse(spark, root)
    return w.written("silver/reviews", w.reviews)


def silver_achievements(spark: SparkSession, root: str) -> DataFrame:
    """The achievement log cleaned, scaled to 0-100 and deduplicated per game, achievement and instant."""
    w = Warehouse(spark, root)
    return w.written("silver/achievements", w.achievements)


def review_history(spark: SparkSession, root: str) -> DataFrame:
    """Every review snapshot cleaned into one review time series per game."""
    return Warehouse(spark, root).review_history


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each game's first price and every later change of price or currency across snapshots."""
    return H.price_history(Warehouse(spark, root).landing("app_details"))


def fact_player_price(spark: SparkSession, root: str) -> DataFrame:
    """Each player observation with the price and discount in force when it was made."""
    w = Warehouse(spark, root)
    return H.player_prices(w.fact_player_count, w.landing("app_details"))


def player_counts_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded, invalid, duplicate and written by the player-count cleaning."""
    return Q.player_counts_audit(Warehouse(spark, root).landing("player_log"))


def achievements_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded, invalid, duplicate and written by the achievement cleaning, and the scale rule."""
    return Q.achievements_audit(Warehouse(spark, root).landing("achievement_log"))


def reviews_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded, invalid, duplicate and written by the review cleaning of the newest snapshot."""
    return Q.reviews_audit(Warehouse(spark, root).landing("review_snapshots"))


def player_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Player-log rows the cleaning drops, each with the first failing check."""
    return Q.player_log_rejects(Warehouse(spark, root).landing("player_log"))


def achievement_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Achievement-log rows the cleaning drops, each with the first failing check."""
    return Q.achievement_log_rejects(Warehouse(spark, root).landing("achievement_log"))


# Gold -----------------------------------------------------------------------


def dim_game(spark: SparkSession, root: str) -> DataFrame:
    """The game dimension: one row per game with its scalar store attributes."""
    w = Warehouse(spark, root)
    return w.written("gold/dim_game", w.dim_game)


def dim_genre(spark: SparkSession, root: str) -> DataFrame:
    """The genre dimension: one row per genre id with its most common label."""
    w = Warehouse(spark, root)
    return w.written("gold/dim_genre", w.dim_genre.orderBy("genre_id"))


def game_genre(spark: SparkSession, root: str) -> DataFrame:
    """The game-genre bridge: distinct (game, genre id) pairs."""
    w = Warehouse(spark, root)
    return w.written("gold/game_genre", w.game_genre)


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """The category dimension: one row per category id with its most common label."""
    w = Warehouse(spark, root)
    return w.written("gold/dim_category", w.dim_category.orderBy("category_id"))


def game_category(spark: SparkSession, root: str) -> DataFrame:
    """The game-category bridge: distinct (game, category id) pairs."""
    w = Warehouse(spark, root)
    return w.written("gold/game_category", w.game_category)


def dim_developer(spark: SparkSession, root: str) -> DataFrame:
    """The developer dimension: cleaned names with dense ids in code-point order."""
    w = Warehouse(spark, root)
    return w.companies("developer")[0]


def game_developer(spark: SparkSession, root: str) -> DataFrame:
    """The game-developer bridge through the developer dimension's ids."""
    w = Warehouse(spark, root)
    return w.companies("developer")[1]


def dim_publisher(spark: SparkSession, root: str) -> DataFrame:
    """The publisher dimension: cleaned names with dense ids in code-point order."""
    w = Warehouse(spark, root)
    return w.companies("publisher")[0]


def game_publisher(spark: SparkSession, root: str) -> DataFrame:
    """The game-publisher bridge through the publisher dimension's ids."""
    w = Warehouse(spark, root)
    return w.companies("publisher")[1]


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar from the earliest release through the as-of date."""
    w = Warehouse(spark, root)
    return w.written("gold/dim_date", w.dim_date)


def fact_player_count(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned player observation with its UTC date key."""
    w = Warehouse(spark, root)
    return w.written("gold/fact_player_count", w.fact_player_count)


def fact_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned review row with its UTC date key, without the score label."""
    w = Warehouse(spark, root)
    return w.written("gold/fact_reviews", w.fact_reviews)


def fact_achievements(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned completion percentage with its UTC date key."""
    w = Warehouse(spark, root)
    return w.written("gold/fact_achievements", w.fact_achievements)


def gold_fact_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct games and distinct dates of each fact table."""
    w = Warehouse(spark, root)
    return Q.gold_fact_audit(w.fact_player_count, w.fact_reviews, w.fact_achievements)


def merge_games(spark: SparkSession, root: str) -> DataFrame:
    """All details snapshots merged into one games table that tells when each row was loaded and last changed."""
    w = Warehouse(spark, root)
    return J.merge_game_snapshots(spark, w.landing("app_details"), f"{w.work}/games")


def synthetic_player_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Flagged synthetic daily player counts for sampled games, for demo dashboards."""
    w = Warehouse(spark, root)
    return w.written("demo/player_backfill", G.synthetic_player_backfill(w.dim_game, w.as_of))


# Reports --------------------------------------------------------------------


def fact_game_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per game: latest, peak and mean players, latest review totals and latest achievement summary."""
    return Warehouse(spark, root).metrics


def daily_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per game and UTC day: observations, minimum, peak and mean players, and the peak's change."""
    return R.daily_player_stats(Warehouse(spark, root).fact_player_count)


def review_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per game: total reviews at the first and last fetch and the growth between them."""
    return R.review_growth(Warehouse(spark, root).review_history)


def rarest_achievements(spark: SparkSession, root: str) -> DataFrame:
    """Per game, the three rarest achievements at its latest collection."""
    return R.rarest_achievements(Warehouse(spark, root).fact_achievements)


def approx_player_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per game: exact observation count and approximate median and 95th percentile of players."""
    return R.approx_player_quantiles(Warehouse(spark, root).fact_player_count)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per currency: exact game count and approximate price quartiles and 95th percentile."""
    return R.approx_price_quantiles(Warehouse(spark, root).dim_game)


def report_top_games(spark: SparkSession, root: str) -> DataFrame:
    """The ten games with the most peak players, with their latest review ratio."""
    return R.report_top_games(Warehouse(spark, root).popularity, 10)


def report_top_games_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, the five games with the most peak players."""
    w = Warehouse(spark, root)
    return R.report_top_games_per_genre(w.popularity, w.dim_genre, w.game_genre, 5)


def report_genre_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: games, summed peak players, pooled positive ratio and popularity rank."""
    w = Warehouse(spark, root)
    return R.report_genre_performance(w.popularity, w.dim_genre, w.game_genre)


def report_category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per store category: games, summed peak players, pooled positive ratio and popularity rank."""
    w = Warehouse(spark, root)
    return R.report_category_performance(w.popularity, w.dim_category, w.game_category)


def report_genre_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per genre and UTC day: summed daily peaks and the change from the previous day."""
    w = Warehouse(spark, root)
    return R.report_genre_trends(w.dim_game, w.dim_genre, w.game_genre, w.fact_player_count)


def report_top_publishers(spark: SparkSession, root: str) -> DataFrame:
    """The ten publishers with the most reviews, with game count and pooled ratio."""
    w = Warehouse(spark, root)
    return R.report_top_publishers(w.popularity, w.dim_publisher, w.game_publisher, 10)


def report_top_developers(spark: SparkSession, root: str) -> DataFrame:
    """The ten developers with the most reviews, with game count and pooled ratio."""
    w = Warehouse(spark, root)
    return R.report_top_developers(w.popularity, w.dim_developer, w.game_developer, 10)


def report_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per review score: games, summed totals and pooled ratio from each game's latest review."""
    w = Warehouse(spark, root)
    return R.report_review_summary(w.dim_game, w.fact_reviews)


def report_price_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per release year and currency: games, free games, and minimum, median and maximum price."""
    return R.report_price_trends(Warehouse(spark, root).dim_game)


def report_release_trends(spark: SparkSession, root: str) -> DataFrame:
    """Releases per year and quarter, by platform, with a running total."""
    w = Warehouse(spark, root)
    return R.report_release_trends(w.dim_game, w.dim_date)


def report_weekday_players(spark: SparkSession, root: str) -> DataFrame:
    """Player activity by day of week: observations, games and mean players."""
    w = Warehouse(spark, root)
    return R.report_weekday_players(w.fact_player_count, w.dim_date)


def report_developer_publisher_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Games per developer-publisher pair and whether the pair is self-published."""
    w = Warehouse(spark, root)
    return R.report_developer_publisher_pairs(
        w.dim_game, w.dim_developer, w.game_developer, w.dim_publisher, w.game_publisher
    )


def report_platform_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per platform: games, summed peak players and pooled positive ratio."""
    w = Warehouse(spark, root)
    return R.report_platform_performance(w.popularity, w.dim_game)


def report_publisher_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher and currency: an estimate of its sales from owner ranges and current prices."""
    w = Warehouse(spark, root)
    return R.report_publisher_sales(w.dim_game, *w.companies("publisher"), owner_estimate_ranges(spark, root))


def report_game_cube(spark: SparkSession, root: str) -> DataFrame:
    """Totals by genre, release year and free or paid, with every subtotal."""
    w = Warehouse(spark, root)
    return R.report_game_cube(w.dim_game, w.game_genre, w.popularity)


def match_companies(spark: SparkSession, root: str) -> DataFrame:
    """Developer and publisher names with the company that they are spellings of."""
    return CO.match_companies(Warehouse(spark, root).games)


# Checks ---------------------------------------------------------------------


def validate_silver_data(spark: SparkSession, root: str) -> DataFrame:
    """Per silver table and check: the rows checked and the rows that fail."""
    w = Warehouse(spark, root)
    return C.validate_silver_data(w.games, w.player_counts, w.reviews, w.achievements)


def fact_range_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each fact table over every span of days, from one stored summary per table and day."""
    w = Warehouse(spark, root)
    facts = ("fact_player_count", "fact_reviews", "fact_achievements")
    days = reduce(DataFrame.unionByName, [Q.fact_day_summaries(name, getattr(w, name)) for name in facts])
    return Q.range_audit(w.written("audit/fact_days", days))


def gold_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per reference between gold tables: its rows, and those whose key the dimension lacks."""
    w = Warehouse(spark, root)
    facts = ("fact_player_count", "fact_reviews", "fact_achievements")
    tables = {name: getattr(w, name) for name in (*facts, "game_genre", "game_category", "dim_date", "dim_genre", "dim_category")}
    tables["dim_game"] = G.dim_game(w.games)  # written for the companies anyway
    for kind in ("developer", "publisher"):
        tables[f"dim_{kind}"], tables[f"game_{kind}"] = w.companies(kind)
    kinds = ("genre", "category", "developer", "publisher")
    references = {name: {"appid": "dim_game", "date_id": "dim_date"} for name in facts}
    references |= {f"game_{kind}": {"appid": "dim_game", f"{kind}_id": f"dim_{kind}"} for kind in kinds}
    audits = []
    for name, columns in references.items():
        counts = C.key_counts(tables[name], list(columns))
        audits += [C.key_audit(name, counts, column, to, tables[to]) for column, to in columns.items()]
    return reduce(DataFrame.unionByName, audits)


def pending_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Apps that a day's runs requested without storing anything for them."""
    return C.pending_fetches(Warehouse(spark, root).responses)


# Jobs -----------------------------------------------------------------------


def load_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Unpack every landed reply into bronze snapshots and logs; one row per dataset and period written."""
    w = Warehouse(spark, root)
    return J.load_bronze(spark, w.responses, fresh_work_dir(spark, "load_bronze"))


def refresh_silver(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the four silver tables from the landing tables; one status row per table."""
    use_utc(spark)
    silver_root = fresh_work_dir(spark, "refresh_silver")
    return J.refresh_silver(spark, J.landing_loaders(spark, root), silver_root)


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver, then the thirteen gold tables; one status row per gold table."""
    use_utc(spark)
    work = fresh_work_dir(spark, "refresh_gold")
    J.refresh_silver(spark, J.landing_loaders(spark, root), f"{work}/silver").collect()
    return J.refresh_gold(spark, f"{work}/silver", f"{work}/gold", AS_OF)


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Bronze, silver and gold end to end from landed replies; one row per table written."""
    w = Warehouse(spark, root)
    return J.build_warehouse(spark, w.responses, fresh_work_dir(spark, "build_warehouse"), AS_OF)


# Streams --------------------------------------------------------------------

PLAYER_FACT = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("player_count", T.LongType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("date_id", T.IntegerType()),
    ]
)


def incremental_player_facts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the player log into the player-count fact, equal to a full rebuild."""
    use_utc(spark)
    work = fresh_work_dir(spark, "incremental_player_facts")
    ST.incremental_player_facts(
        spark, landing_path(root, "player_log"), f"{work}/fact", f"{work}/checkpoint"
    )
    return stored_table(spark, f"{work}/fact", PLAYER_FACT).select(
        "appid", "date_id", "fetched_at", "player_count"
    )


def incremental_achievement_facts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the achievement log into the achievement fact, equal to a full rebuild whatever its scale."""
    use_utc(spark)
    work = fresh_work_dir(spark, "incremental_achievement_facts")
    ST.incremental_achievement_facts(spark, landing_path(root, "achievement_log"), f"{work}/fact", f"{work}/checkpoint")
    schema = "appid bigint, achievement_name string, date_id int, fetched_at timestamp, percent double, greatest double, ingest_seq bigint"
    return ST.achievement_facts(stored_table(spark, f"{work}/fact", T.StructType.fromDDL(schema)))


def incremental_genre_trends(spark: SparkSession, root: str) -> DataFrame:
    """Stream the player log into daily player totals per genre."""
    w = Warehouse(spark, root)
    ST.incremental_player_facts(
        spark, landing_path(root, "player_log"), f"{w.work}/fact", f"{w.work}/checkpoint",
        summaries={f"{w.work}/genre_days": lambda facts: R.genre_days(w.game_genre, facts)},
    )
    days = stored_table(spark, f"{w.work}/genre_days", T.StructType.fromDDL("genre_id string, date_id int, games bigint, players bigint"))
    return R.genre_changes(days, w.dim_genre)


def stream_daily_peak_players(spark: SparkSession, root: str) -> DataFrame:
    """Stream the player log into each game's daily peak, correct under late repeats."""
    use_utc(spark)
    work = fresh_work_dir(spark, "stream_daily_peak_players")
    ST.incremental_player_facts(
        spark,
        landing_path(root, "player_log"),
        f"{work}/fact",
        f"{work}/checkpoint",
        peaks_path=f"{work}/peaks",
    )
    schema = T.StructType.fromDDL("appid bigint, date_id int, peak_players bigint")
    return stored_table(spark, f"{work}/peaks", schema)


def incremental_review_facts(spark: SparkSession, root: str) -> DataFrame:
    """Stream review snapshots into the review fact history, equal to a full rebuild."""
    use_utc(spark)
    work = fresh_work_dir(spark, "incremental_review_facts")
    ST.incremental_review_facts(
        spark, landing_path(root, "review_snapshots"), f"{work}/fact", f"{work}/checkpoint"
    )
    snapshots = read_landing(spark, root, "review_snapshots")
    return stored_table(spark, f"{work}/fact", G.fact_reviews(S.silver_reviews(snapshots)).schema)


def stream_bronze_player_log(spark: SparkSession, root: str) -> DataFrame:
    """Stream player-count replies into the player log, each reply exactly once."""
    use_utc(spark)
    work = fresh_work_dir(spark, "stream_bronze_player_log")
    ST.stream_bronze_player_log(spark, landing_path(root, "responses"), f"{work}/log", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/log")


def stream_response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Stream replies into running counts per endpoint and outcome."""
    use_utc(spark)
    work = fresh_work_dir(spark, "stream_response_outcomes")
    ST.stream_response_outcomes(spark, landing_path(root, "responses"), f"{work}/counts", f"{work}/checkpoint")
    return scan_parquet(spark, f"{work}/counts")


def stream_outage_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Stream replies into each endpoint's outages: unbroken stretches of failed replies within a run."""
    use_utc(spark)
    work = fresh_work_dir(spark, "stream_outage_episodes")
    ST.stream_outage_episodes(spark, landing_path(root, "responses"), f"{work}/outcomes", f"{work}/episodes", f"{work}/checkpoint")
    schema = "endpoint string, run_at timestamp, first_seq bigint, started_at timestamp, ended_at timestamp, failures bigint, recovered boolean"
    return stored_table(spark, f"{work}/episodes", T.StructType.fromDDL(schema))

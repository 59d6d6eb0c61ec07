"""Seeded table generators: uniform events, churn-model events, search log.

Every random draw is a hash of (seed, row key, field name) mapped to
[0, 1), so the output depends only on the parameters and the input tables,
never on partitioning, task order or the clock.  Rows are generated with
``spark.range`` and ``explode(sequence(...))`` on the executors; only
per-category counts (a handful of rows) are joined back as broadcasts.

Uniform picks over users or products need a dense 0..n-1 ordinal.  It is
built without a global window: rows are hashed into buckets, numbered
within each bucket, and shifted by the cumulative size of the earlier
buckets (a table with one row per bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cartwheel.functions.dates import ntz_literal

EVENT_TYPES = ["viewed", "add-to-cart", "purchased"]
EVENT_TYPE_WEIGHTS = [0.7, 0.2, 0.1]
# Events per day drawn once per user, with these weights.
DAILY_RATES = [0, 3, 5, 10]
DAILY_RATE_WEIGHTS = [0.4, 0.3, 0.2, 0.1]
# Probability of churning just before week 0..7.
WEEKLY_CHURN = [0.0, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4]
DEFAULT_AS_OF = "2025-03-01 00:00:00"
DEFAULT_EVENTS = 1_000_000
DEFAULT_SEARCH_USERS = 1_000
DEFAULT_BURSTS = 10
SEARCH_WINDOW_DAYS = 30
ORDINAL_BUCKETS = 1024
_UNIT = float(2**53)


def draw(seed: int, field: str, *keys: Column) -> Column:
    """A uniform value in [0, 1) from (seed, field, keys)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *keys)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_UNIT)


def pick(u: Column, n: Column | int) -> Column:
    """Uniform integer in [0, n) from a uniform draw."""
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.least(F.floor(u * n_col), n_col - 1).cast("long")


def weighted(u: Column, values: list, weights: list[float]) -> Column:
    """The value whose cumulative-weight interval holds ``u``."""
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w
        bounds.append(acc)
    out = F.lit(values[-1])
    for v, b in reversed(list(zip(values[:-1], bounds))):
        out = F.when(u < F.lit(b), F.lit(v)).otherwise(out)
    return out


def with_ordinal(df: DataFrame, key: str, name: str = "ordinal") -> DataFrame:
    """Add a dense ordinal 0..n-1 ordered by (bucket of key, key)."""
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(ORDINAL_BUCKETS)))
    numbered = bucketed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    )
    # One row per bucket: the running offset is a window over that many rows.
    sizes = bucketed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_rank", "_offset")
    )


def _signed_up(shoppers: DataFrame) -> DataFrame:
    return (
        shoppers.where(F.col("signup_date").isNotNull())
        .select("user_id", "signup_date")
        .dropDuplicates(["user_id"])
    )


def generate_events(
    shoppers: DataFrame,
    products: DataFrame,
    n: int = DEFAULT_EVENTS,
    seed: int = 42,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """n events, uniform in user, product and time between signup and as_of."""
    spark = shoppers.sparkSession
    users = with_ordinal(_signed_up(shoppers), "user_id", "u_idx")
    prods = with_ordinal(products.select("product_id").dropDuplicates(["product_id"]), "product_id", "p_idx")
    nu, np_ = users.count(), prods.count()
    if nu == 0 or np_ == 0 or n <= 0:
        return spark.createDataFrame(
            [], "id bigint, user_id string, event_type string, product_id string, timestamp timestamp_ntz"
        )
    end = ntz_literal(as_of)
    rows = spark.range(1, n + 1).select(
        F.col("id"),
        pick(draw(seed, "user", F.col("id")), nu).alias("u_idx"),
        pick(draw(seed, "product", F.col("id")), np_).alias("p_idx"),
        weighted(draw(seed, "type", F.col("id")), EVENT_TYPES, EVENT_TYPE_WEIGHTS).alias("event_type"),
        draw(seed, "time", F.col("id")).alias("_t"),
    )
    span = F.greatest(F.timestamp_diff("MICROSECOND", F.col("signup_date"), end), F.lit(0))
    return (
        rows.join(users, "u_idx")
        .join(prods, "p_idx")
        .select(
            "id",
            "user_id",
            "event_type",
            "product_id",
            F.timestamp_add("MICROSECOND", F.floor(F.col("_t") * span), F.col("signup_date")).alias(
                "timestamp"
            ),
        )
    )


def generate_churn_events(
    shoppers: DataFrame, products: DataFrame, seed: int = 42, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Events from the churn model: fixed daily rate, at most 8 weekly periods."""
    spark = shoppers.sparkSession
    users = with_ordinal(_signed_up(shoppers), "user_id", "u_idx")
    prods = with_ordinal(products.select("product_id").dropDuplicates(["product_id"]), "product_id", "p_idx")
    np_ = prods.count()
    end = ntz_literal(as_of)
    churn = F.array(*[F.lit(p) for p in WEEKLY_CHURN])
    weeks = F.sequence(F.lit(0), F.lit(len(WEEKLY_CHURN) - 1))
    churned = F.transform(
        weeks, lambda w: draw(seed, "churn", F.col("user_id"), w) < F.element_at(churn, w + 1)
    )
    first_churn = F.array_position(churned, F.lit(True))
    lifetime = F.when(first_churn > 0, first_churn - 1).otherwise(F.lit(len(WEEKLY_CHURN)))
    per_user = users.select(
        "user_id",
        "signup_date",
        weighted(draw(seed, "rate", F.col("user_id")), DAILY_RATES, DAILY_RATE_WEIGHTS).alias("rate"),
        lifetime.cast("int").alias("weeks"),
    ).where((F.col("rate") > 0) & (F.col("weeks") > 0))
    week_rows = per_user.select(
        "user_id", "signup_date", "rate",
        F.explode(F.sequence(F.lit(0), F.col("weeks") - 1)).alias("week"),
    ).withColumn("week_start", F.timestamp_add("DAY", F.col("week") * 7, F.col("signup_date")))
    whole_days = F.floor(F.timestamp_diff("SECOND", F.col("week_start"), end) / F.lit(86400))
    week_rows = (
        week_rows.where(F.col("week_start") <= end)
        .withColumn("days", F.least(F.lit(7), whole_days + 1).cast("int"))
        .where(F.col("days") > 0)
        .withColumn("n_events", F.col("rate") * F.col("days"))
    )
    events = week_rows.select(
        "user_id", "week", "week_start", "days",
        F.explode(F.sequence(F.lit(0), F.col("n_events") - 1)).alias("k"),
    )
    key = [F.col("user_id"), F.col("week"), F.col("k")]
    ts = F.timestamp_add(
        "MINUTE",
        pick(draw(seed, "minute", *key), 60),
        F.timestamp_add(
            "HOUR",
            pick(draw(seed, "hour", *key), 24),
            F.timestamp_add("DAY", pick(draw(seed, "day", *key), F.col("days")), F.col("week_start")),
        ),
    )
    drawn = events.select(
        "user_id", "week", "k",
        weighted(draw(seed, "type", *key), EVENT_TYPES, EVENT_TYPE_WEIGHTS).alias("event_type"),
        pick(draw(seed, "product", *key), int(np_)).alias("p_idx"),
        ts.alias("timestamp"),
    )
    return (
        drawn.join(users.select("user_id", "u_idx"), "user_id")
        .join(prods, "p_idx")
        .select(
            ((F.col("u_idx") * 8 + F.col("week")) * 128 + F.col("k") + 1).alias("id"),
            "user_id", "event_type", "product_id", "timestamp",
        )
    )


def _uuid_text(seed: int, i: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("search-user"), i.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def iso_text(ts: Column) -> Column:
    """A timestamp without zone as ISO text with six digits of a second.

    ``date_format`` would read it in the session's time zone, where some hours of a
    clock change don't exist.
    """
    text = F.translate(ts.cast("string"), " ", "T")
    return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")


def generate_searches(
    vocabulary: DataFrame,
    products: DataFrame,
    users: int = DEFAULT_SEARCH_USERS,
    bursts: int = DEFAULT_BURSTS,
    seed: int = 42,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """A search log: per new user, ``bursts`` one-category bursts of 1-3 searches.

    ``vocabulary`` holds distinct (category, search_query) pairs.
    """
    spark = vocabulary.sparkSession
    schema = (
        "user_id string, search_query string, clicked_product_ids array<string>, "
        "timestamp string, category string"
    )
    vocab = vocabulary.select("category", "search_query").dropDuplicates()
    phrases = vocab.withColumn(
        "q_idx", F.row_number().over(Window.partitionBy("category").orderBy("search_query")) - 1
    )
    categories = with_ordinal(
        vocab.groupBy("category").agg(F.count("*").alias("n_phrases")), "category", "c_idx"
    )
    n_cat = categories.count()
    prods = with_ordinal(products.select("product_id").dropDuplicates(["product_id"]), "product_id", "p_idx")
    n_prod = prods.count()
    if n_cat == 0 or n_prod == 0 or users <= 0 or bursts <= 0:
        return spark.createDataFrame([], schema)
    burst_rows = spark.range(users).select(
        F.col("id").alias("u"), F.explode(F.sequence(F.lit(0), F.lit(bursts - 1))).alias("b")
    )
    bkey = [F.col("u"), F.col("b")]
    burst_rows = burst_rows.select(
        "u", "b",
        pick(draw(seed, "category", *bkey), int(n_cat)).alias("c_idx"),
        (pick(draw(seed, "burst_size", *bkey), 3) + 1).alias("size"),
    ).join(F.broadcast(categories), "c_idx")
    searches = burst_rows.select(
        "u", "b", "category", "n_phrases",
        F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("s"),
    )
    skey = [F.col("u"), F.col("b"), F.col("s")]
    searches = searches.select(
        "u", "b", "s", "category",
        pick(draw(seed, "phrase", *skey), F.col("n_phrases")).alias("q_idx"),
        pick(draw(seed, "clicks", *skey), 4).alias("n_clicks"),
        draw(seed, "time", *skey).alias("_t"),
    ).join(phrases, ["category", "q_idx"])
    clicks = (
        searches.where(F.col("n_clicks") > 0)
        .select("u", "b", "s", F.explode(F.sequence(F.lit(0), F.col("n_clicks") - 1)).alias("c"))
        .withColumn("p_idx", pick(draw(seed, "click", F.col("u"), F.col("b"), F.col("s"), F.col("c")), int(n_prod)))
        .join(prods, "p_idx")
        .groupBy("u", "b", "s")
        .agg(F.array_sort(F.collect_list(F.struct("c", "product_id"))).alias("_c"))
        .select("u", "b", "s", F.col("_c.product_id").alias("clicked_product_ids"))
    )
    end = ntz_literal(as_of)
    window_micros = SEARCH_WINDOW_DAYS * 86_400 * 1_000_000
    ts = F.timestamp_add("MICROSECOND", -F.floor(F.col("_t") * F.lit(window_micros + 1)), end)
    return searches.join(clicks, ["u", "b", "s"], "left").select(
        _uuid_text(seed, F.col("u")).alias("user_id"),
        "search_query",
        F.coalesce("clicked_product_ids", F.array().cast("array<string>")).alias("clicked_product_ids"),
        iso_text(ts).alias("timestamp"),
        "category",
    )


def generate_users(
    countries: DataFrame, n: int, seed: int = 42, as_of: str = DEFAULT_AS_OF, days: int = 365
) -> DataFrame:
    """n users: UUID-shaped ids, signup uniform over the ``days`` before as_of.

    ``countries`` holds one row per country name to draw from uniformly.
    """
    spark = countries.sparkSession
    names = with_ordinal(countries.select("country").dropDuplicates(), "country", "c_idx")
    n_names = names.count()
    if n <= 0 or n_names == 0:
        return spark.createDataFrame([], "user_id string, signup_date timestamp_ntz, country string")
    end = ntz_literal(as_of)
    span_micros = days * 86_400 * 1_000_000
    rows = spark.range(n).select(
        F.col("id"),
        pick(draw(seed, "country", F.col("id")), int(n_names)).alias("c_idx"),
        F.timestamp_add(
            "MICROSECOND", -F.floor(draw(seed, "signup", F.col("id")) * F.lit(span_micros)), end
        ).alias("signup_date"),
    )
    return rows.join(F.broadcast(names), "c_idx").select(
        _user_uuid(seed, F.col("id")).alias("user_id"), "signup_date", "country"
    )


def _user_uuid(seed: int, i: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("user"), i.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def generate_products(price_ranges: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """n products: uniform category, price uniform in the category's range, 2 decimals.

    ``price_ranges`` holds (category, low, high).  Ids are ``P`` and 8 hex
    digits taken from the row number, so they never collide.
    """
    spark = price_ranges.sparkSession
    cats = with_ordinal(price_ranges.select("category", "low", "high"), "category", "c_idx")
    n_cats = cats.count()
    if n <= 0 or n_cats == 0:
        return spark.createDataFrame([], "product_id string, category string, price double")
    rows = spark.range(n).select(
        F.col("id"),
        pick(draw(seed, "category", F.col("id")), int(n_cats)).alias("c_idx"),
        draw(seed, "price", F.col("id")).alias("_u"),
    )
    return rows.join(F.broadcast(cats), "c_idx").select(
        F.concat(F.lit("P"), F.lpad(F.lower(F.hex(F.col("id"))), 8, "0")).alias("product_id"),
        "category",
        F.round(F.col("low") + F.col("_u") * (F.col("high") - F.col("low")), 2).alias("price"),
    )

"""Item-based collaborative filtering with Pearson and mean-gap weights.

Notation: ``r(v, j)`` is user v's last usable rating of business j, ``m(j)``
the mean of all usable ratings of j and ``C(i, j)`` the users who rated
both.  For a pair (u, i) to score:

* ``w(i, j) = pearson(i, j)`` when ``|C| >= min_common`` (3), else the mean
  gap ``(scale - |m(i) - m(j)|) / scale``;
* the ``k`` (10) businesses j rated by u with the largest signed weight are
  its neighbours (ties: weight rounded to 9 places, then smaller id);
* the prediction is ``sum w * r(u, j) / sum |w|`` over them, or 3.5 when the
  weights sum to zero; it is never clamped;
* cold pairs fall back to 3.75 (both unknown), the user's mean (business
  unknown) or the business's mean (user unknown).

Plan shape.  The scored pairs are deduplicated first, so repeated rows never
crowd the top-k window.  Co-rater sums are made in blocks of businesses
(``co_ratings``), which pass on only the candidates that can be among the k
best of a pair to score.  A ``row_number`` window ranks these, and the final
left joins restore cold pairs and repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlit.operators.co_ratings import best_neighbors, common_raters, neighbor_weights
from starlit.operators.pairs import HOT_ROWS, hot_keys, join_partitions, pair_join
from starlit.operators.ratings import (
    ITEM,
    USER,
    item_mean_rating,
    latest_ratings,
    training_ratings,
    user_mean_rating,
)
from starlit.session import path_exists


@dataclass(frozen=True)
class CFParams:
    """Constants of the collaborative-filtering predictor."""

    k: int = 10
    min_common: int = 3
    scale: float = 5.0
    zero_weight_default: float = 3.5
    cold_default: float = 3.75
    tie_decimals: int = 9
    clamp: tuple[float, float] | None = None


@dataclass
class CFInputs:
    """Training-side tables shared by every CF step of one run.

    * ``train``: usable rating rows;
    * ``latest``: one row per (user, business) with its last rating ``stars``;
    * ``item_means`` / ``user_means``: mean usable rating per business / user.

    Build once with ``CFInputs.from_ratings`` and pass to the operators.  A
    plan uses these tables in several branches; ``checkpoint`` (or
    ``materialize``) computes them once and cuts their lineage.
    """

    train: DataFrame
    latest: DataFrame
    item_means: DataFrame
    user_means: DataFrame

    def hot_users(self, hot_rows: int = HOT_ROWS) -> DataFrame:
        """Users with many ratings, spread over several tasks in the
        self-joins on the user (at most a bounded number of rows)."""
        counts = self.user_means.select(USER, F.col("user_ratings").alias("n"))
        return hot_keys(counts, USER, "n", hot_rows)

    @classmethod
    def from_ratings(cls, ratings: DataFrame, already_valid: bool = False) -> CFInputs:
        train = ratings if already_valid else training_ratings(ratings)
        train = train.select("line_no", USER, ITEM, "stars")
        item_means = item_mean_rating(train).select(
            ITEM, F.col("mean_stars").alias("item_mean"), F.col("n_ratings").alias("item_ratings")
        )
        # Kept by user, so that each user's list is gathered without another shuffle.
        by_user = train.where(F.col(ITEM).isNotNull()).repartition(join_partitions(train), USER)
        latest = latest_ratings(by_user).select(USER, ITEM, "stars", "line_no")
        return cls(
            train=train,
            latest=latest,
            item_means=item_means,
            user_means=user_mean_rating(train).select(
                USER, F.col("mean_stars").alias("user_mean"), F.col("n_ratings").alias("user_ratings")
            ),
        )

    def persist(self) -> CFInputs:
        """Keep the derived tables in executor memory (spilling to disk), so
        every branch of a plan reads them instead of re-aggregating the
        ratings.  A lost executor's blocks are recomputed from lineage."""
        level = StorageLevel.MEMORY_AND_DISK
        return CFInputs(
            train=self.train,
            latest=self.latest.persist(level),
            item_means=self.item_means.persist(level),
            user_means=self.user_means.persist(level),
        )

    def unpersist(self) -> None:
        for df in (self.latest, self.item_means, self.user_means):
            df.unpersist()

    def materialize(self, path: str) -> CFInputs:
        """Write the training-side tables under ``path`` and read them back.

        Long-running consumers (a stream, a restartable job) then scan small
        Parquet tables instead of re-aggregating the raw ratings, and their
        lineage no longer reaches the raw input.  Tables already written by
        an earlier run (``_SUCCESS`` present) are reused.
        """
        spark = self.train.sparkSession
        parts = {
            "train": self.train,
            "latest": self.latest,
            "item_means": self.item_means,
            "user_means": self.user_means,
        }
        loaded = {}
        for name, df in parts.items():
            target = f"{path}/{name}"
            if not path_exists(spark, f"{target}/_SUCCESS"):
                df.write.mode("overwrite").parquet(target)
            loaded[name] = spark.read.parquet(target)
        return CFInputs(**loaded)


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(USER, ITEM).distinct()


def cold_start_status(cf: CFInputs, pairs: DataFrame) -> DataFrame:
    """Per distinct pair: whether its user and its business have training rows."""
    users = cf.user_means.select(USER, F.lit(True).alias("user_known"))
    items = cf.item_means.select(ITEM, F.lit(True).alias("business_known"))
    return (
        _distinct_pairs(pairs)
        .join(users, USER, "left")
        .join(items, ITEM, "left")
        .select(
            USER,
            ITEM,
            F.coalesce("user_known", F.lit(False)).alias("user_known"),
            F.coalesce("business_known", F.lit(False)).alias("business_known"),
        )
    )


_STATUS_ORDER = ["warm", "cold_user", "cold_business", "cold_both"]


def cold_start_report(cf: CFInputs, pairs: DataFrame) -> DataFrame:
    """Counts of scored rows (repeats kept) per status; all four statuses appear."""
    users = cf.user_means.select(USER, F.lit(True).alias("u"))
    items = cf.item_means.select(ITEM, F.lit(True).alias("b"))
    flagged = pairs.select(USER, ITEM).join(users, USER, "left").join(items, ITEM, "left")
    u_known = F.col("u").isNotNull()
    b_known = F.col("b").isNotNull()
    counts = flagged.agg(
        F.count_if(u_known & b_known).alias("warm"),
        F.count_if(~u_known & b_known).alias("cold_user"),
        F.count_if(u_known & ~b_known).alias("cold_business"),
        F.count_if(~u_known & ~b_known).alias("cold_both"),
    )
    stack = ", ".join(f"'{s}', {s}" for s in _STATUS_ORDER)
    return counts.selectExpr(f"stack(4, {stack}) AS (status, pairs)").select(
        "status", F.col("pairs").cast("bigint")
    )


def cold_start_prediction(
    cf: CFInputs, pairs: DataFrame, params: CFParams = CFParams()
) -> DataFrame:
    """Fallback scores for the distinct pairs with an unknown user or business."""
    joined = _distinct_pairs(pairs).join(cf.user_means, USER, "left").join(cf.item_means, ITEM, "left")
    cold = joined.where(F.col("user_mean").isNull() | F.col("item_mean").isNull())
    return cold.select(USER, ITEM, _fallback(params).alias("prediction"))


def _fallback(params: CFParams):
    return (
        F.when(F.col("user_mean").isNull() & F.col("item_mean").isNull(), F.lit(params.cold_default))
        .when(F.col("item_mean").isNull(), F.col("user_mean"))
        .otherwise(F.col("item_mean"))
    )


def warm_pairs(cf: CFInputs, pairs: DataFrame) -> DataFrame:
    """Distinct pairs whose user and business both have training rows."""
    return (
        _distinct_pairs(pairs)
        .join(cf.user_means.select(USER), USER, "left_semi")
        .join(cf.item_means.select(ITEM), ITEM, "left_semi")
    )


def neighbor_candidates(cf: CFInputs, pairs: DataFrame) -> DataFrame:
    """For each warm distinct pair (u, i), every business j that u rated
    (i itself included), with u's last rating of j."""
    rated = cf.latest.select(
        USER, F.col(ITEM).alias("neighbor_id"), F.col("stars").alias("neighbor_stars")
    )
    return pair_join(warm_pairs(cf, pairs), rated, USER, ITEM, cf.hot_users()).select(
        USER, ITEM, "neighbor_id", "neighbor_stars"
    )


def pearson_similarity(cf: CFInputs, min_common: int = 3, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Pearson weight of every unordered business pair with at least
    ``min_common`` co-raters, centred on each business's overall mean.

    This is the all-pairs table (for export); scoring computes only the
    pairs it needs.  ``hot_rows`` raters of a business are worked on at a time.
    """
    return common_raters(cf.latest, cf.item_means, min_common, hot_rows).select(
        F.col(ITEM).alias("business_id_1"), F.col("neighbor_id").alias("business_id_2"), "n_common", "pearson"
    )


def co_raters(train: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every unordered business pair with a common rater and the number of
    distinct users who rated both (repeated rows count once)."""
    raters = train.select(USER, ITEM, F.lit(0.0).alias("stars")).repartition(join_partitions(train), USER).distinct()
    businesses = train.select(ITEM, F.lit(0.0).alias("item_mean")).distinct()
    return common_raters(raters, businesses, raters_at_once=hot_rows).select(
        F.col(ITEM).alias("business_id_1"), F.col("neighbor_id").alias("business_id_2"), "n_common"
    )


def mean_gap_similarity(cf: CFInputs, pairs: DataFrame, params: CFParams = CFParams()) -> DataFrame:
    """``(scale - |m(i) - m(j)|) / scale`` for every (business, neighbour) that scoring needs."""
    needed = neighbor_weights(cf.latest, cf.item_means, warm_pairs(cf, pairs), params.scale, raters=False)
    return needed.select(ITEM, "neighbor_id", "mean_gap")


def _weight(min_common):
    return F.when(F.col("n_common") >= min_common, F.col("pearson")).otherwise(F.col("mean_gap")).alias("weight")


def item_similarity(cf: CFInputs, pairs: DataFrame, params: CFParams = CFParams()) -> DataFrame:
    """The weight of each distinct (business to score, candidate neighbour)."""
    weights = neighbor_weights(cf.latest, cf.item_means, warm_pairs(cf, pairs), params.scale)
    return weights.select(ITEM, "neighbor_id", "n_common", _weight(params.min_common))


def _ranked(cf: CFInputs, pairs: DataFrame, params: CFParams) -> DataFrame:
    best = best_neighbors(cf.latest, cf.item_means, warm_pairs(cf, pairs), params.scale, params.k, [params.min_common])
    order = Window.partitionBy(USER, ITEM).orderBy(
        F.round("weight", params.tie_decimals).desc(), F.col("neighbor_id").asc()
    )
    weighted = best.select(USER, ITEM, "neighbor_id", "neighbor_stars", _weight(params.min_common))
    return weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= params.k)


def top_k_neighbors(cf: CFInputs, pairs: DataFrame, params: CFParams = CFParams()) -> DataFrame:
    """For each warm distinct pair, its k neighbours by signed weight."""
    return _ranked(cf, pairs, params).select(
        USER, ITEM, "rank", "neighbor_id", "weight", "neighbor_stars"
    )


def weighted_rating(cf: CFInputs, pairs: DataFrame, params: CFParams = CFParams()) -> DataFrame:
    """The CF score of each warm distinct pair from its top-k neighbours."""
    top = _ranked(cf, pairs, params)
    scored = top.groupBy(USER, ITEM).agg(
        F.sum(F.col("weight") * F.col("neighbor_stars")).alias("num"),
        F.sum(F.abs("weight")).alias("den"),
    )
    prediction = F.when(F.col("den") == 0, F.lit(params.zero_weight_default)).otherwise(
        F.col("num") / F.col("den")
    )
    if params.clamp is not None:
        low, high = params.clamp
        prediction = F.least(F.greatest(prediction, F.lit(low)), F.lit(high))
    return scored.select(USER, ITEM, prediction.alias("prediction"))


def cf_scores(cf: CFInputs, pairs: DataFrame, params: CFParams = CFParams()) -> DataFrame:
    """One CF score per distinct pair of ``pairs``, cold pairs included."""
    warm = weighted_rating(cf, pairs, params).withColumnRenamed("prediction", "warm_prediction")
    joined = (
        _distinct_pairs(pairs)
        .join(cf.user_means, USER, "left")
        .join(cf.item_means, ITEM, "left")
        .join(warm, [USER, ITEM], "left")
    )
    known = F.col("user_mean").isNotNull() & F.col("item_mean").isNotNull()
    prediction = F.when(known, F.col("warm_prediction")).otherwise(_fallback(params))
    return joined.select(USER, ITEM, prediction.alias("prediction"))


def cf_predict(cf: CFInputs, pairs: DataFrame, params: CFParams = CFParams()) -> DataFrame:
    """One CF prediction per row of ``pairs`` (repeats kept, cold ids included).

    Extra columns of ``pairs`` (for instance the true ``stars``) are kept.
    """
    return pairs.join(cf_scores(cf, pairs, params), [USER, ITEM], "left")


def tune_cf(
    cf: CFInputs,
    labelled: DataFrame,
    neighbors: Sequence[int] = (5, 10, 20, 50),
    min_common: Sequence[int] = (3, 5, 10, 20),
    params: CFParams = CFParams(),
) -> DataFrame:
    """``neighbors, min_common, n_pairs, rmse``: the error on labelled pairs under each combination of the two settings.

    All settings share the weights of the business pairs.  Candidates are ranked
    once for each ``min_common``; the first so many of one ranking serve each
    number of neighbours.  Without labelled pairs ``rmse`` is null.
    """
    truth = labelled.where("stars IS NOT NULL").select(USER, ITEM, "stars")
    best = best_neighbors(cf.latest, cf.item_means, warm_pairs(cf, truth), params.scale, max(neighbors), sorted(set(min_common)))
    least = F.explode(F.array(*[F.lit(m) for m in sorted(set(min_common))])).alias("min_common")
    order = Window.partitionBy(USER, ITEM, "min_common").orderBy(F.round("weight", params.tie_decimals).desc(), F.col("neighbor_id").asc())
    ranked = (
        best.select("*", least)
        .select(USER, ITEM, "neighbor_id", "neighbor_stars", "min_common", _weight(F.col("min_common")))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= max(neighbors))
    )
    sizes = sorted(set(neighbors))
    first = lambda k, value: F.sum(F.when(F.col("rank") <= k, value))
    score = lambda k: F.coalesce(first(k, F.col("weight") * F.col("neighbor_stars")) / F.nullif(first(k, F.abs("weight")), F.lit(0.0)), F.lit(params.zero_weight_default))
    scored = ranked.groupBy(USER, ITEM, "min_common").agg(*[score(k).alias(f"k{k}") for k in sizes])

    # Pairs with an unknown user or business have one prediction under all settings.
    known = truth.join(cf.user_means, USER, "left").join(cf.item_means, ITEM, "left")
    cold = known.where("user_mean IS NULL OR item_mean IS NULL").select("stars", least, *[_fallback(params).alias(f"k{k}") for k in sizes])
    warm = truth.join(scored, [USER, ITEM]).select("stars", "min_common", *[f"k{k}" for k in sizes])
    squares = warm.unionByName(cold).groupBy("min_common").agg(F.count("*").alias("n"), *[F.sum(F.pow(F.col("stars") - F.col(f"k{k}"), 2)).alias(f"k{k}") for k in sizes])
    by_size = squares.select("min_common", "n", F.explode(F.array(*[F.struct(F.lit(k).alias("neighbors"), F.col(f"k{k}").alias("sum")) for k in sizes])).alias("of"))
    settings = cf.train.sparkSession.createDataFrame([(k, m) for k in sizes for m in sorted(set(min_common))], "neighbors int, min_common int")
    found = by_size.select("of.neighbors", "min_common", "n", F.sqrt(F.col("of.sum") / F.col("n")).alias("rmse"))
    return settings.join(found, ["neighbors", "min_common"], "left").select("neighbors", "min_common", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pairs"), "rmse")


# Reference SQL (DuckDB) for the CF tables, over views named like the input
# tables.  Shared definitions first.
_CF_BASE_SQL = """
train AS (
  SELECT line_no, user_id, business_id, stars FROM train_ratings
  WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
),
item_mean AS (SELECT business_id, avg(stars) AS m FROM train GROUP BY business_id),
user_mean AS (SELECT user_id, avg(stars) AS m FROM train GROUP BY user_id),
latest AS (
  SELECT user_id, business_id, arg_max(stars, line_no) AS r FROM train GROUP BY user_id, business_id
),
pairs AS (SELECT DISTINCT user_id, business_id FROM score_pairs),
warm AS (
  SELECT * FROM pairs
  WHERE user_id IN (SELECT user_id FROM user_mean)
    AND business_id IN (SELECT business_id FROM item_mean)
),
cand AS (
  SELECT w.user_id, w.business_id, l.business_id AS neighbor_id, l.r AS neighbor_stars
  FROM warm w JOIN latest l USING (user_id)
),
need AS (SELECT DISTINCT business_id AS i, neighbor_id AS j FROM cand),
centered AS (
  SELECT l.user_id, l.business_id, l.r - im.m AS d FROM latest l JOIN item_mean im USING (business_id)
),
stats AS (
  SELECT a.business_id AS i, b.business_id AS j, count(*) AS n,
         sum(a.d * b.d) AS sxy, sum(a.d * a.d) AS sxx, sum(b.d * b.d) AS syy
  FROM centered a JOIN centered b USING (user_id)
  WHERE a.business_id IN (SELECT i FROM need)
  GROUP BY 1, 2
),
wt AS (
  SELECT need.i, need.j, coalesce(s.n, 0) AS n_common,
         (5 - abs(mi.m - mj.m)) / 5 AS mean_gap,
         CASE WHEN coalesce(s.n, 0) >= 3 THEN
              CASE WHEN abs(s.sxy) <= 1e-12 * sqrt(s.sxx * s.syy) THEN 0.0 ELSE s.sxy / sqrt(s.sxx * s.syy) END
              ELSE (5 - abs(mi.m - mj.m)) / 5 END AS w
  FROM need LEFT JOIN stats s USING (i, j)
  JOIN item_mean mi ON mi.business_id = need.i
  JOIN item_mean mj ON mj.business_id = need.j
),
ranked AS (
  SELECT c.user_id, c.business_id, c.neighbor_id, c.neighbor_stars, wt.w AS weight,
         row_number() OVER (PARTITION BY c.user_id, c.business_id
                            ORDER BY round(wt.w, 9) DESC, c.neighbor_id) AS rank
  FROM cand c JOIN wt ON wt.i = c.business_id AND wt.j = c.neighbor_id
),
pred AS (
  SELECT user_id, business_id,
         CASE WHEN sum(abs(weight)) = 0 THEN 3.5 ELSE sum(weight * neighbor_stars) / sum(abs(weight)) END AS p
  FROM ranked WHERE rank <= 10 GROUP BY 1, 2
),
scores AS (
  SELECT p.user_id, p.business_id,
         CASE WHEN um.m IS NULL AND im.m IS NULL THEN 3.75
              WHEN im.m IS NULL THEN um.m
              WHEN um.m IS NULL THEN im.m
              ELSE pred.p END AS prediction
  FROM pairs p LEFT JOIN user_mean um USING (user_id) LEFT JOIN item_mean im USING (business_id)
  LEFT JOIN pred USING (user_id, business_id)
)
"""

CF_PREDICT_SQL = (
    "WITH"
    + _CF_BASE_SQL
    + """
SELECT s.user_id, s.business_id, sc.prediction
FROM score_pairs s JOIN scores sc USING (user_id, business_id)
"""
)

COLD_START_STATUS_SQL = (
    "WITH"
    + _CF_BASE_SQL
    + """
SELECT p.user_id, p.business_id,
       p.user_id IN (SELECT user_id FROM user_mean) AS user_known,
       p.business_id IN (SELECT business_id FROM item_mean) AS business_known
FROM pairs p
"""
)

COLD_START_REPORT_SQL = (
    "WITH"
    + _CF_BASE_SQL
    + """,
flags AS (
  SELECT s.user_id IN (SELECT user_id FROM user_mean) AS u,
         s.business_id IN (SELECT business_id FROM item_mean) AS b
  FROM score_pairs s
),
statuses(status) AS (VALUES ('warm'), ('cold_user'), ('cold_business'), ('cold_both'))
SELECT st.status,
       CAST((SELECT count(*) FROM flags WHERE
              CASE st.status WHEN 'warm' THEN u AND b WHEN 'cold_user' THEN NOT u AND b
                             WHEN 'cold_business' THEN u AND NOT b ELSE NOT u AND NOT b END) AS BIGINT) AS pairs
FROM statuses st
"""
)

COLD_START_PREDICTION_SQL = (
    "WITH"
    + _CF_BASE_SQL
    + """
SELECT p.user_id, p.business_id,
       CASE WHEN um.m IS NULL AND im.m IS NULL THEN 3.75 WHEN im.m IS NULL THEN um.m ELSE im.m END AS prediction
FROM pairs p LEFT JOIN user_mean um USING (user_id) LEFT JOIN item_mean im USING (business_id)
WHERE um.m IS NULL OR im.m IS NULL
"""
)

NEIGHBOR_CANDIDATES_SQL = "WITH" + _CF_BASE_SQL + "SELECT * FROM cand"

MEAN_GAP_SIMILARITY_SQL = (
    "WITH" + _CF_BASE_SQL + "SELECT i AS business_id, j AS neighbor_id, mean_gap FROM wt"
)

ITEM_SIMILARITY_SQL = (
    "WITH"
    + _CF_BASE_SQL
    + "SELECT i AS business_id, j AS neighbor_id, CAST(n_common AS BIGINT) AS n_common, w AS weight FROM wt"
)

TOP_K_NEIGHBORS_SQL = (
    "WITH"
    + _CF_BASE_SQL
    + """
SELECT user_id, business_id, CAST(rank AS INTEGER) AS rank, neighbor_id, weight, neighbor_stars
FROM ranked WHERE rank <= 10
"""
)

WEIGHTED_RATING_SQL = (
    "WITH" + _CF_BASE_SQL + "SELECT user_id, business_id, p AS prediction FROM pred"
)

PEARSON_SIMILARITY_SQL = """
WITH train AS (
  SELECT line_no, user_id, business_id, stars FROM train_ratings
  WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
),
item_mean AS (SELECT business_id, avg(stars) AS m FROM train GROUP BY business_id),
latest AS (
  SELECT user_id, business_id, arg_max(stars, line_no) AS r FROM train GROUP BY user_id, business_id
),
centered AS (
  SELECT l.user_id, l.business_id, l.r - im.m AS d FROM latest l JOIN item_mean im USING (business_id)
),
stats AS (
  SELECT a.business_id AS i, b.business_id AS j, count(*) AS n,
         sum(a.d * b.d) AS sxy, sum(a.d * a.d) AS sxx, sum(b.d * b.d) AS syy
  FROM centered a JOIN centered b USING (user_id)
  WHERE a.business_id < b.business_id
  GROUP BY 1, 2
)
SELECT i AS business_id_1, j AS business_id_2, CAST(n AS BIGINT) AS n_common,
       CASE WHEN abs(sxy) <= 1e-12 * sqrt(sxx * syy) THEN 0.0 ELSE sxy / sqrt(sxx * syy) END AS pearson
FROM stats WHERE n >= 3
"""

CO_RATERS_SQL = """
WITH r AS (
  SELECT DISTINCT user_id, business_id FROM train_ratings
  WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars BETWEEN 1 AND 5
)
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, CAST(count(*) AS BIGINT) AS n_common
FROM r a JOIN r b USING (user_id)
WHERE a.business_id < b.business_id
GROUP BY 1, 2
"""

CF_EVALUATION_SQL = (
    "WITH"
    + _CF_BASE_SQL
    + """,
e AS (
  SELECT abs(s.stars - sc.prediction) AS err, round(abs(s.stars - sc.prediction), 9) AS banded
  FROM score_pairs s JOIN scores sc USING (user_id, business_id) WHERE s.stars IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS n_pairs, sqrt(avg(err * err)) AS rmse,
       CAST(count(*) FILTER (WHERE banded >= 0 AND banded < 1) AS BIGINT) AS band_0_1,
       CAST(count(*) FILTER (WHERE banded >= 1 AND banded < 2) AS BIGINT) AS band_1_2,
       CAST(count(*) FILTER (WHERE banded >= 2 AND banded < 3) AS BIGINT) AS band_2_3,
       CAST(count(*) FILTER (WHERE banded >= 3 AND banded < 4) AS BIGINT) AS band_3_4,
       CAST(count(*) FILTER (WHERE banded >= 4) AS BIGINT) AS band_4_up
FROM e
"""
)

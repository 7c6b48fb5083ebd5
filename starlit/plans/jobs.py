"""Whole jobs over a folder of input tables.

Each function takes a session and the folder that holds the tables
(``train_ratings``, ``score_pairs``, ``user_profiles``, ``business_profiles``,
``review_records``, ``rating_file_lines``, ``prior_predictions``) and returns
a lazy DataFrame.  Jobs that write output put it under the session's shared
folder (``spark.checkpoint.dir``) and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlit.operators import cf as cf_ops
from starlit.operators import evaluate as ev
from starlit.operators import ratings as rt
from starlit.session import run_dir, stable_dir, stable_key
from starlit.sources.readers import Tables


def _cf(tables: Tables) -> cf_ops.CFInputs:
    """Training-side CF tables, computed once per job and kept in executor
    memory; every branch of the plan reads them."""
    return cf_ops.CFInputs.from_ratings(tables.train_ratings()).persist()


# --- rating tables -----------------------------------------------------------


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One rating per (user, business): the last usable one in file order."""
    train = rt.training_ratings(Tables(spark, folder).train_ratings())
    return rt.latest_ratings(train).select("user_id", "business_id", "stars", "line_no")


def item_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean usable rating and rating count of each business."""
    return rt.item_mean_rating(rt.training_ratings(Tables(spark, folder).train_ratings()))


def user_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean usable rating and rating count of each user."""
    return rt.user_mean_rating(rt.training_ratings(Tables(spark, folder).train_ratings()))


def mean_or_default(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of each business to score, 3.5 when it has none."""
    tables = Tables(spark, folder)
    return rt.mean_or_default(rt.training_ratings(tables.train_ratings()), tables.score_pairs())


def item_rating_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per business, its raters with their last ratings."""
    return rt.item_rating_lists(rt.training_ratings(Tables(spark, folder).train_ratings()))


def user_rating_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the businesses they rated with their last ratings."""
    return rt.user_rating_lists(rt.training_ratings(Tables(spark, folder).train_ratings()))


# --- collaborative filtering ---------------------------------------------------


def cold_start_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each distinct pair's user and business occur in training."""
    tables = Tables(spark, folder)
    return cf_ops.cold_start_status(_cf(tables), tables.score_pairs())


def cold_start_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of pairs to score by cold-start status."""
    tables = Tables(spark, folder)
    return cf_ops.cold_start_report(_cf(tables), tables.score_pairs())


def cold_start_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback scores of the pairs with an unknown user or business."""
    tables = Tables(spark, folder)
    return cf_ops.cold_start_prediction(_cf(tables), tables.score_pairs())


def neighbor_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every business each warm pair's user rated, with that rating."""
    tables = Tables(spark, folder)
    return cf_ops.neighbor_candidates(_cf(tables), tables.score_pairs())


def co_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Number of common raters of every business pair that has one."""
    train = rt.training_ratings(Tables(spark, folder).train_ratings())
    return cf_ops.co_raters(train)


def pearson_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson weight of every business pair with at least three co-raters."""
    return cf_ops.pearson_similarity(_cf(Tables(spark, folder)))


def mean_gap_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-gap weight of each (business, neighbour) that scoring needs."""
    tables = Tables(spark, folder)
    return cf_ops.mean_gap_similarity(_cf(tables), tables.score_pairs())


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """CF weight of each (business, neighbour) that scoring needs."""
    tables = Tables(spark, folder)
    return cf_ops.item_similarity(_cf(tables), tables.score_pairs())


def top_k_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten neighbours of each warm pair by signed weight."""
    tables = Tables(spark, folder)
    return cf_ops.top_k_neighbors(_cf(tables), tables.score_pairs())


def weighted_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbour-weighted CF score of each warm pair."""
    tables = Tables(spark, folder)
    return cf_ops.weighted_rating(_cf(tables), tables.score_pairs())


def cf_predict(spark: SparkSession, folder: str) -> DataFrame:
    """CF prediction of every pair to score: the flagship job."""
    tables = Tables(spark, folder)
    pairs = tables.score_pairs().select("user_id", "business_id")
    return cf_ops.cf_predict(_cf(tables), pairs)


def cf_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and error bands of the CF score on the labelled pairs to score."""
    tables = Tables(spark, folder)
    labelled = tables.score_pairs().where("stars IS NOT NULL")
    scored = cf_ops.cf_predict(_cf(tables), labelled)
    errors = scored.select((scored["stars"] - scored["prediction"]).alias("e")).selectExpr(
        "abs(e) AS abs_error"
    )
    return ev.error_summary(errors, decimals=ev.BAND_DECIMALS)


def tune_cf(spark: SparkSession, folder: str) -> DataFrame:
    """The CF error on the labelled pairs to score, by number of neighbours and common raters demanded."""
    tables = Tables(spark, folder)
    return cf_ops.tune_cf(_cf(tables), tables.score_pairs())


# --- evaluation of a prediction file -------------------------------------------


def join_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Each true rating matched with each earlier prediction of its pair."""
    tables = Tables(spark, folder)
    return ev.join_truth(tables.score_pairs(), tables.prior_predictions())


def evaluate_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and error bands of the earlier predictions."""
    tables = Tables(spark, folder)
    return ev.evaluate_predictions(tables.score_pairs(), tables.prior_predictions())


def error_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Error histogram of the earlier predictions, one row per band."""
    tables = Tables(spark, folder)
    return ev.error_distribution(ev.join_truth(tables.score_pairs(), tables.prior_predictions()))


# --- sources and sinks -----------------------------------------------------------


def load_train_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the training ratings, write the valid ones and the quarantine."""
    from starlit.sources.loaders import load_train_ratings as load

    out = run_dir(spark, "load_train_ratings")
    return load(Tables(spark, folder).train_ratings(), f"{out}/ratings", f"{out}/quarantine")


def rejected_train_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the rating load: invalid rows with their reason."""
    from starlit.sources.loaders import load_train_ratings as load

    out = run_dir(spark, "rejected_train_ratings")
    load(Tables(spark, folder).train_ratings(), f"{out}/ratings", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating-file lines parsed into user, business and rating."""
    from starlit.sources.rating_lines import parse_rating_lines as parse

    return parse(Tables(spark, folder).rating_file_lines())


def load_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Newest record per user, written as a keyed profile table."""
    from starlit.sources.loaders import USER_PROFILE_OUTPUT, load_profiles

    out = run_dir(spark, "load_user_profiles")
    return load_profiles(Tables(spark, folder).user_profiles(), "user_id", out).select(*USER_PROFILE_OUTPUT)


def load_business_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Newest record per business, written as a keyed profile table."""
    from starlit.sources.loaders import load_profiles

    out = run_dir(spark, "load_business_profiles")
    return load_profiles(Tables(spark, folder).business_profiles(), "business_id", out)


def load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows with their file position, text and date pruned."""
    from starlit.sources.loaders import load_reviews as load

    return load(Tables(spark, folder).review_records())


def read_scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """An earlier prediction file as one score per pair."""
    from starlit.sources.predictions import scored_pairs

    return scored_pairs(Tables(spark, folder).prior_predictions())


def write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the earlier predictions as headed CSV and read them back."""
    from starlit.sources.predictions import write_predictions as write

    out = run_dir(spark, "write_predictions")
    return write(Tables(spark, folder).prior_predictions(), f"{out}/predictions.csv")


# --- features ------------------------------------------------------------------------


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 15 user features of each user's newest profile."""
    from starlit.operators.features import user_features as feats

    return feats(Tables(spark, folder).user_profiles())


def item_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 business features of each business's newest record."""
    from starlit.operators.features import item_features as feats

    return feats(Tables(spark, folder).business_profiles())


def review_features(spark: SparkSession, folder: str) -> DataFrame:
    """The four features of each user's last review."""
    from starlit.operators.features import review_features as feats

    return feats(Tables(spark, folder).review_records())


def join_features(spark: SparkSession, folder: str) -> DataFrame:
    """Which profile and review records exist for each pair to score."""
    from starlit.operators.features import join_features as join

    t = Tables(spark, folder)
    return join(t.score_pairs(), t.user_profiles(), t.business_profiles(), t.review_records())


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """39-feature rows for training and scoring, with labels for training."""
    from starlit.operators.features import design_matrix as dm

    t = Tables(spark, folder)
    train = rt.training_ratings(t.train_ratings())
    return dm(train, t.score_pairs(), t.user_profiles(), t.business_profiles(), t.review_records())


# --- ids ---------------------------------------------------------------------------


def id_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Every user id and business id seen in training or scoring."""
    from starlit.operators.ids import id_universe as universe

    t = Tables(spark, folder)
    return universe(t.train_ratings(), t.score_pairs())


def dense_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 0-based numbers for all user ids and all business ids."""
    from starlit.operators.ids import dense_id_index as index

    return index(id_universe(spark, folder))


def encode_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Training ratings with dense ids in place of the string ids."""
    from starlit.operators.ids import encode_ratings as encode

    train = rt.training_ratings(Tables(spark, folder).train_ratings())
    return encode(train, dense_id_index(spark, folder))


def decode_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded training ratings mapped back to their string ids."""
    from starlit.operators.ids import decode_ratings as decode
    from starlit.operators.ids import encode_ratings as encode

    train = rt.training_ratings(Tables(spark, folder).train_ratings())
    index = dense_id_index(spark, folder)
    return decode(encode(train, index), index)


# --- similar items -------------------------------------------------------------------


def item_rater_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Each business's set of raters."""
    from starlit.operators.lsh import item_rater_sets as sets

    return sets(Tables(spark, folder).train_ratings())


def minhash_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """A 120-value MinHash signature per business."""
    from starlit.operators.lsh import minhash_signatures as sigs

    return sigs(Tables(spark, folder).train_ratings())


def lsh_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Signatures cut into 40 bands of 3 values, keyed for bucketing."""
    from starlit.operators.lsh import lsh_bands as bands
    from starlit.operators.lsh import minhash_signatures as sigs

    return bands(sigs(Tables(spark, folder).train_ratings()))


def lsh_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Business pairs agreeing on at least one whole band."""
    from starlit.operators.lsh import lsh_bands as bands
    from starlit.operators.lsh import lsh_candidates as candidates
    from starlit.operators.lsh import minhash_signatures as sigs

    return candidates(bands(sigs(Tables(spark, folder).train_ratings())))


def exact_similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """All business pairs with Jaccard similarity at least 0.5, exactly."""
    from starlit.operators.lsh import exact_similar_items as exact

    return exact(Tables(spark, folder).train_ratings())


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash similar pairs, verified, written as CSV and read back."""
    from starlit.operators.lsh import similar_items as similar
    from starlit.sources.predictions import KEEP_SPACES
    from starlit.sources.schemas import SIMILAR_PAIRS

    out = run_dir(spark, "similar_items")
    similar(Tables(spark, folder).train_ratings()).write.mode("overwrite").option("header", "true").options(**KEEP_SPACES).csv(out)
    return spark.read.schema(SIMILAR_PAIRS).option("header", "true").options(**KEEP_SPACES).csv(out)


def lsh_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the MinHash pairs against the exact pairs."""
    from starlit.operators.lsh import exact_similar_items as exact
    from starlit.operators.lsh import precision_recall
    from starlit.operators.lsh import similar_items as similar

    ratings = Tables(spark, folder).train_ratings()
    return precision_recall(similar(ratings), exact(ratings))


# --- model and blend -----------------------------------------------------------------


def _feature_rows(tables: Tables):
    from starlit.operators.features import attach_features, item_features, review_features, user_features

    uf = user_features(tables.user_profiles())
    bf = item_features(tables.business_profiles())
    rf = review_features(tables.review_records())
    return lambda rows: attach_features(rows, uf, bf, rf)


def _labelled_rows(tables: Tables) -> DataFrame:
    """The usable training ratings with their features; ``label`` is the stars."""
    train = rt.training_ratings(tables.train_ratings())
    return _feature_rows(tables)(train.select("line_no", "user_id", "business_id", F.col("stars").alias("label")))


def _model_path(tables: Tables, params) -> str:
    """Where the model of these tables and settings is kept for every job that uses it."""
    from starlit.operators.model import params_key

    return stable_dir(tables.spark, "rating_model", f"{stable_key(tables.folder, tables.fingerprint())}-{params_key(params)}")


def model_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted-tree predictions of every pair to score."""
    from starlit.operators.model import model_predict as predict
    from starlit.operators.model import train_rating_model

    t = Tables(spark, folder)
    model = train_rating_model(_labelled_rows(t))
    scored = predict(model, _feature_rows(t)(t.score_pairs().select("user_id", "business_id")))
    return scored.select("user_id", "business_id", "prediction")


def train_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (or resume) the boosted-tree model; report its training fit and trees."""
    from starlit.operators.model import PUBLISHED_PARAMS
    from starlit.operators.model import model_predict as predict
    from starlit.operators.model import train_rating_model as train_model

    t = Tables(spark, folder)
    path, train = _model_path(t, PUBLISHED_PARAMS), _labelled_rows(t)
    model = train_model(train, PUBLISHED_PARAMS, model_path=path)
    return predict(model, train).agg(
        F.count(F.lit(1)).cast("bigint").alias("train_rows"),
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("train_rmse"),
    ).select(F.lit(path).alias("model_path"), F.lit(len(model.trees)).alias("num_trees"), "train_rows", "train_rmse")


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-fold cross-validation of the boosted-tree model, seed 42."""
    from starlit.operators.model import cross_validate as cv

    return cv(_labelled_rows(Tables(spark, folder)), num_folds=10, seed=42)


def blend_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier model scores blended with CF scores, weight 0.99999999."""
    from starlit.operators.blend import blend
    from starlit.sources.predictions import scored_pairs

    t = Tables(spark, folder)
    rows = t.score_pairs().select("user_id", "business_id")
    cf = cf_ops.cf_scores(_cf(t), rows)
    return blend(rows, scored_pairs(t.prior_predictions()), cf)


def hybrid_predict(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job: CF and boosted trees blended, written as CSV, evaluated.

    Output goes to a folder under the shared folder that is the same for
    every run over ``folder`` with the same settings, so a restarted run
    resumes after its last finished step.
    """
    from starlit.plans.hybrid import HybridConfig
    from starlit.plans.hybrid import hybrid_predict as run

    config = HybridConfig()
    out = stable_dir(spark, "hybrid_predict", stable_key(folder, config))
    return run(Tables(spark, folder), out, config).predictions


def tune_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Random search of boosted-tree settings: 100 of the full search space, each by ten-fold cross-validation.

    Finished trials are kept under the shared folder, so a restarted search
    over the same tables goes on where it stopped.
    """
    from starlit.operators.model import tune_rating_model as tune

    t = Tables(spark, folder)
    work = stable_dir(spark, "tune_rating_model", stable_key(folder, t.fingerprint()))
    _, trials = tune(_labelled_rows(t), num_trials=100, num_folds=10, seed=42, work_path=work)
    return trials


def recommend_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The ten businesses with the highest predicted rating among all that a user has not rated."""
    from starlit.operators.recommend import recommend_top_k as recommend

    return recommend(rt.training_ratings(Tables(spark, folder).train_ratings()))


def similar_items_for_business(spark: SparkSession, folder: str) -> DataFrame:
    """For each business asked for, the businesses with half of the raters in common."""
    from starlit.operators.lookups import build_rater_index, similar_businesses

    index = build_rater_index(Tables(spark, folder).train_ratings(), run_dir(spark, "rater_index"))
    return similar_businesses(index, spark.read.parquet(f"{folder}/business_lookups.parquet"))


def fit_blend_weight(spark: SparkSession, folder: str) -> DataFrame:
    """The weight of earlier model scores against CF scores that fits the known stars best."""
    from starlit.operators.blend import fit_blend_weight as fit
    from starlit.sources.predictions import scored_pairs

    t = Tables(spark, folder)
    labelled = t.score_pairs().where(F.col("stars").isNotNull())
    return fit(labelled, scored_pairs(t.prior_predictions()), cf_ops.cf_scores(_cf(t), labelled.select("user_id", "business_id")))


def time_split_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """The rating model's error on reviews since 2022, learned from those before."""
    from starlit.operators.time_split import time_split_evaluation as evaluate

    t = Tables(spark, folder)
    return evaluate(t.review_records(), t.user_profiles(), t.business_profiles())


def ranking_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of earlier predictions, taken as recommendations."""
    from starlit.operators.evaluate import ranking_evaluation as evaluate

    t = Tables(spark, folder)
    return evaluate(t.score_pairs(), t.prior_predictions())


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The rating model's error on the labelled pairs, and with each feature scrambled."""
    from starlit.operators.importance import feature_importance as importance
    from starlit.operators.model import PUBLISHED_PARAMS
    from starlit.operators.model import train_rating_model as train_model

    t = Tables(spark, folder)
    model = train_model(_labelled_rows(t), PUBLISHED_PARAMS, model_path=_model_path(t, PUBLISHED_PARAMS))
    return importance(model, _feature_rows(t)(t.score_pairs()))

"""Training, tuning, scoring and evaluating the accident-risk models.

A model lives in a folder under the shared work folder, keyed by its input
folder: ``model`` (the fitted pipeline), ``split`` (the feature rows with
their train/test mark, so evaluation can be repeated) and ``meta`` (feature
order, condition vocabulary and settings).  Jobs that apply a model load it
from there and train it first only when it is missing.

Scores are relative: classes are balanced and negatives exist only at
accident sites on accident days, so ``prob`` ranks site-hours by risk rather
than giving the chance of an accident.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.operators import features as FE
from roadrisk.operators import models as M
from roadrisk.operators import backtest, surrogates, trees
from roadrisk.operators.sampling import split_train_test
from roadrisk.plans.common import log, output_dir
from roadrisk.schema import CONDITION_COLUMNS, CONDITION_VOCABULARY, FLAGS, TREE_FEATURES
from roadrisk.session import path_exists
from roadrisk.sources.tables import read_table

SPLIT_SEED = 2330


def model_home(spark: SparkSession, data_dir: str, name: str = "risk_model") -> str:
    return output_dir(spark, name, data_dir)


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_examples")


def _save_meta(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_meta(spark: SparkSession, home: str) -> dict:
    return json.loads(spark.read.text(f"{home}/meta").first()[0])


def write_split(spark: SparkSession, examples: DataFrame, home: str) -> DataFrame:
    """Balance and encode the examples, split off exactly ceil(n/10) test rows, and save them in ``home``."""
    split = split_train_test(FE.tree_features(examples), 0.1, SPLIT_SEED)
    split.write.mode("overwrite").parquet(f"{home}/split")
    return spark.read.parquet(f"{home}/split")


def run_train_risk_model(spark: SparkSession, examples: DataFrame, home: str, **params) -> DataFrame:
    """Balance, encode, split (exactly ceil(n/10) test rows), fit on train, save, evaluate on test."""
    settings = {**M.BOOSTED, **params}
    split = write_split(spark, examples, home)
    model = M.fit_boosted(split.where("split = 'train'"), TREE_FEATURES, **settings)
    model.write().overwrite().save(f"{home}/model")
    _save_meta(spark, f"{home}/meta", {"features": TREE_FEATURES, "vocabulary": CONDITION_VOCABULARY,
                                       "settings": settings, "threshold": 0.5})
    return evaluation(spark, home)


def evaluation(spark: SparkSession, home: str) -> DataFrame:
    """Test-split results of the model saved in ``home``."""
    model = PipelineModel.load(f"{home}/model")
    split = spark.read.parquet(f"{home}/split")
    n_train = split.where("split = 'train'").count()
    ev = M.evaluate(M.score(model, split.where("split = 'test'")))
    return ev.select(F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
                     "accuracy", "f1", "log_loss")


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the boosted-tree risk model of a data folder."""
    return run_train_risk_model(spark, _examples(spark, data_dir), model_home(spark, data_dir))


def risk_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    """The saved risk model of a data folder (trained first when missing) and its folder."""
    home = model_home(spark, data_dir)
    if not path_exists(spark, f"{home}/meta"):  # written after the model
        log.info("no saved risk model in %s; training it", home)
        train_risk_model(spark, data_dir).collect()
    return PipelineModel.load(f"{home}/model"), home


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and class for every usable labelled example (no balancing)."""
    model, _ = risk_model(spark, data_dir)
    rows = FE.tree_columns(FE.usable_examples(_examples(spark, data_dir)), keep=["start_hour2"])
    return M.score(model, rows).select("start_lat", "start_lng", "start_hour2", "label", "prob", "prediction")


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss on train and validation after each boosting round of the saved risk model."""
    model, home = risk_model(spark, data_dir)
    assembler, gbt = model.stages[0], model.stages[-1]
    split = spark.read.parquet(f"{home}/split").withColumn("label", F.col("label").cast("double"))
    # MLlib reports twice the mean negative log-likelihood for the logistic loss.
    train = [x / 2 for x in gbt.evaluateEachIteration(assembler.transform(split.where("split = 'train'")))]
    valid = [x / 2 for x in gbt.evaluateEachIteration(assembler.transform(split.where("split = 'test'")))]
    rows = [(i + 1, float(a), float(b)) for i, (a, b) in enumerate(zip(train, valid))]
    return spark.createDataFrame(rows, "iteration int, train_loss double, valid_loss double")


def forward_backtest(spark: SparkSession, data_dir: str, year: int = 2022, **params) -> DataFrame:
    """Train on the years before ``year`` alone and report per month how well the model ranks that year's hours."""
    examples = _examples(spark, data_dir)
    return backtest.forward_backtest(examples, backtest.fit_before(examples, year, **params), year)


# ---------------------------------------------------------------------------
# Tuning the number of trees


TUNE_GRID = [300, 400, 500, 600, 700, 800]
TUNE_SETTINGS = dict(depth=3, rate=0.01, min_rows=M.rows_for_child_weight(5), subsample=0.6, columns="0.9",
                     seed=233)


def _f1_by_fold(scored: DataFrame) -> DataFrame:
    """F1 of class 1 for each number of trees and fold."""
    y, pred = F.col("label"), F.col("prediction")
    hits, wrong = F.count_if((y == 1) & (pred == 1)), F.count_if(y != pred)
    f1 = F.when(2 * hits + wrong > 0, 2 * hits / (2 * hits + wrong)).otherwise(F.lit(0.0))
    return scored.groupBy("num_trees", "fold").agg(f1.alias("f1"))


def tune_boosted(spark: SparkSession, data_dir: str, grid: list[int] = TUNE_GRID, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated F1 per tree count; the best setting's model of all train rows is saved."""
    home = model_home(spark, data_dir)
    if not path_exists(spark, f"{home}/split/_SUCCESS"):
        write_split(spark, _examples(spark, data_dir), home)
    return run_tune_boosted(spark, home, grid, folds)


def run_tune_boosted(spark: SparkSession, home: str, grid: list[int] = TUNE_GRID, folds: int = 5) -> DataFrame:
    """Cross-validate tree counts on the train rows of the split saved in ``home``.

    Each fold fits one model with the largest tree count and scores the
    held-out fold after every count in the grid: the first t trees of a
    boosted model are a t-tree boosted model.  Folds train in parallel
    threads, so their Spark jobs share the cluster.  Fold membership is a
    seeded hash of the row, so repeated rows stay in one fold.  A model of
    all train rows is fitted beside them, cut to the best count (ties: fewer
    trees) and saved in ``home/tuned``.
    """
    train = (spark.read.parquet(f"{home}/split").where("split = 'train'").drop("split")
             .withColumn("fold", F.pmod(F.xxhash64(F.lit(SPLIT_SEED + 1), *[F.col(c) for c in TREE_FEATURES],
                                                   F.col("label")), F.lit(folds))))
    train = train.checkpoint()
    stages = sorted(grid)

    def fit(rows: DataFrame) -> PipelineModel:
        return M.fit_boosted(rows, TREE_FEATURES, n_trees=stages[-1], **TUNE_SETTINGS)

    with ThreadPoolExecutor(max_workers=folds + 1) as pool:
        whole, *models = pool.map(fit, [train, *[train.where(F.col("fold") != k) for k in range(folds)]])
    held = [M.score(M.first_trees(model, count), train.where(F.col("fold") == k))
            .select("fold", "label", "prediction", F.lit(count).alias("num_trees"))
            for k, model in enumerate(models) for count in stages]
    scores = (_f1_by_fold(reduce(DataFrame.unionByName, held)).groupBy("num_trees").agg(F.avg("f1").alias("mean_f1"))
              .orderBy("num_trees").collect())
    best = max(scores, key=lambda r: (r["mean_f1"], -r["num_trees"]))["num_trees"]
    M.first_trees(whole, best).write().overwrite().save(f"{home}/tuned")
    rows = [(int(r["num_trees"]), float(r["mean_f1"]), r["num_trees"] == best) for r in scores]
    return spark.createDataFrame(rows, "num_trees int, mean_f1 double, best boolean")


# ---------------------------------------------------------------------------
# Networks and sequence models


NETWORK_SCALED = ["temperature", "humidity", "start_lat", "start_lng"]


def train_mlp(spark: SparkSession, data_dir: str, hidden: tuple[int, ...] = (128, 64), passes: int = 10) -> DataFrame:
    """Feed-forward network on the cyclic-time features, standardised with train statistics."""
    home = model_home(spark, data_dir, "risk_network")
    feats = FE.network_features(_examples(spark, data_dir))
    split = split_train_test(feats, 0.1, SPLIT_SEED)
    train = split.where("split = 'train'")
    stats = M.standardize(train, NETWORK_SCALED)
    model = M.fit_network(M.apply_standardize(train, stats), FE.NETWORK_FEATURES, hidden, passes)
    model.write().overwrite().save(f"{home}/model")
    _save_meta(spark, f"{home}/meta", {"features": FE.NETWORK_FEATURES, "standardize": stats,
                                       "vocabulary": CONDITION_VOCABULARY, "hidden": list(hidden)})
    ev = M.evaluate(M.score(model, M.apply_standardize(split.where("split = 'test'"), stats)))
    return ev.select(F.lit(train.count()).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "accuracy")


def _sequence_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    seqs = FE.flatten_sequences(FE.sequence_features(_examples(spark, data_dir)))
    cols = [c for c in seqs.columns if c not in ("label", "split")]
    return seqs.checkpoint(), cols


def train_sequence_boosted(spark: SparkSession, data_dir: str, n_trees: int = 1000) -> DataFrame:
    """Boosted trees on flattened three-hour sequences; evaluated on the sequence test split."""
    home = model_home(spark, data_dir, "sequence_boosted")
    seqs, cols = _sequence_tables(spark, data_dir)
    train = seqs.where("split = 'train'")
    model = M.fit_boosted(train, cols, n_trees=n_trees, depth=6, rate=0.01, subsample=0.6,
                          min_rows=M.rows_for_child_weight(5), seed=233)
    model.write().overwrite().save(f"{home}/model")
    ev = M.evaluate(M.score(model, seqs.where("split = 'test'")))
    return ev.select(F.lit(train.count()).cast("bigint").alias("n_train"), F.col("n").alias("n_test"),
                     "accuracy", "f1")


def train_sequence_mlp(spark: SparkSession, data_dir: str, hidden: tuple[int, ...] = (50,), passes: int = 20) -> DataFrame:
    """Network over three-hour feature histories, standing in for a recurrent network."""
    home = model_home(spark, data_dir, "sequence_network")
    seqs, cols = _sequence_tables(spark, data_dir)
    train = seqs.where("split = 'train'")
    scaled = [f"s{i}_{c}" for i in range(3) for c in NETWORK_SCALED]
    stats = M.standardize(train, scaled)
    model = M.fit_network(M.apply_standardize(train, stats), cols, hidden, passes)
    model.write().overwrite().save(f"{home}/model")
    ev = M.evaluate(M.score(model, M.apply_standardize(seqs.where("split = 'test'"), stats)))
    return ev.select(F.lit(train.count()).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "accuracy")


# ---------------------------------------------------------------------------
# Explanations


def feature_gain(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Features of the saved risk model ranked by mean gain per split, named from its feature order.

    A split's gain is the loss it saves over all rows of its node: MLlib keeps
    it per row, so it is multiplied by the node's rows.  The node table of the
    saved model is aggregated by Spark; names come
    from the feature order saved with the model.
    """
    model, home = risk_model(spark, data_dir)
    names = load_meta(spark, home)["features"]
    gbt_uid = model.stages[-1].uid
    nodes = spark.read.parquet(f"{home}/model/stages/{len(model.stages) - 1}_{gbt_uid}/data")
    splits = nodes.where(F.col("nodeData.leftChild") >= 0).select(
        F.col("nodeData.split.featureIndex").alias("idx"), (F.col("nodeData.gain") * F.col("nodeData.rawCount")).alias("gain"))
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("idx") + 1)
    mean = splits.groupBy("idx").agg(F.avg("gain").alias("mean_gain")).select(name.alias("feature"), "mean_gain")
    top = mean.orderBy(F.desc("mean_gain"), "feature").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("mean_gain"), "feature")).cast("int")
    return top.select(rank.alias("rank"), "feature", "mean_gain")


def _named_test_rows(spark: SparkSession, home: str) -> DataFrame:
    """Test rows of the saved split, numbered by their place in its files."""
    return spark.read.parquet(f"{home}/split").where("split = 'test'").withColumn("row_id", F.monotonically_increasing_id())


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact path-dependent Shapley values of the saved risk model for every test row."""
    model, home = risk_model(spark, data_dir)
    explained = trees.attributions(_named_test_rows(spark, home), model, f"{home}/model", TREE_FEATURES, "row_id")
    return explained.select("label", "margin", "base_value", "shap")


def local_surrogates(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Local linear explanations of the saved risk model's score for every test row."""
    model, home = risk_model(spark, data_dir)
    train = spark.read.parquet(f"{home}/split").where("split = 'train'")
    stats = surrogates.feature_stats(train, TREE_FEATURES, [*FLAGS, *CONDITION_COLUMNS])
    test = _named_test_rows(spark, home)
    explained = surrogates.local_surrogates(test, model, stats, TREE_FEATURES, "row_id", n)
    return test.select("row_id", "label").join(explained, "row_id")


def hotspot_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores of the hotspots near every readable request, with their distance."""
    from roadrisk.operators import risk
    from roadrisk.sources.tables import accidents

    model, _ = risk_model(spark, data_dir)
    return risk.hotspot_risk(read_table(spark, data_dir, "risk_requests"), accidents(spark, data_dir), model)


def risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the risk map of all accident cells by hour as a table for serving, and return it."""
    from roadrisk.operators import risk
    from roadrisk.sources.tables import accidents

    model, _ = risk_model(spark, data_dir)
    path = output_dir(spark, "risk_map", data_dir)
    risk.risk_map(accidents(spark, data_dir), model).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def station_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of the ten fullest accident cells around each weather station in every hour of fetched weather."""
    from roadrisk.operators import risk
    from roadrisk.operators import weather as W
    from roadrisk.sources.tables import accidents

    model, _ = risk_model(spark, data_dir)
    acc = accidents(spark, data_dir)
    latest = W.latest_payloads(read_table(spark, data_dir, "weather_payload"))
    fetched, _ = W.normalize_weather(latest, W.station_timezones(acc))
    return risk.station_risk_forecast(acc, fetched, model)

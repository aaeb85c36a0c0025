"""Room classifier jobs: training rows, split, encoding, the decision tree and scoring.

Each public function takes ``(spark, data_dir)``. Jobs that train write their
split, model and tables under a fresh folder below the session's checkpoint
folder, and every job trains on the tables as they are when it runs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomcast.functions.rooms import ROOM_RULES
from roomcast.operators import features as feat
from roomcast.operators import metrics
from roomcast.operators import recommend as rec
from roomcast.operators.joins import broadcast_if_small
from roomcast.operators.knn import K_NEIGHBOURS
from roomcast.operators.split import DEFAULT_SEED, stratified_split
from roomcast.operators.svm import GAMMA, PENALTY_C, KernelSVMModel, fit_kernel_svm, fit_kernel_svms
from roomcast.operators.tree import TreeModel, TreeParams, fit_tree
from roomcast.plans.cleaning import clean_bookings_frame
from roomcast.session import new_work_dir
from roomcast.sources import configs, tables
from roomcast.sources.sinks import write_parquet


ROOM_LABEL_COUNT = len({label for _, label in ROOM_RULES})


def trainable_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings of rooms seen at least twice: the classifiers' rows."""
    return feat.trainable(clean_bookings_frame(spark, data_dir), max_classes=ROOM_LABEL_COUNT)


def stored_trainable(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Write the trainable rows once and read them back.

    The model jobs make several passes (class counts, split ranks, encoder,
    growth levels); reading a written table keeps each pass from re-running
    the whole cleaning plan and cuts the lineage that a lost executor would
    otherwise have to replay.
    """
    path = f"{work or new_work_dir(spark, 'trainable')}/clean"
    write_parquet(clean_bookings_frame(spark, data_dir), path)
    return feat.trainable(spark.read.parquet(path), max_classes=ROOM_LABEL_COUNT)


def label_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room labels numbered in code-point order."""
    labels = feat.sorted_labels(trainable_bookings(spark, data_dir))
    return spark.createDataFrame(list(zip(labels, range(len(labels)))), "room string, label_index int")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights over all trainable rows."""
    return feat.class_weights(trainable_bookings(spark, data_dir))


def stratified_split_frame(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           work: str | None = None) -> DataFrame:
    rows = stored_trainable(spark, data_dir, work)
    return stratified_split(rows, feat.LABEL, feat.KEY_COLUMNS, seed=seed)


def stratified_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 train/test split stratified by room, seed 42."""
    return stratified_split_frame(spark, data_dir).select("row_id", "manifest_id", "room", "split")


def feature_vocabulary(spark: SparkSession, data_dir: str, use_price: bool = False) -> DataFrame:
    """Feature names in model order, fitted on all trainable rows."""
    enc = feat.FeatureEncoder.fit(trainable_bookings(spark, data_dir), use_price)
    names = enc.feature_names()
    return spark.createDataFrame(list(zip(range(len(names)), names)), "feature_index int, feature string")


def standard_scaling(spark: SparkSession, data_dir: str, use_price: bool = False) -> DataFrame:
    """Mean and population standard deviation (1 when 0) of each numeric feature."""
    enc = feat.FeatureEncoder.fit(trainable_bookings(spark, data_dir), use_price)
    return spark.createDataFrame(list(zip(enc.numeric, enc.means, enc.scales)), "feature string, mean double, scale double")


def feature_vectors(spark: SparkSession, data_dir: str, use_price: bool = False) -> DataFrame:
    """Every trainable row encoded as the classifiers' feature vector."""
    rows = stored_trainable(spark, data_dir)
    enc = feat.FeatureEncoder.fit(rows, use_price)
    return rows.select("row_id", "manifest_id", "room", enc.vector().alias("features"))


# ----------------------------------------------------------------- shared preparation

@dataclass
class Prepared:
    """A written split of the trainable rows, with the labels and the train-fitted encoder."""

    split: DataFrame
    labels: list
    encoder: feat.FeatureEncoder
    work: str

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")


def prepare(spark: SparkSession, data_dir: str, use_price: bool = False, seed: int = DEFAULT_SEED) -> Prepared:
    """Write the seeded split of the tables as they are now (cutting the cleaning lineage) and fit the encoder on train."""
    work = new_work_dir(spark, "room_models")
    write_parquet(stratified_split_frame(spark, data_dir, seed, work), f"{work}/split")
    split = spark.read.parquet(f"{work}/split")
    train = split.where(F.col("split") == "train")
    labels = feat.sorted_labels(train)
    encoder = feat.FeatureEncoder.fit(train, use_price)
    return Prepared(split, labels, encoder, work)


def with_class_weights(df: DataFrame, fit_rows: DataFrame) -> DataFrame:
    """Attach balanced weights computed on ``fit_rows`` (one row per class, broadcast)."""
    w = feat.class_weights(fit_rows).select(feat.LABEL, "weight")
    return df.join(broadcast_if_small(w), feat.LABEL, "left")


# ----------------------------------------------------------------- decision tree

def run_tree_training(spark: SparkSession, data_dir: str, params: TreeParams = TreeParams(),
                      use_price: bool = False, prep: "Prepared | None" = None) -> dict:
    """Train, evaluate and save the pruned tree; write metrics and the test report.

    Returns the paths written (``model``, ``metrics``, ``report``, ``split``).
    """
    prep = prep or prepare(spark, data_dir, use_price)
    train = with_class_weights(prep.train, prep.train)
    model = fit_tree(train, prep.encoder, prep.labels, params)
    out = new_work_dir(spark, "tree")
    paths = {k: f"{out}/{k}" for k in ("model", "metrics", "report")}
    paths["split"] = f"{prep.work}/split"
    model.save(spark, paths["model"])
    scored = prep.split.withColumn("prediction", model.predict_column())
    write_parquet(metrics.accuracy_row(scored, "decision_tree"), paths["metrics"])
    write_parquet(metrics.classification_report(scored.where(F.col("split") == "test")), paths["report"])
    return paths


def train_room_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the production tree and return its metrics row."""
    return spark.read.parquet(run_tree_training(spark, data_dir)["metrics"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-room precision, recall, F1 and support of the tree on its test split."""
    return spark.read.parquet(run_tree_training(spark, data_dir)["report"])


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned tree as a pre-order node table in raw feature units."""
    model = TreeModel.load(spark, run_tree_training(spark, data_dir)["model"])
    schema = T.StructType([
        T.StructField("node_id", T.IntegerType()),
        T.StructField("parent_id", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("row_share", T.DoubleType()),
        T.StructField("class_shares", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("predicted_room", T.StringType()),
    ])
    return spark.createDataFrame([tuple(n[f.name] for f in schema.fields) for n in model.nodes()], schema)


def feature_importance(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten most important features of the pruned tree (weighted entropy decrease)."""
    model = TreeModel.load(spark, run_tree_training(spark, data_dir)["model"])
    ranked = sorted(((v, k) for k, v in model.importances().items() if v > 0), key=lambda x: (-x[0], x[1]))[:top]
    return spark.createDataFrame(
        [(i + 1, k, float(v)) for i, (v, k) in enumerate(ranked)], "rank int, feature string, importance double"
    )


# ----------------------------------------------------------------- scoring requests

def scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests with the model's raw feature columns (canonical period)."""
    validated = rec.validate_requests(tables.booking_requests(spark, data_dir))
    return validated.where(F.col("valid")).select("request_key", "department", "duration_hours", "event_period", "seats")


def _check_features(model: TreeModel, df: DataFrame) -> None:
    missing = [c for c in model.required_columns() if c not in df.columns]
    if missing:
        raise ValueError(f"the saved model needs features the requests lack: {missing}")


def score_with_model(model: TreeModel, requests: DataFrame) -> DataFrame:
    _check_features(model, requests)
    return requests.select("request_key", model.predict_column().alias("predicted_room"))


def proba_with_model(model: TreeModel, requests: DataFrame) -> DataFrame:
    _check_features(model, requests)
    return requests.select("request_key", model.probability_column().alias("probabilities"))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted room for every valid request, from the saved tree."""
    model = TreeModel.load(spark, run_tree_training(spark, data_dir)["model"])
    return score_with_model(model, scoring_input(spark, data_dir))


def score_requests_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities (leaf class shares) for every valid request."""
    model = TreeModel.load(spark, run_tree_training(spark, data_dir)["model"])
    return proba_with_model(model, scoring_input(spark, data_dir))


def top_classes(proba: DataFrame, aliases: DataFrame, k: int = 3) -> DataFrame:
    """Per request the ``k`` most likely rooms (probability desc, room asc) with their catalog names."""
    entries = F.transform(F.map_entries("probabilities"), lambda e: F.struct((-e["value"]).alias("neg"), e["key"].alias("room")))
    top = proba.select("request_key", F.posexplode(F.slice(F.sort_array(entries), 1, k)).alias("pos0", "e"))
    flat = top.select(
        "request_key", (F.col("pos0") + 1).cast("int").alias("rank"), F.col("e.room").alias("room"),
        (-F.col("e.neg")).alias("probability"),
    )
    alias_table = aliases.select(F.col("label").alias("room"), "catalog_name", F.lit(True).alias("_aliased"))
    return flat.join(broadcast_if_small(alias_table), "room", "left").select(
        "request_key", "rank", "room", "probability",
        F.when(F.col("_aliased").isNull(), F.col("room")).otherwise(F.col("catalog_name")).alias("catalog_name"),
    )


def shadow_top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree's three most likely rooms per valid request, with catalog names via the aliases."""
    aliases = configs.room_alias_entries(tables.room_configs(spark, data_dir))
    return top_classes(score_requests_proba(spark, data_dir), aliases)


def alias_catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned room label linked to its catalog room through the aliases."""
    rooms = clean_bookings_frame(spark, data_dir).groupBy("room").agg(F.count("*").alias("bookings"))
    cfg = tables.room_configs(spark, data_dir)
    aliases = configs.room_alias_entries(cfg).select(
        F.col("label").alias("room"), F.col("catalog_name").alias("_target"), F.lit(True).alias("_aliased")
    )
    cat = configs.catalog_rooms(cfg).select(F.col("room_name").alias("catalog_name"), "catalog_pos")
    linked = rooms.join(F.broadcast(aliases), "room", "left").withColumn(
        "catalog_name", F.when(F.col("_aliased").isNull(), F.col("room")).otherwise(F.col("_target"))
    )
    return linked.join(F.broadcast(cat), "catalog_name", "left").select(
        "room", "catalog_name", F.col("catalog_pos").isNotNull().alias("in_catalog"), "catalog_pos", "bookings"
    )


# ----------------------------------------------------------------- nearest neighbours

def knn_predictions(rows: DataFrame, train: DataFrame, encoder: feat.FeatureEncoder, labels: list,
                    k: int = 15) -> DataFrame:
    """``rows`` with a ``prediction`` column from the k-nearest-neighbour vote over ``train``."""
    from roomcast.operators import knn

    idx = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("room")) - 1
    tr = train.select(F.lit(0).alias("grp"), *encoder.numeric, *feat.CATEGORICAL, idx.cast("int").alias("label_idx"))
    q = rows.withColumn("grp", F.lit(0))
    vocab = {0: {c: set(v) for c, v in encoder.categories.items()}}
    pred = knn.predict(q, tr, encoder.numeric, {0: encoder.scales}, vocab, len(labels), k)
    names = F.array(*[F.lit(x) for x in labels])
    pred = pred.select("grp", *encoder.numeric, *feat.CATEGORICAL, F.get(names, F.col("prediction")).alias("prediction"))
    # One prediction per distinct feature tuple. Adaptive execution sees the actual size of this
    # side after its shuffle and turns the join into a broadcast when it is small, or splits a
    # tuple shared by very many rows with its skew-join handling.
    return q.join(pred, ["grp", *encoder.numeric, *feat.CATEGORICAL]).drop("grp")


def train_room_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance-weighted 15-nearest-neighbour accuracy on the shared split."""
    prep = prepare(spark, data_dir)
    scored = knn_predictions(prep.split, prep.train, prep.encoder, prep.labels)
    return metrics.accuracy_row(scored, "knn")


# ----------------------------------------------------------------- kernel SVM

def encoded(df: DataFrame, encoder: feat.FeatureEncoder) -> DataFrame:
    return df.withColumn("features", encoder.vector())


def scaled_columns(encoder: feat.FeatureEncoder) -> dict:
    return {c: encoder.scaled(c) for c in encoder.numeric}


def save_svm(spark: SparkSession, model: KernelSVMModel, encoder: feat.FeatureEncoder, path: str) -> None:
    """Write the model together with its preprocessing."""
    model.save(spark, path)
    spark.createDataFrame([(encoder.to_json(),)], "encoder string").write.parquet(f"{path}/encoder")


def load_svm(spark: SparkSession, path: str) -> tuple[KernelSVMModel, feat.FeatureEncoder]:
    encoder = feat.FeatureEncoder.from_json(spark.read.parquet(f"{path}/encoder").first()["encoder"])
    return KernelSVMModel.load(spark, path), encoder


def run_svm_training(spark: SparkSession, data_dir: str, prep: "Prepared | None" = None) -> dict:
    """Fit the kernel SVM on the train split, save it with its encoder, write its metrics row."""
    prep = prep or prepare(spark, data_dir)
    train = with_class_weights(prep.train, prep.train)
    model = fit_kernel_svm(train, prep.labels, prep.encoder.numeric, scaled_columns(prep.encoder), feat.CATEGORICAL)
    out = new_work_dir(spark, "svm")
    paths = {"model": f"{out}/model", "metrics": f"{out}/metrics"}
    save_svm(spark, model, prep.encoder, paths["model"])
    scored = model.transform(prep.split, scaled_columns(prep.encoder))
    write_parquet(metrics.accuracy_row(scored, "svm"), paths["metrics"])
    return paths


def train_room_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated kernel SVM, one room against another: its metrics row."""
    return spark.read.parquet(run_svm_training(spark, data_dir)["metrics"])


# ----------------------------------------------------------------- model comparison

def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train tree, kernel SVM and kNN on one shared split; save the tree; write the comparison table."""
    from concurrent.futures import ThreadPoolExecutor

    prep = prepare(spark, data_dir)
    run = new_work_dir(spark, "comparison")
    out = f"{run}/comparison"

    def tree_job():
        train = with_class_weights(prep.train, prep.train)
        model = fit_tree(train, prep.encoder, prep.labels, TreeParams())
        model.save(spark, f"{run}/tree_model")
        scored = prep.split.withColumn("prediction", model.predict_column())
        return metrics.accuracy_row(scored, "decision_tree")

    def svm_job():
        return spark.read.parquet(run_svm_training(spark, data_dir, prep)["metrics"])

    def knn_job():
        return metrics.accuracy_row(knn_predictions(prep.split, prep.train, prep.encoder, prep.labels), "knn")

    # The three fits are independent Spark jobs; running them from threads lets them share the cluster.
    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = [f.result().collect()[0] for f in [pool.submit(tree_job), pool.submit(svm_job), pool.submit(knn_job)]]
    schema = "model string, train_accuracy double, test_accuracy double, gap double, train_rows long, test_rows long"
    write_parquet(spark.createDataFrame([tuple(r) for r in rows], schema), out)
    return spark.read.parquet(out)


def compare_room_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree, kernel SVM and kNN compared by train and test accuracy on one split."""
    return compare_models(spark, data_dir)


def model_accuracy_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison in long form: one row per model and accuracy kind."""
    return compare_room_models(spark, data_dir).select("model", F.expr(
        "stack(2, 'train_accuracy', train_accuracy, 'test_accuracy', test_accuracy) AS (metric, value)"))


# ----------------------------------------------------------------- cross-validation and tuning

def _fold_frames(rows: DataFrame, k: int = 5):
    from roomcast.operators.split import stratified_folds

    return stratified_folds(rows, feat.LABEL, feat.KEY_COLUMNS, k=k)


def _fold_encoders(folded: DataFrame, k: int) -> dict:
    return {f: feat.FeatureEncoder.fit(folded.where(F.col("fold") != f)) for f in range(k)}


def _fold_weights(folded: DataFrame, k: int) -> DataFrame:
    """Balanced class weights of every fold's training part: (fold_id, room, weight)."""
    counts = folded.groupBy("fold", feat.LABEL).agg(F.count("*").alias("n"))
    parts = []
    for f in range(k):
        part = counts.where(F.col("fold") != f).groupBy(feat.LABEL).agg(F.sum("n").alias("rows"))
        parts.append(part.withColumn("fold_id", F.lit(f)))
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    w = Window.partitionBy("fold_id")
    return table.withColumn("weight", F.sum("rows").over(w).cast("double") / (F.count("*").over(w) * F.col("rows")))


def _tree_fold_training(folded: DataFrame, k: int, tree_ids: dict, weights: DataFrame) -> DataFrame:
    """Rows copied once per tree they train (tree trains on every fold but its own)."""
    ids = F.array(*[F.lit(t) for t in tree_ids])
    fold_of = F.create_map(*[x for t, f in tree_ids.items() for x in (F.lit(t), F.lit(f))])
    exploded = folded.withColumn("tree", F.explode(ids)).where(F.try_element_at(fold_of, F.col("tree")) != F.col("fold"))
    exploded = exploded.withColumn("fold_id", F.try_element_at(fold_of, F.col("tree")))
    return exploded.join(F.broadcast(weights.select("fold_id", feat.LABEL, "weight")), ["fold_id", feat.LABEL])


def knn_fold_scores(folded: DataFrame, encoders: dict, labels: list, sizes_of_k: list[int]) -> dict[int, list[float]]:
    """Accuracy on every fold of the neighbours' vote over the other folds, per number of neighbours."""
    from roomcast.operators import knn

    idx = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("room")) - 1
    keys = ["grp", *encoders[0].numeric, *feat.CATEGORICAL]
    train = folded.withColumn("grp", F.explode(F.array(*[F.lit(f) for f in encoders]))).where(
        F.col("grp") != F.col("fold")).select(*keys, idx.cast("int").alias("label_idx"))
    queries = folded.withColumn("grp", F.col("fold"))
    vocab = {f: {c: set(v) for c, v in e.categories.items()} for f, e in encoders.items()}
    pred = knn.predict_each(queries, train, encoders[0].numeric, {f: e.scales for f, e in encoders.items()}, vocab,
                            len(labels), sizes_of_k)
    names = F.array(*[F.lit(x) for x in labels])
    pred = pred.select(*keys, "neighbours", F.get(names, F.col("prediction")).alias("prediction"))
    right = F.avg((F.col("room") == F.col("prediction")).cast("double")).alias("accuracy")
    found = {(r["neighbours"], r["fold"]): r["accuracy"]
             for r in queries.join(pred, keys).groupBy("neighbours", "fold").agg(right).collect()}
    return {k: [float(found.get((k, f), 0.0)) for f in encoders] for k in sizes_of_k}


def svm_fold_scores(folded: DataFrame, encoders: dict, weights: DataFrame, labels: list,
                    settings: list[tuple[float, float]]) -> dict[tuple[float, float], list[float]]:
    """Accuracy on every fold of the kernel SVM fitted on the other folds, per (gamma, penalty)."""
    numeric = encoders[0].numeric

    def scaled(c: str) -> F.Column:
        by_fold = [encoders[f].scaled(c) for f in encoders]
        return F.get(F.array(*by_fold), F.col("fit"))

    rows = folded.withColumn("fit", F.explode(F.array(*[F.lit(f) for f in encoders]))).where(F.col("fit") != F.col("fold"))
    rows = rows.join(F.broadcast(weights.select(F.col("fold_id").alias("fit"), feat.LABEL, "weight")), ["fit", feat.LABEL])
    rows = rows.select("fit", "room", "weight", *[scaled(c).alias(c) for c in numeric], *feat.CATEGORICAL)
    models = fit_kernel_svms(rows, labels, numeric, feat.CATEGORICAL, settings, calibrate=False)
    # Bookings with the same features and room are scored once; dealt out anew, as scoring takes long for their size.
    counted = folded.groupBy("fold", "room", *numeric, *feat.CATEGORICAL).agg(F.count("*").alias("n"))
    counted = counted.repartition(int(folded.sparkSession.conf.get("spark.sql.shuffle.partitions"))).persist()
    table = None
    for f, encoder in encoders.items():
        part = counted.where(F.col("fold") == f)
        for i, setting in enumerate(settings):
            if (f, *setting) in models:
                part = models[f, *setting].transform_each(part, scaled_columns(encoder)).withColumnRenamed("prediction", f"p{i}")
            else:
                part = part.withColumn(f"p{i}", F.lit(None).cast("string"))
        right = [F.coalesce(F.try_divide(F.sum(F.when(F.col(f"p{i}") == F.col("room"), F.col("n")).otherwise(0)), F.sum("n")), F.lit(0.0))
                 for i in range(len(settings))]
        part = part.agg(F.array(*right).alias("accuracy")).withColumn("fold", F.lit(f))
        table = part if table is None else table.unionByName(part)
    found = {r["fold"]: r["accuracy"] for r in table.collect()}
    counted.unpersist()
    return {setting: [float(found[f][i]) for f in encoders] for i, setting in enumerate(settings)}


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    from concurrent.futures import ThreadPoolExecutor

    from roomcast.operators.tree import fit_trees

    work = new_work_dir(spark, "cross_validation")
    rows = stored_trainable(spark, data_dir, work)
    write_parquet(_fold_frames(rows, k), f"{work}/folds")
    folded = spark.read.parquet(f"{work}/folds")
    labels = feat.sorted_labels(folded)
    encoders = _fold_encoders(folded, k)
    weights = _fold_weights(folded, k)
    correct = (F.col("room") == F.col("prediction")).cast("double")

    def fold_scores(scored: DataFrame) -> list:
        got = {r["fold"]: r["acc"] for r in scored.groupBy("fold").agg(F.avg(correct).alias("acc")).collect()}
        return [float(got.get(f, 0.0)) for f in range(k)]

    def tree_scores():
        data = _tree_fold_training(folded, k, {f: f for f in range(k)}, weights)
        models = fit_trees(data, encoders, {f: TreeParams() for f in range(k)}, labels)
        pred = None
        for f, m in models.items():
            e = m.predict_column()
            pred = F.when(F.col("fold") == f, e) if pred is None else pred.when(F.col("fold") == f, e)
        return fold_scores(folded.withColumn("prediction", pred))

    with ThreadPoolExecutor(max_workers=3) as pool:
        tree = pool.submit(tree_scores)
        knn = pool.submit(knn_fold_scores, folded, encoders, labels, [K_NEIGHBOURS])
        svm = pool.submit(svm_fold_scores, folded, encoders, weights, labels, [(GAMMA, PENALTY_C)])
        results = {"decision_tree": tree.result(), "svm": svm.result()[GAMMA, PENALTY_C], "knn": knn.result()[K_NEIGHBOURS]}
    out = []
    for model, scores in results.items():
        arr = np.asarray(scores)
        out.append((model, float(arr.mean()), float(arr.std()), [float(x) for x in scores]))
    table = spark.createDataFrame(out, "model string, cv_mean double, cv_std double, fold_scores array<double>")
    write_parquet(table, f"{work}/scores")
    return spark.read.parquet(f"{work}/scores")


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stratified cross-validation of the three classifiers over all trainable rows."""
    return cross_validate(spark, data_dir)


TUNING_GRID = {"max_depth": [3, 4, 5, 6], "min_leaf": [5, 10, 15, 20], "ccp_alpha": [0.001, 0.005, 0.01]}


def tune_tree(spark: SparkSession, data_dir: str, grid: dict = TUNING_GRID, k: int = 5) -> DataFrame:
    """Grid search of depth, leaf size and pruning by k-fold accuracy on the train split; refit the best.

    Trees of one (fold, leaf size) share their greedy growth: the tree of a
    smaller depth is the deeper tree cut short, and pruning is applied after
    growth, so one growth pass serves every depth and alpha of the grid.
    """
    from roomcast.operators.tree import copy_tree, fit_trees, grow_trees, prune, truncate, TreeModel

    prep = prepare(spark, data_dir)
    run = new_work_dir(spark, "tuning")
    write_parquet(_fold_frames(prep.train.drop("split"), k), f"{run}/folds")
    folded = spark.read.parquet(f"{run}/folds")
    labels = prep.labels
    encoders = _fold_encoders(folded, k)
    weights = _fold_weights(folded, k)
    depth_max = max(grid["max_depth"])
    tree_ids = {}
    for f in range(k):
        for j, leaf in enumerate(grid["min_leaf"]):
            tree_ids[f * len(grid["min_leaf"]) + j] = f
    params = {t: TreeParams(depth_max, grid["min_leaf"][t % len(grid["min_leaf"])], 0.0) for t in tree_ids}
    data = _tree_fold_training(folded, k, tree_ids, weights)
    idx = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col("room")) - 1
    prepared = data.select("tree", idx.cast("int").alias("label_idx"), F.col("weight").alias("w"),
                           *encoders[0].numeric, *feat.CATEGORICAL)
    roots = grow_trees(prepared, {t: encoders[f] for t, f in tree_ids.items()}, params, len(labels))
    combos = [(d, leaf, a) for d in grid["max_depth"] for leaf in grid["min_leaf"] for a in grid["ccp_alpha"]]
    compact = folded.groupBy("fold", "room", *encoders[0].numeric, *feat.CATEGORICAL).agg(F.count("*").alias("n"))
    compact = compact.persist()
    sizes = {r["fold"]: r["n"] for r in compact.groupBy("fold").agg(F.sum("n").alias("n")).collect()}
    scores = {}
    batch = 8
    for start in range(0, len(combos), batch):
        cols = []
        for ci, (d, leaf, a) in enumerate(combos[start:start + batch]):
            pred = None
            for f in range(k):
                t = f * len(grid["min_leaf"]) + grid["min_leaf"].index(leaf)
                model = TreeModel(encoders[f], labels, prune(truncate(copy_tree(roots[t]), d), a), params[t])
                e = model.predict_column()
                pred = F.when(F.col("fold") == f, e) if pred is None else pred.when(F.col("fold") == f, e)
            cols.append(F.sum(F.when(pred == F.col("room"), F.col("n")).otherwise(0)).alias(f"c{start + ci}"))
        for r in compact.groupBy("fold").agg(*cols).collect():
            for ci in range(len(cols)):
                scores.setdefault(start + ci, {})[r["fold"]] = r[f"c{start + ci}"] / sizes[r["fold"]]
    compact.unpersist()
    rows = []
    for ci, (d, leaf, a) in enumerate(combos):
        arr = np.asarray([scores[ci].get(f, 0.0) for f in range(k)])
        rows.append((d, leaf, float(a), float(arr.mean()), float(arr.std())))
    table = spark.createDataFrame(rows, "max_depth int, min_leaf int, ccp_alpha double, mean_score double, std_score double")
    table = table.withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_score"))).cast("int"))
    write_parquet(table, f"{run}/tuning")
    best = spark.read.parquet(f"{run}/tuning").orderBy("rank", "max_depth", "min_leaf", "ccp_alpha").first()
    best_params = TreeParams(best["max_depth"], best["min_leaf"], best["ccp_alpha"])
    refit = fit_tree(with_class_weights(prep.train, prep.train), prep.encoder, labels, best_params)
    refit.save(spark, f"{run}/tuned_model")
    return spark.read.parquet(f"{run}/tuning")


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated grid search of the tree's depth, leaf size and pruning strength."""
    return tune_tree(spark, data_dir)


# ----------------------------------------------------------------- principal components

def pca_projection(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Projections of every encoded booking on the first two principal components (centred)."""
    rows = stored_trainable(spark, data_dir)
    encoder = feat.FeatureEncoder.fit(rows)
    comps, mean = principal_components(rows, encoder, k)
    return project(rows, encoder, comps, mean).select("row_id", "manifest_id", "room", "pc1", "pc2")


def principal_components(rows: DataFrame, encoder: feat.FeatureEncoder, k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Top-``k`` unit eigenvectors of the covariance of the rows' feature vectors (features, k), and the feature means.

    A vector has at most one indicator per categorical column. Rows of the same categories therefore add to the
    covariance only through their number and the sums of their scaled numerics and of the products of these, which
    Spark aggregates in one pass.
    """
    scaled = [encoder.scaled(c) for c in encoder.numeric]
    m, places = len(scaled), {}
    for i in range(m, encoder.n_features()):
        places[encoder.describe_feature(i)[1:]] = i
    products = [F.sum(x * y) for x in scaled for y in scaled]
    sums = rows.groupBy(*feat.CATEGORICAL).agg(
        F.count("*").alias("n"), F.array(*[F.sum(x) for x in scaled]).alias("first"), F.array(*products).alias("second"))
    n, total, squares = 0, np.zeros(encoder.n_features()), np.zeros((encoder.n_features(),) * 2)
    for r in sums.collect():  # one row per combination of categories
        set_here = [places[c, r[c]] for c in feat.CATEGORICAL if (c, r[c]) in places]
        n += r["n"]
        total[:m] += r["first"]
        total[set_here] += r["n"]
        squares[:m, :m] += np.reshape(r["second"], (m, m))
        squares[:m, set_here] += np.reshape(r["first"], (m, 1))
        squares[set_here, :m] += np.array(r["first"])
        squares[np.ix_(set_here, set_here)] += r["n"]
    mean = total / max(n, 1)
    return np.linalg.svd((squares - n * np.outer(mean, mean)) / max(n - 1, 1))[0][:, :k], mean


def project(rows: DataFrame, encoder: feat.FeatureEncoder, comps: np.ndarray, mean: np.ndarray) -> DataFrame:
    """``rows`` with the centred projections ``pc1``, ``pc2``, ... of their feature vectors."""
    cols = {}
    for j, weights in enumerate(comps.T):
        terms = [encoder.scaled(c) * F.lit(float(w)) for c, w in zip(encoder.numeric, weights)]
        at = len(terms)
        for c in feat.CATEGORICAL:
            own = weights[at:at + len(encoder.categories[c])]
            at += len(own)
            if len(own):
                terms.append(F.coalesce(F.get(F.array(*[F.lit(float(w)) for w in own]), encoder.category_index(c)), F.lit(0.0)))
        cols[f"pc{j + 1}"] = sum(terms[1:], terms[0]) - F.lit(float(mean @ weights))
    return rows.withColumns(cols)


# ----------------------------------------------------------------- decision surface

def decision_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted room of the kernel SVM and of kNN over a grid of the train-fitted PCA plane."""
    from roomcast.operators import surface

    prep = prepare(spark, data_dir)
    run = new_work_dir(spark, "decision_surface")
    comps, mean = principal_components(prep.train, prep.encoder, 2)
    write_parquet(project(prep.split, prep.encoder, comps, mean).select("row_id", "manifest_id", "room", "split", "pc1", "pc2"),
                  f"{run}/plane")
    plane = spark.read.parquet(f"{run}/plane")
    b = plane.agg(F.min("pc1"), F.max("pc1"), F.min("pc2"), F.max("pc2")).first()
    x_lo, x_hi, y_lo, y_hi = (float(v) for v in b)
    points = surface.grid(spark, x_lo, x_hi, y_lo, y_hi)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_parquet(points.repartition(n_parts), f"{run}/grid")
    points = spark.read.parquet(f"{run}/grid")
    train = with_class_weights(plane.where(F.col("split") == "train"), plane.where(F.col("split") == "train"))
    labels = prep.labels
    names = F.array(*[F.lit(x) for x in labels])

    plain = {"pc1": F.col("pc1"), "pc2": F.col("pc2")}
    svm = fit_kernel_svm(train, labels, ["pc1", "pc2"], plain, [], calibrate=False)
    svm_grid = svm.transform(points.select(F.col("x").alias("pc1"), F.col("y").alias("pc2")), plain).select(
        F.lit("svm").alias("model"), F.col("pc1").alias("x"), F.col("pc2").alias("y"),
        F.col("prediction").alias("predicted_room"))

    idx = F.array_position(names, F.col("room")) - 1
    knn_pts = train.select(F.col("pc1").alias("px"), F.col("pc2").alias("py"), idx.cast("int").alias("label_idx"))
    bounds = (x_lo - 1, y_lo - 1, x_hi + 1, y_hi + 1)
    knn_grid = surface.knn_on_grid(knn_pts, points, len(labels), bounds).select(
        F.lit("knn").alias("model"), "x", "y", F.get(names, F.col("prediction")).alias("predicted_room"))
    write_parquet(svm_grid.unionByName(knn_grid), f"{run}/surface")
    return spark.read.parquet(f"{run}/surface")

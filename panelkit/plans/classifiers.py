"""Training jobs: fits, nearest neighbours, tuning and the classifier comparison.

Each job takes a session and a data folder with ``task_labels`` and
``rid_vectors``, works on one task (default: the task with the most label
rows) and returns a DataFrame. Results of fitted models are checked by laws in
the tests (optimality, ranges, determinism, held-out AUC) rather than by SQL;
the exact nearest-neighbour jobs also have DuckDB SQL.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.vectors import as_doubles
from panelkit.operators import labels as L
from panelkit.operators import models as Mo
from panelkit.operators import neighbors as N
from panelkit.operators import selection as S
from panelkit.operators import tuning as T
from panelkit.operators import vectors as V
from panelkit.operators.metrics import FAMILIES, best_classifier
from panelkit.operators.segments import segment_vectors
from panelkit.operators.splits import split_train_val_test
from panelkit.plans.model_inputs import DEFAULT_TASK_SQL, JOINED_SQL, LATEST_VECTOR_PER_RID_SQL, joined_rows
from panelkit.session import path_exists, scratch_path
from panelkit.sources import sinks
from panelkit.sources.tables import largest_task, read_label_matrix, read_rid_vectors, read_task_labels

# Parameters of the single-fit jobs, each inside its family's search space.
FOREST_PARAMS = dict(n_estimators=100, max_depth=12, min_samples_split=2, min_samples_leaf=1, max_features="sqrt")
BOOSTING_PARAMS = dict(n_estimators=60, learning_rate=0.1, max_depth=3, min_samples_split=2, min_samples_leaf=1,
                       subsample=0.8, max_features="sqrt")
TASKS_AT_ONCE = 3
REGULARIZED_PARAMS = dict(n_estimators=40, learning_rate=0.1, max_depth=3, subsample=0.8, colsample_bytree=0.8,
                          reg_alpha=0.01, reg_lambda=1.0)


def _task(spark: SparkSession, data_dir: str, evkey: str | None) -> str:
    return evkey or largest_task(read_label_matrix(spark, data_dir))


def model_rows(rows: DataFrame) -> DataFrame:
    """Joined rows with ``x`` (elements as doubles), for fitting and scoring."""
    return rows.withColumn("x", as_doubles("bottleneck")).drop("bottleneck")


_LABEL_LAYOUTS: dict[tuple, str] = {}


def task_partitioned_labels(spark: SparkSession, data_dir: str) -> str:
    """The label matrix laid out as ``evkey2=<task>`` folders, once per application and content."""
    labels = read_label_matrix(spark, data_dir)
    content = labels.agg(F.count("*"), F.sum(F.xxhash64("rid", "evkey", "label").cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, data_dir, *content)
    if key not in _LABEL_LAYOUTS:
        root = scratch_path(spark, "label_matrix")
        L.partition_label_matrix(labels, root)
        _LABEL_LAYOUTS[key] = root
    return _LABEL_LAYOUTS[key]


def task_rows(spark: SparkSession, data_dir: str, evkey: str | None = None) -> DataFrame:
    """One task's model input rows, reading only that task's label folder."""
    task = _task(spark, data_dir, evkey)
    labels = read_task_labels(spark, task_partitioned_labels(spark, data_dir), task)
    return L.join_vectors_labels(read_rid_vectors(spark, data_dir), labels, task)


def train_test(spark: SparkSession, data_dir: str, evkey: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Prepared train and test rows of the seeded 70/15/15 split."""
    split = T.prepare(split_train_val_test(model_rows(task_rows(spark, data_dir, evkey))))
    return split.where(F.col("split") == "train").drop("split"), split.where(F.col("split") == "test").drop("split")


def _scored(model: Mo.Scorer, test: DataFrame) -> DataFrame:
    return model.score(test).select("rid", "label", "probability", "prediction")


def fit_logistic_regression(spark: SparkSession, data_dir: str, evkey: str | None = None, C: float = 1.0, penalty: str = "l2") -> DataFrame:
    """Weights of a penalised logistic regression on one task's rows: term -1 is the intercept."""
    rows = T.prepare(model_rows(joined_rows(spark, data_dir, evkey)))
    model = Mo.fit_logistic_regression(rows, C=C, penalty=penalty)
    return spark.createDataFrame(Mo.logistic_weights(model), "term int, weight double")


def fit_random_forest(spark: SparkSession, data_dir: str, evkey: str | None = None) -> DataFrame:
    """A random forest fitted on the train split, scoring the test split."""
    train, test = train_test(spark, data_dir, evkey)
    return _scored(Mo.fit_trees("RandomForest", train, FOREST_PARAMS), test)


def fit_gradient_boosting(spark: SparkSession, data_dir: str, evkey: str | None = None) -> DataFrame:
    """Log-loss gradient-boosted trees fitted on the train split, scoring the test split."""
    train, test = train_test(spark, data_dir, evkey)
    return _scored(Mo.fit_trees("GradientBoosting", train, BOOSTING_PARAMS), test)


def fit_regularized_boosting(spark: SparkSession, data_dir: str, evkey: str | None = None) -> DataFrame:
    """Second-order boosting with L1/L2 leaf penalties, scoring the test split."""
    train, test = train_test(spark, data_dir, evkey)
    return _scored(Mo.fit_trees("XGBoost", train, REGULARIZED_PARAMS), test)


# ---------------------------------------------------------------- nearest neighbours

def _unlabelled(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    """Current vectors of rids that have no row of the task."""
    labels = read_label_matrix(spark, data_dir).where((F.col("evkey") == task) & F.col("rid").isNotNull())
    latest = V.latest_vectors(read_rid_vectors(spark, data_dir))
    return latest.join(labels.select("rid").distinct(), "rid", "left_anti")


def _knn(spark: SparkSession, data_dir: str, evkey: str | None, k: int, weights: str, p: int, exact: bool) -> DataFrame:
    task = _task(spark, data_dir, evkey)
    rows = joined_rows(spark, data_dir, task)
    train = rows.select(F.col("rid").alias("t_rid"), F.col("label").alias("t_label"), as_doubles("bottleneck").alias("t_x"))
    queries = _unlabelled(spark, data_dir, task).select(
        F.col("rid").alias("q_id"), as_doubles("bottleneck").alias("q_x"), F.lit(None).cast("bigint").alias("q_excl")
    )
    voted = N.vote(N.nearest(train, queries, k, p, exact=exact), weights)
    return voted.select(F.col("q_id").alias("rid"), "probability", "prediction")


KNN_PREDICT_SQL = f"""WITH t AS ({JOINED_SQL}),
q AS (SELECT rid, bottleneck FROM ({LATEST_VECTOR_PER_RID_SQL})
      WHERE rid NOT IN (SELECT rid FROM task_labels WHERE evkey = {DEFAULT_TASK_SQL} AND rid IS NOT NULL)),
d AS (SELECT q.rid AS qrid, t.rid AS trid, t.label,
             list_distance(CAST(q.bottleneck AS DOUBLE[]), CAST(t.bottleneck AS DOUBLE[])) AS dist FROM q, t),
r AS (SELECT *, row_number() OVER (PARTITION BY qrid ORDER BY dist, trid, label) AS rn FROM d)
SELECT qrid AS rid, avg(label) AS probability, CASE WHEN avg(label) > 0.5 THEN 1 ELSE 0 END AS prediction
FROM r WHERE rn <= 5 GROUP BY qrid"""


def knn_predict(spark: SparkSession, data_dir: str, evkey: str | None = None, k: int = 5, weights: str = "uniform", p: int = 2) -> DataFrame:
    """Exact k-nearest-neighbour vote for every unlabelled rid of a task."""
    return _knn(spark, data_dir, evkey, k, weights, p, exact=True)


def approx_knn_predict(spark: SparkSession, data_dir: str, evkey: str | None = None, k: int = 5, weights: str = "uniform", p: int = 2) -> DataFrame:
    """Nearest-neighbour vote searching only the nearest cells (approximate, faster)."""
    return _knn(spark, data_dir, evkey, k, weights, p, exact=False)


KNN_LOO_ACCURACY_BY_K_SQL = f"""WITH t AS (SELECT row_number() OVER () AS id, * FROM ({JOINED_SQL})),
d AS (SELECT a.id, a.label AS alabel, b.rid AS brid, b.label AS blabel,
             list_distance(CAST(a.bottleneck AS DOUBLE[]), CAST(b.bottleneck AS DOUBLE[])) AS dist
      FROM t a JOIN t b ON a.rid <> b.rid),
r AS (SELECT id, alabel, blabel, row_number() OVER (PARTITION BY id ORDER BY dist, brid, blabel) AS rn FROM d),
c AS (SELECT id, alabel, rn, sum(blabel) OVER (PARTITION BY id ORDER BY rn) AS cum, count(*) OVER (PARTITION BY id) AS m
      FROM r WHERE rn <= 50),
ks AS (SELECT unnest(generate_series(1, 50)) AS k)
SELECT CAST(k AS INTEGER) AS k, avg(CASE WHEN (2 * c.cum > least(ks.k, c.m)) = (c.alabel = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ks JOIN c ON c.rn = least(ks.k, c.m) GROUP BY k"""


def knn_loo_accuracy_by_k(spark: SparkSession, data_dir: str, evkey: str | None = None) -> DataFrame:
    """Leave-one-out accuracy of uniform voting for k = 1..50."""
    rows = joined_rows(spark, data_dir, evkey).select("rid", "label", "computed_at", as_doubles("bottleneck").alias("x"))
    return N.loo_accuracy_by_k(rows, 50, 2)


# ---------------------------------------------------------------- tuning and comparison

def tune_classifier(spark: SparkSession, data_dir: str, evkey: str | None = None, family: str = "RandomForest",
                    trials: int = 10, folds: int = 3, seed: int = 42) -> DataFrame:
    """Random search over a family's space scored by 3-fold accuracy on the train split."""
    train, _ = train_test(spark, data_dir, evkey)
    _, table = T.tune_classifier(train, family, None, trials, folds, seed)
    return table


def tune_and_report(spark: SparkSession, data_dir: str, evkey: str | None = None, family: str = "KNeighbors",
                    trials: int = 10, folds: int = 3, seed: int = 42) -> DataFrame:
    """Tune a family, refit on all train rows and report its test metrics."""
    train, test = train_test(spark, data_dir, evkey)
    return T.tune_and_report(train, test, family, Mo.param_space(family), folds, trials, seed)


def tune_supplied_classifier(spark: SparkSession, data_dir: str, evkey: str | None = None, supplied: Mo.Supplied | None = None,
                             trials: int = 10, folds: int = 3, seed: int = 42) -> DataFrame:
    """Tune a classifier of the caller's with its own search space and report its test metrics.

    Without one, a single decision tree shows how it is done.
    """
    supplied = supplied or Mo.Supplied(DecisionTreeClassifier(), {"maxDepth": ("int", 1, 10), "minInstancesPerNode": ("int", 1, 10), "impurity": ("cat", ["gini", "entropy"])})
    train, test = train_test(spark, data_dir, evkey)
    return T.tune_and_report(train, test, supplied, None, folds, trials, seed)


def _selected(train: DataFrame, test: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """Keep the k best ANOVA features of the train rows, in both splits."""
    scores = S.anova_f_scores(train.withColumn("evkey", F.lit("task")).withColumnRenamed("x", "xs"), column="xs")
    indices = S.selected_indices(S.select_k_best(scores, k))

    def project(df: DataFrame) -> DataFrame:
        return T.prepare(S.project_features(df, indices, "x", "x"))

    return project(train), project(test)


def compare_task(spark: SparkSession, data_dir: str, out_dir: str, evkey: str | None = None, feature_selection: bool = False,
                 trials: int = 10, folds: int = 3, seed: int = 42) -> tuple[DataFrame, dict]:
    train, test = train_test(spark, data_dir, evkey)
    if feature_selection:
        train, test = _selected(train, test)
    return T.compare_classifiers(train, test, out_dir, None, trials, folds, seed)


def compare_classifiers(spark: SparkSession, data_dir: str, evkey: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The whole training job for one task: five families tuned, refitted and reported."""
    report, _ = compare_task(spark, data_dir, out_dir or scratch_path(spark, "comparison"), evkey)
    return report


def compare_classifiers_with_selection(spark: SparkSession, data_dir: str, evkey: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The training job on the ten best ANOVA features of the train rows."""
    report, _ = compare_task(spark, data_dir, out_dir or scratch_path(spark, "comparison_selected"), evkey, True)
    return report


def compare_classifiers_all_tasks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The comparison for every task with both labels among its joined rows."""
    out = out_dir or scratch_path(spark, "comparison_all")
    joined = L.join_vectors_labels(read_rid_vectors(spark, data_dir), read_label_matrix(spark, data_dir))
    tasks = [r["evkey"] for r in joined.groupBy("evkey").agg(F.countDistinct("label").alias("c")).where("c = 2").orderBy("evkey").collect()]

    def one(task: str) -> DataFrame:
        task_dir = f"{out}/evkey2={task}"
        if path_exists(spark, f"{out}/best/evkey2={task}/_SUCCESS"):
            report = spark.read.schema(T.REPORT_SCHEMA).option("header", "true").csv([f"{task_dir}/{f}" for f in FAMILIES])
        else:
            report, _ = compare_task(spark, data_dir, task_dir, task)
            sinks.write_report(best_classifier(report), f"{out}/best/evkey2={task}")
        return report.select(F.lit(task).alias("evkey"), "*")

    task_partitioned_labels(spark, data_dir)
    # Tasks are independent; a few run at once so small fits keep the cluster busy.
    with ThreadPoolExecutor(max_workers=TASKS_AT_ONCE) as pool:
        parts = list(pool.map(one, tasks))
    if not parts:
        return spark.createDataFrame([], "evkey string, " + T.REPORT_SCHEMA)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def score_audience(spark: SparkSession, data_dir: str, evkey: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score every rid's current vector with the task's best tuned model.

    Scores go to ``<out_dir>/evkey2=<evkey>``. A run that finds the reports of an earlier
    one tunes only the best family again, with the same seed.
    """
    task = _task(spark, data_dir, evkey)
    out = out_dir or scratch_path(spark, "audience")
    report, models = compare_task(spark, data_dir, f"{out}/_comparison/evkey2={task}", task)
    best = best_classifier(report).collect()[0]["classifier"]
    model = models.get(best) or T.tune_classifier(train_test(spark, data_dir, task)[0], best)[0]
    latest = V.latest_vectors(read_rid_vectors(spark, data_dir))
    rows = T.prepare(latest.select("rid", "computed_at", as_doubles("bottleneck").alias("x")))
    scores = model.score(rows).select("rid", "probability", "prediction")
    sinks.write_parquet(scores, f"{out}/evkey2={task}")
    return spark.read.parquet(f"{out}/evkey2={task}")


def vector_segments(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Ten segments of nearby current vectors (a k-means fixed point)."""
    latest = V.latest_vectors(read_rid_vectors(spark, data_dir))
    return segment_vectors(latest, k, seed)

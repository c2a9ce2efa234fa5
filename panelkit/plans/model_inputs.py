"""Jobs over the label matrix and the embedding vectors: validation, current
state, joins, splits, feature selection and stand-in metrics.

Each job takes a session and a data folder with ``task_labels`` and
``rid_vectors``. Jobs about one task default to the task with the most label
rows. The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import current as C
from panelkit.operators import labels as L
from panelkit.operators import metrics as M
from panelkit.operators import selection as S
from panelkit.operators import splits as P
from panelkit.operators import vectors as V
from panelkit.operators.boosting import first_splits
from panelkit.session import scratch_path
from panelkit.sources.tables import largest_task, read_label_matrix, read_rid_vectors, read_task_labels

# DuckDB fragments: a valid vector, the default task, and the joined model input.
VALID_SQL = (
    "bottleneck IS NOT NULL AND len(bottleneck) = 512 AND list_bool_and(list_transform(bottleneck, lambda x: isfinite(x)))"
)
DEFAULT_TASK_SQL = "(SELECT evkey FROM task_labels GROUP BY evkey ORDER BY count(*) DESC, evkey LIMIT 1)"
JOINED_ALL_SQL = f"""SELECT l.evkey, l.rid, l.label, v.bottleneck, v.computed_at
FROM task_labels l JOIN (SELECT rid, bottleneck, computed_at FROM rid_vectors WHERE {VALID_SQL}) v USING (rid)
WHERE l.rid IS NOT NULL AND l.label IS NOT NULL"""
JOINED_SQL = f"SELECT rid, label, bottleneck, computed_at FROM ({JOINED_ALL_SQL}) WHERE evkey = {DEFAULT_TASK_SQL}"


def _task(spark: SparkSession, data_dir: str, evkey: str | None) -> str:
    return evkey or largest_task(read_label_matrix(spark, data_dir))


def joined_rows(spark: SparkSession, data_dir: str, evkey: str | None = None) -> DataFrame:
    """The model input rows of one task (default: the task with the most rows)."""
    labels = read_label_matrix(spark, data_dir)
    return L.join_vectors_labels(read_rid_vectors(spark, data_dir), labels, _task(spark, data_dir, evkey))


# ---------------------------------------------------------------- vectors

READ_VECTORS_SQL = "SELECT rid, bottleneck FROM rid_vectors"


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedding vectors with their record ids, unchanged."""
    return read_rid_vectors(spark, data_dir).select("rid", "bottleneck")


VALIDATE_VECTORS_SQL = """SELECT rid, computed_at,
  CASE WHEN bottleneck IS NULL THEN 'null_vector' WHEN len(bottleneck) <> 512 THEN 'wrong_length' ELSE 'non_finite' END AS reason,
  CAST(len(bottleneck) AS INTEGER) AS length
FROM (SELECT DISTINCT ON (rid, computed_at) * FROM rid_vectors)
WHERE NOT coalesce(bottleneck IS NOT NULL AND len(bottleneck) = 512
                   AND list_bool_and(list_transform(bottleneck, lambda x: isfinite(x))), FALSE)"""


def validate_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vectors that cannot be model input; their rows are written to a quarantine table."""
    out = out_dir or scratch_path(spark, "vector_quarantine")
    return V.validate_vectors(read_rid_vectors(spark, data_dir), quarantine_path=out)


LATEST_VECTOR_PER_RID_SQL = f"""SELECT rid, bottleneck, computed_at, model_version FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY computed_at DESC) AS rn FROM rid_vectors WHERE {VALID_SQL})
WHERE rn = 1"""


def latest_vector_per_rid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the most recently computed valid vector of every rid into a table keyed by rid."""
    table = C.VersionedTable(spark, out_dir or scratch_path(spark, "current_vectors"))
    return C.merge_into_table(table, V.latest_vectors(read_rid_vectors(spark, data_dir)), ["rid"], ["computed_at"])


EXPAND_VECTOR_FEATURES_SQL = f"""SELECT rid, computed_at, CAST(p - 1 AS INTEGER) AS feature, CAST(bottleneck[p] AS DOUBLE) AS value
FROM (SELECT DISTINCT ON (rid, computed_at) * FROM rid_vectors WHERE {VALID_SQL}), generate_series(1, 512) t(p)"""


def expand_vector_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numbered feature value per element of every distinct valid vector."""
    return V.expand_features(read_rid_vectors(spark, data_dir))


VECTOR_FEATURE_STATS_SQL = f"""WITH x AS (
  SELECT CAST(p - 1 AS INTEGER) AS feature, CAST(bottleneck[p] AS DOUBLE) AS v
  FROM ({LATEST_VECTOR_PER_RID_SQL}), generate_series(1, 512) t(p))
SELECT feature, count(*) AS n, avg(v) AS mean, stddev_pop(v) AS stddev, min(v) AS min, max(v) AS max
FROM x GROUP BY feature"""


def vector_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: count, mean, population standard deviation, min and max of the current vectors."""
    return V.feature_stats(V.latest_vectors(read_rid_vectors(spark, data_dir)))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of every feature of the current vectors."""
    return V.feature_quantiles(V.latest_vectors(read_rid_vectors(spark, data_dir)))


# ---------------------------------------------------------------- labels

LABEL_CONFLICTS_SQL = """SELECT evkey, rid, count(*) FILTER (WHERE label = 0) AS zeros, count(*) FILTER (WHERE label = 1) AS ones
FROM task_labels WHERE rid IS NOT NULL AND label IS NOT NULL GROUP BY evkey, rid
HAVING count(*) FILTER (WHERE label = 0) > 0 AND count(*) FILTER (WHERE label = 1) > 0"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids carrying both labels within one task."""
    return L.label_conflicts(read_label_matrix(spark, data_dir))


TASK_LABEL_SUMMARY_SQL = f"""WITH r AS (SELECT evkey, count(*) AS label_rows, count(*) FILTER (WHERE rid IS NULL) AS null_rids,
              count(*) FILTER (WHERE label IS NULL) AS null_labels FROM task_labels GROUP BY evkey),
k AS (SELECT evkey, rid, bool_or(label = 1) AS pos, bool_or(label = 0) AS neg FROM task_labels
      WHERE rid IS NOT NULL AND label IS NOT NULL GROUP BY evkey, rid),
v AS (SELECT DISTINCT rid FROM rid_vectors WHERE {VALID_SQL}),
s AS (SELECT evkey, count(*) AS rids, count(*) FILTER (WHERE pos) AS positive_rids,
             count(*) FILTER (WHERE pos AND neg) AS conflicting_rids,
             count(*) FILTER (WHERE rid IN (SELECT rid FROM v)) AS rids_with_vector FROM k GROUP BY evkey)
SELECT evkey, label_rows, null_rids, null_labels, coalesce(rids, 0) AS rids, coalesce(positive_rids, 0) AS positive_rids,
  coalesce(conflicting_rids, 0) AS conflicting_rids, coalesce(rids_with_vector, 0) AS rids_with_vector
FROM r LEFT JOIN s USING (evkey)"""


def task_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task: label rows, missing values, positives, conflicts and vector coverage."""
    return L.task_label_summary(read_label_matrix(spark, data_dir), read_rid_vectors(spark, data_dir))


PARTITION_LABEL_MATRIX_SQL = "SELECT evkey, count(*) AS rows FROM task_labels GROUP BY evkey"


def partition_label_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the label matrix as one folder per task; rows written per task."""
    return L.partition_label_matrix(read_label_matrix(spark, data_dir), out_dir or scratch_path(spark, "label_matrix"))


READ_TASK_LABELS_SQL = f"SELECT rid, evkey, label FROM task_labels WHERE evkey = {DEFAULT_TASK_SQL}"


def read_task_labels_job(spark: SparkSession, data_dir: str, evkey: str | None = None) -> DataFrame:
    """Lay the label matrix out by task, then read back only one task's folder."""
    root = scratch_path(spark, "label_matrix")
    labels = read_label_matrix(spark, data_dir)
    L.partition_label_matrix(labels, root)
    return read_task_labels(spark, root, _task(spark, data_dir, evkey))


JOIN_VECTORS_LABELS_SQL = JOINED_SQL


def join_vectors_labels(spark: SparkSession, data_dir: str, evkey: str | None = None) -> DataFrame:
    """One task's labels joined to the valid vectors of their rids."""
    return joined_rows(spark, data_dir, evkey)


# ---------------------------------------------------------------- splits and selection

def _hash_order(extra: str = "") -> str:
    return f"md5('42:' || CAST(rid AS VARCHAR) || ':' || CAST(epoch_us(computed_at) AS VARCHAR)), rid, computed_at{extra}"


SPLIT_TRAIN_VAL_TEST_SQL = f"""WITH r AS (
  SELECT rid, label, computed_at, row_number() OVER (ORDER BY {_hash_order(', label')}) - 1 AS r,
         count(*) OVER () AS n FROM ({JOINED_SQL}))
SELECT rid, label, computed_at,
  CASE WHEN r < n - ceil(round(0.3 * n, 9)) THEN 'train'
       WHEN r < n - ceil(ceil(round(0.3 * n, 9)) / 2) THEN 'validation' ELSE 'test' END AS split
FROM r"""


def split_train_val_test(spark: SparkSession, data_dir: str, evkey: str | None = None) -> DataFrame:
    """Seeded exact 70/15/15 split of one task's rows."""
    return P.split_train_val_test(joined_rows(spark, data_dir, evkey)).select("rid", "label", "computed_at", "split")


STRATIFIED_FOLDS_SQL = f"""SELECT rid, label, computed_at,
  CAST(ntile(3) OVER (PARTITION BY label ORDER BY {_hash_order()}) - 1 AS INTEGER) AS fold
FROM ({JOINED_SQL})"""


def stratified_folds(spark: SparkSession, data_dir: str, evkey: str | None = None) -> DataFrame:
    """Class-balanced three-fold assignment of one task's rows."""
    return P.stratified_folds(joined_rows(spark, data_dir, evkey)).select("rid", "label", "computed_at", "fold")


ANOVA_F_SCORES_SQL = f"""WITH x AS (
  SELECT evkey, label, p - 1 AS feature, CAST(bottleneck[p] AS DOUBLE) AS x FROM ({JOINED_ALL_SQL}), generate_series(1, 512) t(p)),
g AS (SELECT evkey, feature, label, count(*) AS n_l, avg(x) AS m, var_pop(x) * count(*) AS ssw FROM x GROUP BY evkey, feature, label),
t AS (SELECT evkey, feature, sum(n_l) AS n, count(*) AS c, sum(n_l * m) / sum(n_l) AS grand, sum(ssw) AS ssw,
             max(m) = min(m) AS same FROM g GROUP BY evkey, feature),
s AS (SELECT t.evkey, t.feature, t.n, t.c, t.ssw, CASE WHEN t.same THEN 0.0 ELSE sum(g.n_l * (g.m - t.grand) ^ 2) END AS ssb
      FROM t JOIN g USING (evkey, feature) GROUP BY t.evkey, t.feature, t.n, t.c, t.ssw, t.same)
SELECT evkey, CAST(feature AS INTEGER) AS feature,
  CASE WHEN c < 2 OR n <= c THEN NULL WHEN ssb = 0 AND ssw = 0 THEN NULL WHEN ssw = 0 THEN 'inf'::DOUBLE
       ELSE (ssb / (c - 1)) / (ssw / (n - c)) END AS f_score
FROM s"""


def _all_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.join_vectors_labels(read_rid_vectors(spark, data_dir), read_label_matrix(spark, data_dir))


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """ANOVA F of every feature against the label, per task."""
    return S.anova_f_scores(_all_joined(spark, data_dir))


SELECT_K_BEST_FEATURES_SQL = f"""SELECT evkey, rank, feature, f_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY evkey ORDER BY f_score DESC NULLS LAST, feature DESC) AS INTEGER) AS rank
  FROM ({ANOVA_F_SCORES_SQL})) WHERE rank <= 10"""


def select_k_best_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten features with the highest F score, per task."""
    return S.select_k_best(S.anova_f_scores(_all_joined(spark, data_dir)), k)


PROJECT_SELECTED_FEATURES_SQL = f"""WITH b AS (SELECT list(feature ORDER BY feature) AS idx FROM ({SELECT_K_BEST_FEATURES_SQL})
                WHERE evkey = {DEFAULT_TASK_SQL})
SELECT rid, label, computed_at, list_transform(idx, lambda i: CAST(bottleneck[i + 1] AS DOUBLE)) AS features
FROM ({JOINED_SQL}), b"""


def project_selected_features(spark: SparkSession, data_dir: str, evkey: str | None = None, k: int = 10) -> DataFrame:
    """One task's rows reduced to its selected features, in feature order."""
    task = _task(spark, data_dir, evkey)
    rows = joined_rows(spark, data_dir, task)
    scores = S.anova_f_scores(rows.withColumn("evkey", F.lit(task)))
    indices = S.selected_indices(S.select_k_best(scores, k))
    return S.project_features(rows, indices).select("rid", "label", "computed_at", "features")


# ---------------------------------------------------------------- stand-in metrics

def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based predictions used to check the metrics: the sign of the first element."""
    first = F.col("bottleneck")[0].cast("double")
    return _all_joined(spark, data_dir).select(
        "evkey", "label", F.when(first > 0, 1).otherwise(0).alias("prediction"), first.alias("score")
    )


_STAND_IN_SQL = f"""SELECT evkey, label, CASE WHEN bottleneck[1] > 0 THEN 1 ELSE 0 END AS pred,
  CAST(bottleneck[1] AS DOUBLE) AS score FROM ({JOINED_ALL_SQL})"""

CLASSIFICATION_REPORT_SQL = f"""WITH p AS ({_STAND_IN_SQL}),
c AS (SELECT evkey, count(*) FILTER (WHERE label = 0 AND pred = 0) AS n00, count(*) FILTER (WHERE label = 0 AND pred = 1) AS n01,
             count(*) FILTER (WHERE label = 1 AND pred = 0) AS n10, count(*) FILTER (WHERE label = 1 AND pred = 1) AS n11
      FROM p GROUP BY evkey),
cls AS (SELECT evkey, '0' AS scope, n00 AS tp, n00 + n01 AS actual, n00 + n10 AS predicted, n00 + n01 + n10 + n11 AS total FROM c
        UNION ALL SELECT evkey, '1', n11, n10 + n11, n01 + n11, n00 + n01 + n10 + n11 FROM c),
m AS (SELECT evkey, scope, total, actual, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS pr,
             CASE WHEN actual = 0 THEN 0.0 ELSE tp / actual END AS rc FROM cls WHERE actual + predicted > 0),
f AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM m)
SELECT evkey, scope, 'precision' AS metric, pr AS value FROM f
UNION ALL SELECT evkey, scope, 'recall', rc FROM f
UNION ALL SELECT evkey, scope, 'f1-score', f1 FROM f
UNION ALL SELECT evkey, scope, 'support', CAST(actual AS DOUBLE) FROM f
UNION ALL SELECT evkey, 'macro avg', 'precision', avg(pr) FROM f GROUP BY evkey
UNION ALL SELECT evkey, 'macro avg', 'recall', avg(rc) FROM f GROUP BY evkey
UNION ALL SELECT evkey, 'macro avg', 'f1-score', avg(f1) FROM f GROUP BY evkey
UNION ALL SELECT evkey, 'macro avg', 'support', CAST(max(total) AS DOUBLE) FROM f GROUP BY evkey
UNION ALL SELECT evkey, 'weighted avg', 'precision', sum(pr * actual) / max(total) FROM f GROUP BY evkey
UNION ALL SELECT evkey, 'weighted avg', 'recall', sum(rc * actual) / max(total) FROM f GROUP BY evkey
UNION ALL SELECT evkey, 'weighted avg', 'f1-score', sum(f1 * actual) / max(total) FROM f GROUP BY evkey
UNION ALL SELECT evkey, 'weighted avg', 'support', CAST(max(total) AS DOUBLE) FROM f GROUP BY evkey
UNION ALL SELECT evkey, 'overall', 'accuracy', (n00 + n11) / (n00 + n01 + n10 + n11) FROM c"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1, support and accuracy per task."""
    return M.classification_report(_stand_in(spark, data_dir), ["evkey"])


ROC_AUC_SQL = f"""WITH p AS ({_STAND_IN_SQL}),
u AS (SELECT evkey, 'auc_roc' AS metric, CAST(pred AS DOUBLE) AS s, label FROM p
      UNION ALL SELECT evkey, 'auc_roc_probability', score, label FROM p),
d AS (SELECT evkey, metric, s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM u GROUP BY evkey, metric, s),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY evkey, metric ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM d)
SELECT evkey, metric, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
  ELSE sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS value
FROM r GROUP BY evkey, metric"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per task from the hard predictions and from the scores."""
    preds = _stand_in(spark, data_dir)
    hard = M.roc_auc(preds, "prediction", ["evkey"]).select("evkey", F.lit("auc_roc").alias("metric"), F.col("auc").alias("value"))
    soft = M.roc_auc(preds, "score", ["evkey"]).select("evkey", F.lit("auc_roc_probability").alias("metric"), F.col("auc").alias("value"))
    return hard.unionByName(soft)


BOOSTING_FIRST_SPLIT_SQL = f"""WITH x AS (
  SELECT p - 1 AS feature, CAST(bottleneck[p] AS DOUBLE) AS v, 0.5 - label AS g FROM ({JOINED_SQL}), generate_series(1, 512) t(p)),
d AS (SELECT feature, v, count(*) AS cnt, sum(g) AS gs FROM x GROUP BY feature, v),
c AS (SELECT feature, v,
        coalesce(sum(cnt) OVER w, 0) AS nl, coalesce(sum(gs) OVER w, 0) AS gl,
        sum(cnt) OVER (PARTITION BY feature) AS n, sum(gs) OVER (PARTITION BY feature) AS gt,
        min(v) OVER (PARTITION BY feature) AS vmin
      FROM d WINDOW w AS (PARTITION BY feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s AS (SELECT feature, v AS threshold,
        (gl * gl / (0.25 * nl + 1.0) + (gt - gl) * (gt - gl) / (0.25 * (n - nl) + 1.0) - gt * gt / (0.25 * n + 1.0)) / 2.0 AS gain
      FROM c WHERE v > vmin AND 0.25 * nl >= 1.0 AND 0.25 * (n - nl) >= 1.0)
SELECT CAST(feature AS INTEGER) AS feature, threshold, gain FROM (
  SELECT *, row_number() OVER (PARTITION BY feature ORDER BY gain DESC, threshold) AS rn FROM s WHERE gain > 0)
WHERE rn = 1"""


def boosting_first_split(spark: SparkSession, data_dir: str, evkey: str | None = None) -> DataFrame:
    """Best first split of every feature for regularised boosting (lambda 1, alpha 0)."""
    return first_splits(joined_rows(spark, data_dir, evkey), reg_lambda=1.0, reg_alpha=0.0)

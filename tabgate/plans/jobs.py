"""The life-cycle jobs: ingest, validate, features, train, evaluate, register.

Each job reads its inputs, writes its outputs as tables into a run folder
and returns its report as a one-row DataFrame. The run folder defaults to a
fresh folder under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is shared storage. Fitted state -- statistics,
vocabularies, coefficients -- is small and stored as tables; row-level data
never passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.operators import metrics as M
from tabgate.operators import profiling as P
from tabgate.operators import quality as Q
from tabgate.functions.text import normalize_label, quote
from tabgate.operators.cleaning import (clean_features, clean_labels, is_index_column, numeric_columns, resolve_target,
                                        string_columns)
from tabgate.operators.features import Preprocessor, fit_preprocessor
from tabgate.operators.model import LogisticModel, fit_logistic, score
from tabgate.operators.split import stratified_split
from tabgate.plans.common import CLEANED_FEATURES_SQL, cleaned_features, cleaned_labels, join_records
from tabgate.plans.monitoring import retrain_decision
from tabgate.session import fresh_dir, saved_table, work_root
from tabgate.sources.csv import require_files, with_types
from tabgate.sources.csv_records import ROW, read_records, scan
from tabgate.sources.runs import new_run_id, publish_run
from tabgate.sources.tables import path_exists, read_table, table_path

REGISTERED_ARTIFACTS = ["baseline", "evaluation_metrics", "feature_metadata", "ingestion_report", "model",
                        "preprocessor", "training_metadata", "training_metrics", "validation_report"]


@dataclass(frozen=True)
class RunFolder:
    """Where one run's tables live, and the column that keys its feature and label rows."""

    root: str
    key: str = C.KEY

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def features(self) -> str:
        # The cleaned, untransformed feature rows are also the run's drift
        # baseline, so they are written once, where the baseline belongs.
        return self.path("baseline")

    @property
    def labels(self) -> str:
        return self.path("cleaned/labels")


def new_run_folder(spark: SparkSession) -> RunFolder:
    return RunFolder(fresh_dir(spark, "run"))


def _write_report(df: DataFrame, path: str) -> DataFrame:
    df.coalesce(1).write.mode("overwrite").json(path)
    return df


# ---- ingest --------------------------------------------------------------------

def ingest(spark: SparkSession, data_dir: str, run: RunFolder) -> DataFrame:
    """Clean the raw tables, write them to the run, and return the ingestion report.

    Fails before writing anything if either input table is missing.
    """
    for name in (C.FEATURES_TABLE, C.TARGETS_TABLE):
        if not path_exists(spark, table_path(data_dir, name)):
            raise FileNotFoundError(f"input table {name} is missing in {data_dir}")
    features = clean_features(read_table(spark, data_dir, C.FEATURES_TABLE))
    labels = clean_labels(read_table(spark, data_dir, C.TARGETS_TABLE))
    return _write_ingested(spark, features, labels, run)


def _write_ingested(spark: SparkSession, features: DataFrame, labels: DataFrame, run: RunFolder) -> DataFrame:
    """Write the cleaned tables and their report."""
    features.write.mode("overwrite").parquet(run.features)
    labels.write.mode("overwrite").parquet(run.labels)
    features = spark.read.parquet(run.features)
    labels = spark.read.parquet(run.labels)
    cols = [c for c in features.columns if c != run.key]
    nulls = P.null_profile(features, cols)
    null_map = nulls.where(F.col("nulls") > 0).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "nulls"))).alias("null_values_per_column"))
    dups = P.duplicate_rows(features, cols).select(F.col("rows"), F.col("duplicates").alias("duplicates_detected"))
    classes = labels.agg(F.array_sort(F.collect_set("label")).alias("target_classes"))
    report = (dups.withColumn("_j", F.lit(0)).join(null_map.withColumn("_j", F.lit(0)), "_j")
              .join(classes.withColumn("_j", F.lit(0)), "_j"))
    report = report.select(
        F.lit("success").alias("status"), F.col("rows").cast("long"), F.lit(len(cols)).alias("columns"),
        F.col("duplicates_detected").cast("long"),
        F.coalesce("null_values_per_column", F.create_map().cast("map<string,bigint>")).alias("null_values_per_column"),
        "target_classes", F.current_timestamp().alias("timestamp_utc"))
    return _write_report(report, run.path("ingestion_report"))


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the feature and label tables; the ingestion report."""
    run = new_run_folder(spark)
    report = ingest(spark, data_dir, run)
    return spark.read.json(run.path("ingestion_report"), schema=report.schema)


def ingest_exported_files(spark: SparkSession, features_path: str, labels_path: str, run: RunFolder) -> DataFrame:
    """Ingest a feature file and a label file that share no key; the ingestion report.

    The records of both CSV files are paired by position. ``run.key`` is the feature
    file's index column, or the record's number in the file, from 0, if there is none.
    Columns named in the preset get its kinds, all others are inferred. Labels that are
    missing stay as nulls. Fails before writing anything if a file is absent or if
    the numbers of records differ. Later stages can go on from ``run``.
    """
    require_files(spark, features_path, labels_path)
    files = [scan(spark, path) for path in (features_path, labels_path)]
    if files[0].count != files[1].count:
        raise ValueError(f"{files[0].count} feature records can't be paired with {files[1].count} labels")
    features, labels = (read_records(spark, f) for f in files)
    target = resolve_target(labels, key=ROW)
    pairs = saved_table(features.join(labels.select(ROW, F.col(quote(target)).alias("_label")), ROW), "record_pairs")

    index = [c for c in files[0].names if is_index_column(c)][:1]
    keyed = pairs.withColumn(run.key, F.col(quote(index[0])) if index else F.col(ROW).cast("string"))
    kept = [c for c in files[0].names if not is_index_column(c)]
    typed = with_types(keyed.select(run.key, *map(quote, kept)), strings=tuple(c for c in kept if c in C.CATEGORICAL_FEATURES))
    label = F.when(~F.col("_label").isin(*C.NA_TOKENS), normalize_label("_label"))
    return _write_ingested(spark, clean_features(typed, run.key), keyed.select(F.col(run.key).cast("bigint"), label.alias(C.LABEL)), run)


# ---- validate ------------------------------------------------------------------

def validate(spark: SparkSession, run: RunFolder, raise_on_failure: bool = True) -> DataFrame:
    """Profile the cleaned tables, apply the rules, write the full report, then gate."""
    features = spark.read.parquet(run.features)
    labels = spark.read.parquet(run.labels)
    cols = [c for c in features.columns if c != run.key]
    num, cat = numeric_columns(features, (run.key,)), string_columns(features, (run.key,))
    nulls = P.null_profile(features, cols).persist(StorageLevel.MEMORY_AND_DISK)
    dist = P.class_distribution(labels)
    parity = Q.row_count_parity(features, labels)
    findings = (parity.where("mismatch").select(F.lit("row_count_mismatch").alias("rule"),
                                                  F.lit("error").alias("severity"))
                .unionByName(Q.null_threshold_findings(nulls).select("rule", "severity"))
                .unionByName(Q.label_findings(dist).select("rule", "severity")))
    verdict = findings.agg(
        F.array_sort(F.collect_set(F.when(F.col("severity") == "error", F.col("rule")))).alias("errors"),
        F.array_sort(F.collect_set(F.when(F.col("severity") == "warning", F.col("rule")))).alias("warnings"))
    rules = C.DEFAULT_RULES
    score = F.greatest(F.lit(0), 100 - rules.warning_penalty * F.size("warnings")
                       - rules.error_penalty * F.size("errors")).cast("int")
    numeric_stats = P.numeric_summary(features, num).join(P.iqr_outliers(features, num).drop("ordinal"),
                                                          "column_name")
    cat_stats = P.categorical_stats(features, cat)
    one = F.lit(0).alias("_j")
    dups = P.duplicate_rows(features, cols).select(one, "rows", "duplicates")
    shares = dist.agg(F.min("share").alias("minority_share"),
                      F.map_from_entries(F.collect_list(F.struct("label", F.bround("share", 4))))
                      .alias("distribution"),
                      F.array_sort(F.collect_list("label")).alias("classes"),
                      F.try_divide(F.max("n").cast("double"), F.min("n")).alias("imbalance_ratio"),
                      (-F.sum(F.col("share") * F.ln("share"))).alias("entropy")).select(one, "*")
    detail = (nulls.where(F.col("null_pct") > 0)
              .agg(F.map_from_entries(F.collect_list(F.struct("column_name", "null_pct"))).alias("null_percentage"))
              .select(one, "null_percentage"))
    num_detail = numeric_stats.agg(F.collect_list(F.struct(
        "column_name", "min_value", "max_value", "mean_value", "outliers")).alias("numeric")).select(one, "numeric")
    cat_detail = cat_stats.agg(F.collect_list(F.struct(
        "column_name", "cardinality", "rare_count")).alias("categorical")).select(one, "categorical")
    types = {f.name: f.dataType.simpleString() for f in features.schema.fields}
    dtypes = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    report = (verdict.select(one, "*").join(dups, "_j").join(shares, "_j").join(detail, "_j")
              .join(num_detail, "_j").join(cat_detail, "_j")
              .select(F.when(F.size("errors") > 0, "failed").otherwise("success").alias("status"),
                      "errors", "warnings", score.alias("quality_score"), F.col("rows").cast("long"),
                      F.lit(len(cols)).alias("columns"), F.col("duplicates").cast("long"),
                      "minority_share", F.current_timestamp().alias("timestamp_utc"),
                      F.struct(F.col("rows").alias("rows"), F.lit(len(cols)).alias("columns"),
                               dtypes.alias("dtypes")).alias("structure"),
                      F.struct("null_percentage", "duplicates").alias("quality"),
                      F.struct("numeric", "categorical").alias("statistics"),
                      F.struct("distribution", "classes", "imbalance_ratio", "entropy").alias("target_analysis")))
    _write_report(report, run.path("validation_report"))
    nulls.unpersist()
    written = spark.read.json(run.path("validation_report"), schema=report.schema)
    summary = written.select("status", "errors", "warnings", "quality_score", "rows", "columns",
                             "duplicates", "minority_share", "timestamp_utc")
    if raise_on_failure:
        row = summary.first()
        if row.status == "failed":
            raise ValueError(f"validation failed: {row.errors}")
    return summary


def validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then profile, apply the quality rules and gate; the validation summary."""
    run = new_run_folder(spark)
    ingest(spark, data_dir, run)
    return validate(spark, run)


# ---- features ------------------------------------------------------------------

def build_features(spark: SparkSession, run: RunFolder) -> tuple[Preprocessor, DataFrame]:
    """Fit the preprocessor on all cleaned feature rows, save it, return it and the metadata."""
    features = spark.read.parquet(run.features)
    pre = fit_preprocessor(features, numeric_columns(features, (run.key,)), string_columns(features, (run.key,)))
    pre.save(spark, run.path("preprocessor"))
    meta = features.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(pre.input_columns)).alias("n_original_features"),
        F.lit(len(pre.numeric)).alias("n_numeric_features"),
        F.lit(len(pre.categorical)).alias("n_categorical_features"),
        F.lit(pre.n_features).alias("n_final_features"),
        F.lit("median+standard").alias("numeric_strategy"),
        F.lit("most_frequent+one_hot").alias("categorical_strategy"),
        F.current_timestamp().alias("timestamp_utc"))
    return pre, _write_report(meta, run.path("feature_metadata"))


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then fit and save the preprocessor; the feature metadata."""
    run = new_run_folder(spark)
    ingest(spark, data_dir, run)
    _, meta = build_features(spark, run)
    return spark.read.json(run.path("feature_metadata"), schema=meta.schema)


# ---- train ---------------------------------------------------------------------

def labelled(spark: SparkSession, run: RunFolder) -> DataFrame:
    labels = spark.read.parquet(run.labels).where(F.col("label").isNotNull())
    return join_records(spark.read.parquet(run.features), labels, run.key)


def train(spark: SparkSession, run: RunFolder, pre: Preprocessor,
          params: C.SplitParams = C.DEFAULT_SPLIT) -> tuple[LogisticModel, DataFrame]:
    """Split, fit the balanced model on the training rows, report validation metrics.

    The drift baseline (all cleaned feature rows) is the table ingest wrote;
    this saves the split, the model's coefficient table with the run's id, the
    metrics and the metadata.
    """
    if not path_exists(spark, run.path("baseline")):
        raise FileNotFoundError("the run has no cleaned feature table to train on")
    split = stratified_split(labelled(spark, run), "label", run.key, params.test_size, params.seed)
    split.write.parquet(run.path("split"))
    split = spark.read.parquet(run.path("split"))
    assigned = join_records(spark.read.parquet(run.features), split, run.key)
    model = fit_logistic(pre, assigned.where(F.col("split") == "train"))
    model.save(run.path("model"))
    spark.createDataFrame([(new_run_id()[0],)], "run_id string").coalesce(1).write.parquet(run.path("model_id"))
    val = score(pre, model, assigned.where(F.col("split") == "validation"))
    counts = M.with_ratios(M.confusion_counts(val))
    sizes = split.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                      F.count_if(F.col("split") == "validation").alias("n_validation"),
                      F.array_sort(F.collect_set("label")).alias("classes"))
    report = (sizes.withColumn("_j", F.lit(0)).join(counts.withColumn("_j", F.lit(0)), "_j")
              .select(F.lit("logistic_regression_balanced").alias("model_type"),
                      F.lit(params.test_size).alias("test_size"), F.lit(params.seed).alias("random_state"),
                      "n_train", "n_validation", "classes", "tn", "fp", "fn", "tp",
                      "accuracy", "precision", "recall", "f1_score"))
    report = saved_table(report.coalesce(1), "training_report")
    _write_report(report.select("accuracy", "precision", "recall", "f1_score", "tn", "fp", "fn", "tp"),
                  run.path("training_metrics"))
    _write_report(report.select("model_type", "test_size", "random_state", "n_train", "n_validation",
                                "classes", F.current_timestamp().alias("timestamp_utc")),
                  run.path("training_metadata"))
    return model, report


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, fit features, split and train; validation metrics and training metadata."""
    run = new_run_folder(spark)
    ingest(spark, data_dir, run)
    pre, _ = build_features(spark, run)
    _, report = train(spark, run, pre)
    return report


# ---- evaluate ------------------------------------------------------------------

def evaluate(spark: SparkSession, run: RunFolder, rows: DataFrame | None = None) -> DataFrame:
    """Score a labelled table with the run's saved preprocessor and model.

    ``rows`` defaults to every labelled row, training rows included.
    """
    pre = Preprocessor.load(spark, run.path("preprocessor"))
    model = LogisticModel.load(spark, run.path("model"))
    rows = labelled(spark, run) if rows is None else rows
    scored = score(pre, model, rows).select("label", "prediction", "p_positive")
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    counts = M.with_ratios(M.confusion_counts(scored))
    auc = M.roc_auc(scored, "p_positive", F.col("label") == C.POSITIVE_CLASS)
    report = (counts.withColumn("_j", F.lit(0)).join(auc.withColumn("_j", F.lit(0)), "_j")
              .select(F.col("n").alias("n_scored"), "tn", "fp", "fn", "tp", "accuracy", "precision", "recall",
                      "f1_score", "roc_auc", F.current_timestamp().alias("timestamp_utc")))
    _write_report(report, run.path("evaluation_metrics"))
    scored.unpersist()
    return spark.read.json(run.path("evaluation_metrics"), schema=report.schema)


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a run, then score every labelled row with its saved state; the evaluation report."""
    run = new_run_folder(spark)
    ingest(spark, data_dir, run)
    pre, _ = build_features(spark, run)
    train(spark, run, pre)
    return evaluate(spark, run)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a run, then evaluate on its validation rows only."""
    run = new_run_folder(spark)
    ingest(spark, data_dir, run)
    pre, _ = build_features(spark, run)
    train(spark, run, pre)
    split = spark.read.parquet(run.path("split")).where(F.col("split") == "validation").select(run.key)
    rows = join_records(labelled(spark, run), split, run.key)
    return evaluate(spark, run, rows).drop("timestamp_utc")


# ---- register and end to end ------------------------------------------------------

def registry_root(spark: SparkSession) -> str:
    return f"{work_root(spark)}/tabgate/registry"


def register(spark: SparkSession, run: RunFolder, registry: str | None = None) -> DataFrame:
    """Publish the run's artifacts under a new run id; nothing if one is missing."""
    return publish_run(spark, run.root, registry or registry_root(spark), REGISTERED_ARTIFACTS, model_id(spark, run))


def model_id(spark: SparkSession, run: RunFolder) -> str:
    """The run id that was saved with the model."""
    return spark.read.schema("run_id string").parquet(run.path("model_id")).first().run_id


def run_training(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """Ingest, validate (gate), features, train, evaluate and register, as one job."""
    run = new_run_folder(spark)
    ingest(spark, data_dir, run)
    summary = validate(spark, run, raise_on_failure=False).first()
    if summary.status == "failed":
        return spark.createDataFrame(
            [("failed_validation", summary.quality_score, None, None, None, None, None, None)],
            END_TO_END_SCHEMA)
    pre, _ = build_features(spark, run)
    _, train_report = train(spark, run, pre)
    t = train_report.first()
    e = evaluate(spark, run).first()
    m = register(spark, run, registry).first()
    return spark.createDataFrame(
        [("registered", summary.quality_score, t.n_train, t.n_validation, t.f1_score, e.roc_auc,
          m.run_id, list(m.registered_artifacts))], END_TO_END_SCHEMA)


END_TO_END_SCHEMA = ("status string, quality_score int, n_train bigint, n_validation bigint, "
                     "validation_f1 double, roc_auc double, run_id string, registered_artifacts array<string>")


def register_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage and publish the run, unless the quality gate fails; the manifest row."""
    run = new_run_folder(spark)
    ingest(spark, data_dir, run)
    validate(spark, run)
    pre, _ = build_features(spark, run)
    train(spark, run, pre)
    evaluate(spark, run)
    return register(spark, run)


def end_to_end_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw tables to a registered run, stopping after a failed validation."""
    return run_training(spark, data_dir)


# ---- snapshots, round trips and monitoring -------------------------------------------

def snapshot_baseline(spark: SparkSession, features: DataFrame, root: str, run_id: str) -> DataFrame:
    """Write cleaned, untransformed feature rows as the drift baseline of ``run_id``.

    The snapshot table is partitioned by run id and written with dynamic
    partition overwrite: writing a run again replaces only that run's
    partition, and other runs stay as they are. Returns the run's rows as read back.
    """
    (features.withColumn("run_id", F.lit(run_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(root))
    back = spark.read.parquet(root).where(F.col("run_id") == run_id)
    return back.select("run_id", C.KEY, *C.FEATURES)


def baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned feature row saved as a run's drift baseline and read back."""
    run_id, _ = new_run_id()
    return snapshot_baseline(spark, cleaned_features(spark, data_dir),
                             f"{fresh_dir(spark, 'baselines')}", run_id)


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the cleaned feature and label tables as Parquet and read the features back."""
    run = new_run_folder(spark)
    features_path = run.path("cleaned/features")
    cleaned_features(spark, data_dir).write.mode("overwrite").parquet(features_path)
    cleaned_labels(spark, data_dir).write.mode("overwrite").parquet(run.labels)
    return spark.read.parquet(features_path)


def monitor_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the whole log against the baseline; on drift retrain and register a run.

    A failed refit (for example a failed validation) raises.
    """
    decision = retrain_decision(spark, data_dir).first()
    n_baseline = cleaned_features(spark, data_dir).count()
    if decision.decision == "retrain":
        outcome = run_training(spark, data_dir).first()
        if outcome.status != "registered":
            raise RuntimeError(f"retraining failed: {outcome.status}")
    return spark.createDataFrame(
        [(decision.decision, list(decision.drifted_columns), n_baseline, decision.n_production)],
        "decision string, drifted_columns array<string>, n_baseline bigint, n_production bigint")


# The cleaned feature table that the round trip must give back unchanged.
PARQUET_ROUNDTRIP_SQL = CLEANED_FEATURES_SQL

"""Model comparison over published evaluation summaries.

Summaries stay in long form ``(task_key, model_name, error)``: the task by
model grid is completed once, relative errors and failure policies are
column expressions, and every statistic is a per-task window over the few
models of a task followed by a per-model aggregate. Bootstrap resampling
draws task indices from a seeded hash, turns them into per-resample weights
and applies them to per-task scores that do not depend on the resample.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backcast.functions.columns import INF, nan_to_null

log = logging.getLogger(__name__)

# Renamed summary columns: legacy name -> current name.
LEGACY_COLUMNS = {
    "num_rolling_windows": "num_windows",
    "rolling_step_size": "window_step_size",
    "cutoff": "initial_cutoff",
    "target_column": "target",
    "multiple_target_columns": "generate_univariate_targets_from",
}
# The columns that identify a task across summaries (num_windows, step size and name excluded).
TASK_KEY_COLUMNS = [
    "dataset_path", "dataset_config", "horizon", "initial_cutoff", "min_context_length",
    "max_context_length", "seasonality", "eval_metric", "extra_metrics", "quantile_levels",
    "id_column", "timestamp_column", "target", "generate_univariate_targets_from",
    "known_dynamic_columns", "past_dynamic_columns", "static_columns",
]
LOADED_COLUMNS = [
    "task_key", "task_name", "horizon", "num_windows", "window_step_size", "initial_cutoff",
    "seasonality", "eval_metric", "extra_metrics", "quantile_levels", "target", "model_name",
    "test_error", "training_time_s", "inference_time_s", "trained_on_this_dataset",
    "num_forecasts", "lib_version",
]
# Summaries older than this version are not comparable with newer ones.
LAST_BREAKING_VERSION = (0, 6, 0)
DEFAULT_BASELINE = "seasonal_repeat"
CLIP = (0.01, 100.0)


def _py_list(text: Column, element: str) -> Column:
    """Parse a list written as text ('[0.1, 0.5]' or "['a', 'b']")."""
    return F.from_json(F.regexp_replace(text, "'", '"'), f"array<{element}>")


def _with_current_names(summaries: DataFrame) -> DataFrame:
    df = summaries
    for old, new in LEGACY_COLUMNS.items():
        if old not in df.columns:
            df = df.withColumn(old, F.lit(None).cast(df.schema[new].dataType if new in df.columns else "string"))
        if new not in df.columns:
            df = df.withColumn(new, F.lit(None).cast(df.schema[old].dataType))
    clash = F.lit(False)
    for old, new in LEGACY_COLUMNS.items():
        clash = clash | (F.col(old).isNotNull() & F.col(new).isNotNull())
    df = df.withColumn("_legacy_clash", clash)
    for old, new in LEGACY_COLUMNS.items():
        df = df.withColumn(new, F.coalesce(F.col(new), F.col(old).cast(df.schema[new].dataType)))
    return df


def _typed(summaries: DataFrame) -> DataFrame:
    df = _with_current_names(summaries)
    levels = F.transform(F.coalesce(_py_list(F.col("quantile_levels"), "double"),
                                    F.array().cast("array<double>")), lambda q: F.round(q, 4))
    df = df.withColumn("quantile_levels", levels)
    df = df.withColumn("extra_metrics", F.coalesce(_py_list(F.col("extra_metrics"), "string"),
                                                   F.array().cast("array<string>")))
    key = F.sha2(F.to_json(F.struct(*[F.col(c) for c in TASK_KEY_COLUMNS])), 256)
    return df.withColumn("task_key", key)


def load_summaries(summaries: DataFrame) -> DataFrame:
    """Summaries of any version in one typed table with a null-safe ``task_key``."""
    df = _typed(summaries)
    return df.where(~F.col("_legacy_clash")).select(*LOADED_COLUMNS)


def rejected_summaries(summaries: DataFrame) -> DataFrame:
    """Rows that set both a legacy column and its current name (quarantined)."""
    return _typed(summaries).where(F.col("_legacy_clash")).drop("_legacy_clash")


def check_versions(summaries: DataFrame) -> DataFrame:
    """One row per lib_version with its row count and whether it predates 0.6.0."""
    parts = F.split(F.col("lib_version"), r"\.")
    ints = F.transform(parts, lambda p: p.try_cast("int"))
    bad = F.exists(ints, lambda x: x.isNull()) | F.col("lib_version").isNull()
    padded = F.concat(ints, F.array_repeat(F.lit(0), F.greatest(F.lit(0), 3 - F.size(ints))))
    ref = F.array(*[F.lit(v) for v in LAST_BREAKING_VERSION])
    df = summaries.groupBy("lib_version").agg(F.count(F.lit(1)).alias("n_rows"))
    df = df.withColumn("_ok", F.when(bad, F.raise_error(F.concat(F.lit("unparsable lib_version: "),
                                                               F.coalesce(F.col("lib_version"), F.lit("null")))))
                       .otherwise(F.lit(True)))
    before = F.slice(padded, 1, 3) < ref
    return df.where(F.col("_ok")).select("lib_version", "n_rows", before.alias("before_breaking"))


def pivot_table(loaded: DataFrame, baseline: str = DEFAULT_BASELINE, metric: str = "test_error") -> DataFrame:
    """Complete task by model grid of errors with the baseline's error per task."""
    rows = loaded.distinct().withColumn("_e", nan_to_null(metric))
    per = rows.groupBy("task_key", "model_name").agg(
        F.count_distinct(F.coalesce(F.col(metric).cast("string"), F.lit("<null>"))).alias("_variants"),
        F.first("_e", ignorenulls=True).alias("error"),
        F.max(F.coalesce(F.col("trained_on_this_dataset"), F.lit(False))).alias("trained"))
    ok = per.where(F.col("_variants") == 1)
    tasks = loaded.select("task_key").distinct()
    models = loaded.groupBy().agg(F.array_sort(F.collect_set("model_name")).alias("_models"))
    grid = tasks.crossJoin(F.broadcast(models)).select("task_key", F.explode("_models").alias("model_name"))
    g = grid.join(ok.select("task_key", "model_name", "error", "trained"),
                  on=["task_key", "model_name"], how="left")
    base = g.where(F.col("model_name") == baseline).select("task_key", F.col("error").alias("baseline_error"))
    g = g.join(base, on="task_key", how="left")
    return g.select("task_key", "model_name", "error", "baseline_error",
                    F.coalesce(F.col("trained"), F.lit(False)).alias("trained"))


def conflicting_results(loaded: DataFrame, metric: str = "test_error") -> DataFrame:
    """(task, model) pairs whose rows disagree on the metric (quarantined)."""
    rows = loaded.distinct()
    per = rows.groupBy("task_key", "model_name").agg(
        F.count_distinct(F.coalesce(F.col(metric).cast("string"), F.lit("<null>"))).alias("_variants"))
    return rows.join(per.where(F.col("_variants") > 1), on=["task_key", "model_name"], how="left_semi")


def filter_models(pivot: DataFrame, included: list[str] | None = None,
                  excluded: list[str] | None = None) -> DataFrame:
    if included and excluded:
        raise ValueError("give either included or excluded models, not both")
    if included:
        return pivot.where(F.col("model_name").isin(*included))
    if excluded:
        return pivot.where(~F.col("model_name").isin(*excluded))
    return pivot


def usable_baseline(c: Column) -> Column:
    return c.isNotNull() & (c > 0) & (c != F.lit(INF))


def clip(c: Column, lo: float = CLIP[0], hi: float = CLIP[1]) -> Column:
    """Null-safe clip (least/greatest would turn a null into a bound)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def relative_errors(pivot: DataFrame, clip_range: tuple[float, float] = CLIP) -> DataFrame:
    """error / baseline_error per task and model, refusing tasks without a usable baseline."""
    kept = pivot.where(usable_baseline(F.col("baseline_error")))
    rel = F.when(F.col("error").isNull(), F.lit(None).cast("double")).otherwise(
        F.col("error") / F.col("baseline_error"))
    return kept.select("task_key", "model_name", rel.alias("rel"),
                       clip(rel, *clip_range).alias("rel_clipped"))


def tasks_without_baseline(pivot: DataFrame) -> DataFrame:
    return (pivot.where(~usable_baseline(F.col("baseline_error"))).select("task_key", "baseline_error")
            .distinct())


def leakage_imputation(pivot: DataFrame, model: str = "ets_auto") -> DataFrame:
    """Replace errors of models trained on the task's data with ``model``'s error."""
    clean = pivot.where(F.col("model_name") == model).select(
        "task_key", F.col("error").alias("_clean_error"), F.col("trained").alias("_clean_trained"))
    ok = clean.where(F.col("_clean_error").isNotNull() & ~F.col("_clean_trained"))
    j = pivot.join(ok, on="task_key", how="inner")
    imputed = F.col("trained") & (F.col("model_name") != model)
    return j.select("task_key", "model_name",
                    F.when(imputed, F.col("_clean_error")).otherwise(F.col("error")).alias("error_imputed"),
                    imputed.alias("imputed"))


def leakage_unusable_tasks(pivot: DataFrame, model: str = "ets_auto") -> DataFrame:
    present = pivot.where((F.col("model_name") == model) & F.col("error").isNotNull() & ~F.col("trained"))
    return pivot.select("task_key").distinct().join(present, on="task_key", how="left_anti")


def missing_results(relative: DataFrame, strategies: tuple[str, ...] = ("drop", "impute")) -> DataFrame:
    """Rows of each failure policy: 'drop' removes tasks with any failure, 'impute' uses 1."""
    out = None
    for s in strategies:
        if s == "drop":
            bad = relative.where(F.col("rel_clipped").isNull()).select("task_key").distinct()
            part = (relative.join(bad, on="task_key", how="left_anti")
                    .select(F.lit("drop").alias("strategy"), "task_key", "model_name", "rel_clipped",
                            F.lit(False).alias("imputed")))
        elif s == "impute":
            part = relative.select(F.lit("impute").alias("strategy"), "task_key", "model_name",
                                   F.coalesce(F.col("rel_clipped"), F.lit(1.0)).alias("rel_clipped"),
                                   F.col("rel_clipped").isNull().alias("imputed"))
        elif s == "error":
            part = relative.select(F.lit("error").alias("strategy"), "task_key", "model_name", "rel_clipped",
                                   F.lit(False).alias("imputed"))
            part = part.where(F.when(F.col("rel_clipped").isNull(), F.raise_error(
                F.lit("missing results under the 'error' policy"))).otherwise(F.lit(True)))
        else:
            raise ValueError(f"unknown missing-result strategy {s!r}")
        out = part if out is None else out.unionByName(part)
    return out


def _wins(df: DataFrame, value: str) -> DataFrame:
    """Per (task, model): wins against the other models of the task, ties counting half."""
    w_task = Window.partitionBy("task_key")
    w_le = Window.partitionBy("task_key").orderBy(F.col(value)).rangeBetween(Window.unboundedPreceding, 0)
    w_tie = Window.partitionBy("task_key", value)
    df = df.withColumn("_m", F.count(F.lit(1)).over(w_task))
    df = df.withColumn("_le", F.count(F.lit(1)).over(w_le)).withColumn("_ties", F.count(F.lit(1)).over(w_tie))
    return df.withColumn("wins", (F.col("_m") - F.col("_le")) + 0.5 * (F.col("_ties") - 1)).drop("_le", "_ties")


def task_scores(rows: DataFrame, value: str = "rel_clipped") -> DataFrame:
    """Per (task, model): share of other models beaten and log relative error."""
    df = _wins(rows.select("task_key", "model_name", value), value)
    share = F.when(F.col("_m") > 1, F.col("wins") / (F.col("_m") - 1))
    return df.select("task_key", "model_name", share.alias("win_share"), F.ln(F.col(value)).alias("log_rel"))


def skill_score(imputed: DataFrame) -> DataFrame:
    """1 - geometric mean of clipped relative errors per model."""
    return imputed.groupBy("model_name").agg(
        (1 - F.exp(F.avg(F.ln("rel_clipped")))).alias("skill_score"), F.count(F.lit(1)).alias("n_tasks"))


def win_rate(imputed: DataFrame) -> DataFrame:
    """Mean over tasks and other models of 1 (better), 0.5 (tie), 0 (worse)."""
    s = task_scores(imputed)
    return s.groupBy("model_name").agg(F.avg("win_share").alias("win_rate"))


def mean_rank(pivot: DataFrame) -> DataFrame:
    """Average rank per model over tasks where every model has an error, ties averaged."""
    complete = pivot.join(pivot.where(F.col("error").isNull()).select("task_key").distinct(),
                          on="task_key", how="left_anti")
    w_le = Window.partitionBy("task_key").orderBy("error").rangeBetween(Window.unboundedPreceding, 0)
    w_tie = Window.partitionBy("task_key", "error")
    r = (complete.withColumn("_le", F.count(F.lit(1)).over(w_le))
         .withColumn("_ties", F.count(F.lit(1)).over(w_tie))
         .withColumn("rank", F.col("_le") - (F.col("_ties") - 1) / 2.0))
    return r.groupBy("model_name").agg(F.avg("rank").alias("mean_rank"), F.count(F.lit(1)).alias("n_tasks"))


def dense_index(df: DataFrame, key: str, out: str = "idx") -> DataFrame:
    """0-based dense index of the distinct values of ``key`` in sort order.

    Range partitioning spreads the keys; each partition numbers its own keys
    and adds the count of all earlier partitions (a table with one row per
    partition), so no single task sees all keys.
    """
    keys = df.select(key).distinct().repartitionByRange(F.col(key))
    keys = keys.withColumn("_p", F.spark_partition_id())
    local = keys.withColumn("_r", F.row_number().over(Window.partitionBy("_p").orderBy(key)) - 1)
    counts = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return local.join(offsets.select("_p", "_off"), on="_p").select(key, (F.col("_r") + F.col("_off")).alias(out))


def bootstrap_ci(imputed: DataFrame, n_resamples: int = 1000, alpha: float = 0.05, seed: int = 123) -> DataFrame:
    """Percentile bootstrap intervals for win rate and skill score, resampling tasks."""
    scores = task_scores(imputed)
    idx = dense_index(scores, "task_key")
    scores = scores.join(idx, on="task_key", how="inner")
    spark = imputed.sparkSession
    n_tasks = idx.agg(F.count(F.lit(1)).alias("T"))
    draws = (spark.range(n_resamples).withColumnRenamed("id", "r")
             .crossJoin(F.broadcast(n_tasks))
             .withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("T") - 1))))
    draws = draws.withColumn("idx", F.pmod(F.xxhash64(F.lit(seed), F.col("r"), F.col("j")), F.col("T")))
    weights = draws.groupBy("r", "idx").agg(F.count(F.lit(1)).alias("w"))
    wj = weights.join(scores, on="idx", how="inner")
    per = wj.groupBy("r", "model_name").agg(
        (F.sum(F.col("w") * F.col("win_share")) / F.sum(F.when(F.col("win_share").isNotNull(), F.col("w"))))
        .alias("wr"),
        (1 - F.exp(F.sum(F.col("w") * F.col("log_rel")) / F.sum("w"))).alias("sk"))
    lo, hi = alpha / 2, 1 - alpha / 2
    bounds = per.groupBy("model_name").agg(
        F.percentile("wr", [lo, hi]).alias("_wr"), F.percentile("sk", [lo, hi]).alias("_sk"))
    points = scores.groupBy("model_name").agg(
        F.avg("win_share").alias("win_rate"), (1 - F.exp(F.avg("log_rel"))).alias("skill_score"))
    j = points.join(bounds, on="model_name", how="left")
    return j.select("model_name", "win_rate", F.col("_wr")[0].alias("win_rate_lower"),
                    F.col("_wr")[1].alias("win_rate_upper"), "skill_score",
                    F.col("_sk")[0].alias("skill_score_lower"), F.col("_sk")[1].alias("skill_score_upper"))


def task_forecast_counts(loaded: DataFrame) -> DataFrame:
    """Each task's single distinct non-null num_forecasts; conflicting tasks flagged."""
    return loaded.groupBy("task_key").agg(
        F.count_distinct("num_forecasts").alias("_k"), F.max("num_forecasts").alias("_c")
    ).select("task_key", F.col("_k").alias("distinct_counts"),
             F.when(F.col("_k") == 1, F.col("_c")).alias("count"))


def runtime_summary(loaded: DataFrame, per: int = 100) -> DataFrame:
    """Median training, inference and total time per model, also per ``per`` forecasts."""
    rows = loaded.distinct()
    conflicts = conflicting_results(loaded).select("task_key", "model_name").distinct()
    rows = rows.join(conflicts, on=["task_key", "model_name"], how="left_anti")
    counts = task_forecast_counts(rows)
    rows = rows.join(counts.where(F.col("distinct_counts") <= 1), on="task_key", how="inner")
    rows = rows.groupBy("task_key", "model_name").agg(
        F.first("training_time_s", ignorenulls=True).alias("tr"),
        F.first("inference_time_s", ignorenulls=True).alias("inf"), F.first("count").alias("cnt"))
    total = F.when(F.col("tr").isNotNull() & F.col("inf").isNotNull(), F.col("tr") + F.col("inf"))
    norm = F.lit(float(per)) / F.col("cnt")
    suffix = f"_per{per}"
    return rows.groupBy("model_name").agg(
        F.median("tr").alias("median_training_time_s"), F.median("inf").alias("median_inference_time_s"),
        F.median(total).alias("median_total_time_s"),
        F.median(F.col("tr") * norm).alias(f"median_training_time_s{suffix}"),
        F.median(F.col("inf") * norm).alias(f"median_inference_time_s{suffix}"),
        F.median(total * norm).alias(f"median_total_time_s{suffix}"))


def conflicting_forecast_counts(loaded: DataFrame) -> DataFrame:
    return task_forecast_counts(loaded.distinct()).where(F.col("distinct_counts") > 1).select("task_key")


def leaderboard(loaded: DataFrame, baseline: str = DEFAULT_BASELINE, clip_range: tuple[float, float] = CLIP,
                included: list[str] | None = None, excluded: list[str] | None = None,
                leakage_model: str | None = None) -> DataFrame:
    """Models ranked by win rate and skill against ``baseline`` with failures, times and overlap."""
    pivot = filter_models(pivot_table(loaded, baseline), included, excluded)
    if leakage_model:
        imp = leakage_imputation(pivot, leakage_model)
        pivot = pivot.join(imp, on=["task_key", "model_name"], how="inner").withColumn(
            "error", F.col("error_imputed")).drop("error_imputed", "imputed")
    rel = relative_errors(pivot, clip_range)
    failures = rel.groupBy("model_name").agg(F.count_if(F.col("rel_clipped").isNull()).alias("num_failures"))
    imputed = missing_results(rel, ("impute",))
    scores = task_scores(imputed).groupBy("model_name").agg(
        F.avg("win_share").alias("win_rate"), (1 - F.exp(F.avg("log_rel"))).alias("skill_score"))
    kept = imputed.select("task_key").distinct()
    times = (loaded.distinct().join(kept, on="task_key", how="inner")
             .groupBy("task_key", "model_name").agg(
                 F.first("training_time_s", ignorenulls=True).alias("tr"),
                 F.first("inference_time_s", ignorenulls=True).alias("inf"),
                 F.max(F.coalesce(F.col("trained_on_this_dataset"), F.lit(False))).alias("trained")))
    n_kept = kept.agg(F.count(F.lit(1)).alias("_nk"))
    time_stats = times.groupBy("model_name").agg(
        F.median("tr").alias("median_training_time_s"), F.median("inf").alias("median_inference_time_s"),
        F.count_if("trained").alias("_ntrained"))
    out = (scores.join(failures, on="model_name", how="left").join(time_stats, on="model_name", how="left")
           .crossJoin(F.broadcast(n_kept)))
    out = out.select("model_name", "win_rate", "skill_score",
                     F.coalesce(F.col("num_failures"), F.lit(0)).cast("long").alias("num_failures"),
                     "median_training_time_s", "median_inference_time_s",
                     (F.coalesce(F.col("_ntrained"), F.lit(0)) / F.col("_nk")).alias("training_corpus_overlap"))
    return out.orderBy(F.col("win_rate").desc_nulls_last(), F.col("model_name"))


def pairwise_comparison(loaded: DataFrame, clip_range: tuple[float, float] = CLIP,
                        included: list[str] | None = None, excluded: list[str] | None = None) -> DataFrame:
    """Every ordered pair of models on shared tasks: raw-error win rate and clipped-ratio skill."""
    pivot = filter_models(pivot_table(loaded), included, excluded)
    failures = pivot.groupBy("model_name").agg(F.count_if(F.col("error").isNull()).alias("num_failures_1"))
    complete = pivot.join(pivot.where(F.col("error").isNull()).select("task_key").distinct(),
                          on="task_key", how="left_anti").select("task_key", "model_name", "error")
    a = complete.select("task_key", F.col("model_name").alias("model_1"), F.col("error").alias("e1"))
    b = complete.select("task_key", F.col("model_name").alias("model_2"), F.col("error").alias("e2"))
    pairs = a.join(b, on="task_key", how="inner")
    win = F.when(F.col("e1") < F.col("e2"), 1.0).when(F.col("e1") == F.col("e2"), 0.5).otherwise(0.0)
    r = F.when(F.col("e2") == 0, F.when(F.col("e1") > 0, F.lit(INF))).otherwise(F.col("e1") / F.col("e2"))
    r = F.when((F.col("e1") == F.col("e2")), F.lit(1.0)).otherwise(r)
    g = pairs.groupBy("model_1", "model_2").agg(
        F.avg(win).alias("win_rate"), (1 - F.exp(F.avg(F.ln(clip(r, *clip_range))))).alias("skill_score"))
    ranks = mean_rank(pivot)
    g = g.join(failures.withColumnRenamed("model_name", "model_1"), on="model_1", how="left")
    g = g.join(ranks.select(F.col("model_name").alias("model_1"), F.col("mean_rank").alias("_r1")),
               on="model_1", how="left")
    g = g.join(ranks.select(F.col("model_name").alias("model_2"), F.col("mean_rank").alias("_r2")),
               on="model_2", how="left")
    return g.orderBy("_r1", "model_1", "_r2", "model_2").select(
        "model_1", "model_2", "win_rate", "skill_score",
        F.coalesce(F.col("num_failures_1"), F.lit(0)).cast("long").alias("num_failures_1"))


def warn_if_old_versions(loaded: DataFrame) -> None:
    """Log a warning when any summary predates the last breaking version."""
    old = check_versions(loaded).where(F.col("before_breaking")).limit(1).count()
    if old:
        log.warning("some summaries predate version %s and may not be comparable",
                    ".".join(map(str, LAST_BREAKING_VERSION)))


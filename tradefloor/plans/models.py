"""Per-symbol direction models: splits, scaling, fits, validation, forecasts and the screen built on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradefloor.functions.lineage import written
from tradefloor.functions.windows import whole_series
from tradefloor.operators import backtest, classifiers, evaluation, models, trees
from tradefloor.operators import features as feats
from tradefloor.sources.bars import load_bars
from tradefloor.sources.fundamentals import company_profile
from tradefloor.sources.universe import resolve_symbols

SCREENER_HOLDOUT = 0.15
COMPARE_HOLDOUT = 0.20
MIN_TRAINING_ROWS = 300
BUY_THRESHOLD = 0.60
MODEL_FEATURES = [c for c in feats.MODEL_COLUMNS if c not in ("symbol", "date", "ret", "direction")]


def _by_symbol(rows: DataFrame) -> DataFrame:
    """Rows dealt by symbol to the session's number of shuffle partitions, since a fit takes much longer than the size of its rows suggests."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "symbol")


def screener_split(spark: SparkSession, base: str, f: float) -> DataFrame:
    """The screener's rows with their part of the split, and each symbol's number of them before it as ``n_rows``."""
    rows = _by_symbol(feats.screener_features(load_bars(spark, base), horizon=1))
    return models.chronological_split(rows.withColumn("n_rows", F.count("*").over(whole_series())), f)


def chronological_split(spark: SparkSession, base: str, f: float = SCREENER_HOLDOUT) -> DataFrame:
    """train/test part of every labelled screener row (last ceil(n*f) rows are test)."""
    return screener_split(spark, base, f).where(F.col("part") != "latest").select("symbol", "date", "part")


def robust_scale(spark: SparkSession, base: str) -> DataFrame:
    """(x - training median) / training IQR per symbol and feature, for every feature row.

    Medians and quartiles are exact ``percentile`` aggregates (linear
    interpolation) over the training rows of each symbol.
    """
    rows = feats.model_features(load_bars(spark, base), horizon=1)
    split = models.chronological_split(rows, COMPARE_HOLDOUT)
    train = split.where(F.col("part") == "train")
    quartiles = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    stats = train.groupBy("symbol").agg(*[F.percentile(F.col(c).cast("double"), quartiles).alias(f"_{c}") for c in MODEL_FEATURES])

    def scaled(name: str) -> Column:
        low, median, high = (F.col(f"_{name}")[i] for i in range(3))
        return (F.col(name) - median) / F.when(high == low, F.lit(1.0)).otherwise(high - low)

    wide = rows.join(stats, "symbol").select("symbol", "date", *[scaled(c).alias(c) for c in MODEL_FEATURES])
    return wide.unpivot(["symbol", "date"], MODEL_FEATURES, "feature", "value")


def _inputs(rows: DataFrame, keys: list[str], features: list[str], *kept: str) -> DataFrame:
    return classifiers.scaled_inputs(rows.select(*keys, "part", "label", *kept, *features), keys, features)


def _fit_report(spark: SparkSession, base: str, model: Callable[[DataFrame, list[str], int], DataFrame]) -> DataFrame:
    """Hold-out figures of one kind of model for every symbol with enough training rows."""
    split = screener_split(spark, base, SCREENER_HOLDOUT).where("part <> 'latest'")
    enough = split.withColumn("_trained", F.count_if(F.col("part") == "train").over(whole_series())).where(F.col("_trained") >= MIN_TRAINING_ROWS)
    rows = _inputs(enough, ["symbol"], feats.SCREENER_INPUTS, "date")
    found = evaluation.scored_summary(model(rows, ["symbol"], len(feats.SCREENER_INPUTS)).where("part = 'test'"), ["symbol"])
    return found.select("symbol", (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "accuracy", "precision", "recall", "f1", "auc")


def fit_logistic(spark: SparkSession, base: str) -> DataFrame:
    """A logistic direction model per symbol, judged on its held-out bars."""
    return _fit_report(spark, base, classifiers.logistic_model)


def fit_kernel_svm(spark: SparkSession, base: str) -> DataFrame:
    """A radial-kernel direction model per symbol, judged on its held-out bars."""
    return _fit_report(spark, base, classifiers.kernel_model)


def fit_forest(spark: SparkSession, base: str) -> DataFrame:
    """A random forest direction model per symbol, judged on its held-out bars."""
    return _fit_report(spark, base, trees.forest_model)


def _compared_split(spark: SparkSession, base: str) -> DataFrame:
    return models.chronological_split(_by_symbol(feats.model_features(load_bars(spark, base), horizon=1)), COMPARE_HOLDOUT)


def walk_forward_cv(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of each model over five folds that only learn from earlier bars: mean and spread per symbol."""
    folds = classifiers.fold_rows(_compared_split(spark, base).where("part = 'train'"))
    keys = ["symbol", "fold"]
    scored = classifiers.forecasts(_inputs(folds, keys, MODEL_FEATURES), keys, classifiers.MODELS).where("part = 'test'")
    hit = lambda name: ((F.col(name) > 0.5).cast("int") == F.col("label")).cast("int")
    accuracy = scored.groupBy(*keys).agg(*(F.avg(hit(name)).alias(name) for name in classifiers.MODELS))
    return accuracy.unpivot(keys, list(classifiers.MODELS), "model", "accuracy").groupBy("symbol", "model").agg(
        F.avg("accuracy").alias("cv_mean"), F.stddev_pop("accuracy").alias("cv_std")
    )


def predict_latest(spark: SparkSession, base: str) -> DataFrame:
    """The next day's direction for each symbol, by the model that did best on its held-out bars (ties: the earlier one)."""
    bars = load_bars(spark, base)
    rows = _inputs(_compared_split(spark, base), ["symbol"], MODEL_FEATURES, "date")
    names = list(classifiers.MODELS)
    scored = written(classifiers.forecasts(rows, ["symbol"], classifiers.MODELS).where("part <> 'train'"), "forecasts")
    long = scored.unpivot(["symbol", "date", "part", "label"], names, "model", "prob_up")
    auc = evaluation.exact_auc(long.where("part = 'test'"), ["symbol", "model"])
    rank = F.struct(F.coalesce("auc", F.lit(-1.0)), -F.array_position(F.array(*map(F.lit, names)), F.col("model")))
    last = long.groupBy("symbol", "model").agg(F.max_by("prob_up", "date").alias("prob_up"))
    best = last.join(auc, ["symbol", "model"]).groupBy("symbol").agg(F.max_by("prob_up", rank).alias("prob_up"))
    closes = bars.groupBy("symbol").agg(F.max("date").alias("date"), F.max_by("close", "date").alias("close"))
    return closes.join(best, "symbol").select(
        "symbol", "date", "close", (F.col("prob_up") > 0.5).cast("int").alias("predicted"), "prob_up",
        (1 - F.col("prob_up")).alias("prob_down"), F.greatest("prob_up", 1 - F.col("prob_up")).alias("confidence"),
    )


def _screened_symbols(spark: SparkSession, base: str) -> DataFrame:
    return resolve_symbols(spark, base).where("symbol IS NOT NULL").select("symbol").distinct()


def _forecasts(rows: DataFrame) -> DataFrame:
    """Logistic forecasts for the rows after the training part, of all symbols with enough rows; written once for all their uses."""
    rows = rows.where(F.col("n_rows") >= MIN_TRAINING_ROWS).withColumn("last_rsi", F.col("rsi"))
    inputs = _inputs(rows, ["symbol"], feats.SCREENER_INPUTS, "date", "price", "ret", "last_rsi")
    return written(classifiers.logistic_model(inputs, ["symbol"], len(feats.SCREENER_INPUTS)).where("part <> 'train'"), "forecasts")


def sector_screen(spark: SparkSession, base: str, sector: str | None = None, min_market_cap: int = 0, max_pe: float = 20.0) -> DataFrame:
    """Watchlist symbols with sound fundamentals, best forecast first, with the forecast's held-out backtest.

    A symbol passes with a known market cap of at least ``min_market_cap`` and
    a price-earnings ratio above 0 and at most ``max_pe``.
    """
    scored = _forecasts(screener_split(spark, base, SCREENER_HOLDOUT).join(_screened_symbols(spark, base), "symbol", "left_semi"))
    last = scored.groupBy("symbol").agg(F.max_by(F.struct("date", "price", "last_rsi", "prob_up"), "date").alias("last")).select("symbol", "last.*")
    held = backtest.total_returns(backtest.strategy_frame(scored, BUY_THRESHOLD))
    profile = company_profile(spark, base).select("symbol", "sector", "market_cap", "trailing_pe")
    profile = profile.where((F.col("market_cap") >= min_market_cap) & (F.col("trailing_pe") > 0) & (F.col("trailing_pe") <= max_pe))
    if sector is not None:
        profile = profile.where(F.col("sector") == sector)
    found = last.join(held, "symbol").join(profile, "symbol").select(
        "symbol", F.col("date").alias("last_date"), F.col("price").alias("last_price"), "last_rsi", (F.col("prob_up") * 100).alias("prob_up_pct"),
        (F.col("strategy_return") * 100).alias("strategy_return_pct"), (F.col("market_return") * 100).alias("buy_hold_return_pct"), "sector", "market_cap", "trailing_pe",
    )
    strategy = F.col("strategy_return_pct")
    candidate = (F.col("prob_up_pct") >= 65) & (F.col("last_rsi") < 70) & (strategy > 0) & (strategy >= F.col("buy_hold_return_pct"))
    columns = [*found.columns[:7], candidate.alias("candidate"), *found.columns[7:]]
    return found.select(columns).orderBy(F.desc("prob_up_pct"), "symbol")


def sector_screen_job(spark: SparkSession, base: str, screen_path: str, rejects_path: str) -> None:
    """Write the ranked screen as CSV with a header, and the symbols with too little history with the reason; both replace earlier output."""
    counts = feats.screener_features(load_bars(spark, base)).groupBy("symbol").agg(F.count("*").alias("n_rows"))
    counts = _screened_symbols(spark, base).join(counts, "symbol", "left").fillna(0, "n_rows")
    reason = F.format_string(f"Only %d complete bars; at least {MIN_TRAINING_ROWS} are needed", "n_rows")
    counts.where(F.col("n_rows") < MIN_TRAINING_ROWS).select("symbol", reason.alias("reason")).write.mode("overwrite").parquet(rejects_path)
    sector_screen(spark, base).write.mode("overwrite").option("header", True).csv(screen_path)


def risk_report(spark: SparkSession, base: str, run_id: str = "latest", threshold: float = BUY_THRESHOLD) -> DataFrame:
    """Each symbol's forecast with what trading on it would have earned and risked on the held-out last fifth of its bars."""
    scored = _forecasts(screener_split(spark, base, COMPARE_HOLDOUT))
    last = scored.groupBy("symbol").agg(F.max_by(F.struct("date", "price", "last_rsi", "prob_up"), "date").alias("last")).select("symbol", "last.*")
    quality = evaluation.classification_report(scored.where("part = 'test'"), ["symbol"]).select("symbol", "accuracy", "precision")
    held = backtest.strategy_frame(scored, threshold)
    risks = backtest.risk_summary(held)
    percent = lambda source, name: (F.col(source) * 100).alias(name)
    return last.join(quality, "symbol").join(risks, "symbol").select(
        F.lit(run_id).alias("run_id"), "symbol", F.col("date").alias("last_date"), F.col("price").alias("last_price"), "last_rsi", "accuracy", "precision",
        percent("prob_up", "prob_up_pct"), (100 - F.col("prob_up") * 100).alias("prob_down_pct"), percent("strategy_return", "strategy_return_pct"),
        percent("market_return", "buy_hold_return_pct"), "trades", percent("win_rate", "win_rate_pct"), percent("strategy_cagr", "strategy_cagr_pct"),
        percent("market_cagr", "buy_hold_cagr_pct"), percent("max_drawdown", "max_drawdown_pct"), "sharpe",
    )


def append_run(report: DataFrame, log_path: str) -> None:
    """Add a report's rows to the log of all runs.

    The log has a folder per ``run_id``.  A run that is repeated, after a stop
    or by mistake, replaces its own rows and leaves those of other runs alone.
    """
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(log_path)

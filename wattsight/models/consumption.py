"""The global consumption regressor: a random forest on calendar, weather and
occupancy features of every facility's readings.

A forest only tells values apart that lie in different bins, so readings whose features
lie in the same bins are alike to it.  In large tables such readings are merged into
weighted rows, and each combination of bins is predicted once.  Every reading counts, and
training takes about as long as for a table of ``MERGED_ROWS``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.functions.calendar import hour_of, is_weekend
from wattsight.functions.rounding import round_half_even
from wattsight.models import FOREST_MEMORY_MB
from wattsight.models.splits import first_digits, random_split
from wattsight.operators.joins import join_small
from wattsight.session import work_dir
from wattsight.sources.storage import write_version

FEATURES = ["hour", "outdoor_temp", "occupancy", "weekend"]

# Forest settings: the tree count and seed are the model's definition; depth and
# bins bound each tree, since MLlib cannot grow trees without a depth limit.
NUM_TREES = 200
MAX_DEPTH = 10
MAX_BINS = 64
SEED = 42
# Tables with more usable readings are merged into about so many weighted rows.
MERGED_ROWS = 200_000
# The merged rows are dealt by their features into so many parts on any cluster, since a
# forest's random draws follow the parts.
MERGED_PARTS = 16
# A forest takes long for each row, so even a small table of scenarios is dealt into several tasks.
SCENARIOS_PER_TASK = 2_000


def consumption_features(energy: DataFrame) -> DataFrame:
    """Readings usable for training: all three measures present, with features."""
    usable = energy.where(F.col("power_consumption").isNotNull()
                          & F.col("outdoor_temp").isNotNull()
                          & F.col("occupancy").isNotNull())
    return usable.select(
        "record_id", hour_of("timestamp").alias("hour"), "outdoor_temp", "occupancy",
        is_weekend("timestamp").cast("int").alias("weekend"),
        F.col("power_consumption").alias("label"))


def consumption_pipeline(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                         max_memory_mb: int = 256) -> Pipeline:
    """Feature vector and forest; NULL features become NaN and are masked later."""
    cast = SQLTransformer(statement=(
        "SELECT *, CAST(hour AS DOUBLE) AS hour_f, CAST(outdoor_temp AS DOUBLE) AS temp_f, "
        "CAST(occupancy AS DOUBLE) AS occupancy_f, CAST(weekend AS DOUBLE) AS weekend_f "
        "FROM __THIS__"))
    assemble = VectorAssembler(inputCols=["hour_f", "temp_f", "occupancy_f", "weekend_f"],
                               outputCol="features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="features", labelCol="label",
                                   numTrees=num_trees, maxDepth=max_depth, maxBins=MAX_BINS,
                                   featureSubsetStrategy="all", seed=SEED,
                                   maxMemoryInMB=max_memory_mb, cacheNodeIds=True)
    return Pipeline(stages=[cast, assemble, forest])


def bin_limits(rows: DataFrame, column: str) -> list[float]:
    """Limits of at most MAX_BINS bins: one for each value if there are so few, else with
    equal shares of the rows."""
    values = sorted(row[0] for row in rows.select(column).distinct().limit(MAX_BINS + 1).collect())
    if len(values) <= MAX_BINS:
        inner = [(a + b) / 2 for a, b in zip(values, values[1:])]
    else:
        inner = sorted(set(rows.approxQuantile(column, [i / MAX_BINS for i in range(1, MAX_BINS)], 0.001)))
    return [-float("inf"), *inner, float("inf")]


def merged_readings(binned: DataFrame, features: list[str], merged_rows: int) -> DataFrame:
    """Readings with equal binned features as rows with their mean ``label`` and their number
    as ``weight``.

    What readings of one row differ in is the same before and after any split, so a tree gains
    the same by a split as from single readings.  Frequent combinations keep several rows, with
    readings dealt by id, for the forest to draw from.
    """
    shares = max(1, merged_rows // max(1, binned.select(*features).distinct().count()))
    share = F.pmod(F.xxhash64("record_id"), F.lit(shares)).alias("share")
    return (binned.groupBy(*features, share)
            .agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
            .repartition(MERGED_PARTS, *features).sortWithinPartitions(*features, "share"))


def fit_merged(train: DataFrame, num_trees: int, max_depth: int, merged_rows: int) -> PipelineModel:
    """The same forest learnt from merged readings; the model holds the bins."""
    cast, assemble, forest = consumption_pipeline(num_trees, max_depth, FOREST_MEMORY_MB).getStages()
    rows = cast.transform(train)
    bins = Bucketizer(inputCols=["temp_f", "occupancy_f"], outputCols=["temp_bin", "occupancy_bin"],
                      splitsArray=[bin_limits(rows, "temp_f"), bin_limits(rows, "occupancy_f")],
                      handleInvalid="keep")
    assemble.setInputCols(["hour_f", "temp_bin", "occupancy_bin", "weekend_f"])
    merged = merged_readings(bins.transform(rows), assemble.getInputCols(), merged_rows)
    fitted = forest.setWeightCol("weight").fit(assemble.transform(merged))
    return PipelineModel([cast, bins, assemble, fitted])


def train_consumption_model(energy: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                            merged_rows: int = MERGED_ROWS) -> tuple[PipelineModel, DataFrame]:
    """Fit on a repeatable 80% of usable readings; returns the model and a
    one-row report of train/test sizes, held-out MAE and R^2."""
    usable = consumption_features(energy)
    if usable.count() <= merged_rows:
        data = random_split(usable, 0.2, SEED)
        model = consumption_pipeline(num_trees, max_depth, FOREST_MEMORY_MB).fit(data.where(~F.col("is_test")))
        return model, held_out_report(model.transform(data))
    spark = energy.sparkSession
    stored = write_version(usable.withColumn("digits", first_digits(SEED)), f"{work_dir(spark)}/consumption-training")
    data = random_split(spark.read.parquet(stored), 0.2, SEED, digits="digits")
    train, test = data.where(~F.col("is_test")), data.where("is_test")
    model = fit_merged(train, num_trees, max_depth, merged_rows)
    # Training rows are only counted, so they need no prediction.
    return model, held_out_report(with_prediction(model, test).unionByName(train, allowMissingColumns=True))


def with_prediction(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds the model's ``prediction``, made once for each combination of features."""
    *prepare, assemble, forest = model.stages
    ready, features = PipelineModel(prepare).transform(rows), assemble.getInputCols()
    complete = ready.select(*features).dropna(how="any").distinct().repartition(MERGED_PARTS, *features)
    known = forest.transform(assemble.transform(complete)).select(*features, "prediction")
    return join_small(ready, known, features, "left")


def held_out_report(pred: DataFrame) -> DataFrame:
    """One row from all rows, the test rows with predictions: sizes and test-row MAE and R^2."""
    t = F.col("is_test")
    err = F.col("prediction") - F.col("label")
    agg = pred.agg(F.count_if(~t).alias("train_rows"), F.count_if(t).alias("test_rows"),
                   F.avg(F.when(t, F.abs(err))).alias("_mae"),
                   F.avg(F.when(t, err * err)).alias("_mse"),
                   F.var_pop(F.when(t, F.col("label"))).alias("_var"))
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var"))
    return agg.select("train_rows", "test_rows", round_half_even(F.col("_mae"), 2).alias("mae"),
                      round_half_even(r2, 3).alias("r2"))


def score_readings(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Each reading's expected consumption and how far the actual one lies above it.

    The expectation is null when the temperature or occupancy is missing.
    """
    rows = readings.select("record_id", "facility_id", "power_consumption", "outdoor_temp", "occupancy",
                           hour_of("timestamp").alias("hour"),
                           is_weekend("timestamp").cast("int").alias("weekend"))
    complete = F.col("outdoor_temp").isNotNull() & F.col("occupancy").isNotNull()
    expected = F.when(complete, F.col("prediction"))
    return with_prediction(model, rows).select(
        "record_id", "facility_id", expected.alias("expected_consumption"),
        (F.col("power_consumption") - expected).alias("excess_consumption"))


def predict_consumption(model: PipelineModel, scenarios: DataFrame) -> DataFrame:
    """Predicted consumption (2 dp) per scenario; NULL when a feature is NULL."""
    rows = scenarios.select("scenario_id", "hour", "outdoor_temp", "occupancy",
                            F.col("is_weekend").cast("int").alias("weekend"))
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    tasks = rows.count() // SCENARIOS_PER_TASK + 1
    scored = model.transform(rows.repartition(tasks))
    return scored.select("scenario_id",
                         F.when(complete, round_half_even("prediction", 2))
                         .alias("predicted_consumption"))

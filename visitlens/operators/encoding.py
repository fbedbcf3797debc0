"""Feature encoding as MLlib pipeline stages.

Numeric features are imputed with their training minimum and robust-scaled:
``(x - median) / (q75 - q25)``, with exact, linearly interpolated quartiles
and a scale of 1 when the interquartile range is 0 (so a rare 0/1 flag is
kept, not zeroed). Categorical features are one-hot encoded with one slot per
training category, categories in ascending binary order and null, when seen,
as its own last category; a value never seen in training encodes as all
zeros. The blocks are assembled numeric first, then categorical.

The estimators here only compute statistics; the fitted stages they return
are built-in MLlib transformers (``SQLTransformer``, ``StringIndexerModel``,
``OneHotEncoder``, ``VectorAssembler``), so a fitted pipeline saves and loads
with MLlib's own persistence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import SparkContext, keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.config import CATEGORICAL_FEATURES, ID_COLUMNS, LABEL, NUMERIC_FEATURES
from visitlens.operators.categories import ranked_running_sum

# Stands in for null in categorical columns before indexing; sorts after any
# printable text, so a null category takes the last slot.
NULL_TOKEN = "\U0010ffff(null)"

SCALED_SUFFIX = "__scaled"
FILLED_SUFFIX = "__filled"
INDEX_SUFFIX = "__index"
ONE_HOT_SUFFIX = "__one_hot"


def feature_roles(schema: T.StructType, exclude: Sequence[str] = ID_COLUMNS + (LABEL,)) -> list[tuple[str, str, int]]:
    """``(feature, role, position)`` for every model feature of a table schema.

    Integer and floating columns are ``numeric``, text columns
    ``categorical``; other types are not features. Numeric features come
    first, in the configured order, then categorical ones.
    """
    numeric_types = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    numeric, categorical = [], []
    for f in schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, numeric_types):
            numeric.append(f.name)
        elif isinstance(f.dataType, T.StringType):
            categorical.append(f.name)

    def order(names, preferred):
        known = [n for n in preferred if n in names]
        return known + [n for n in names if n not in preferred]

    ordered = [(n, "numeric") for n in order(numeric, NUMERIC_FEATURES)] + [
        (n, "categorical") for n in order(categorical, CATEGORICAL_FEATURES)
    ]
    return [(n, role, i) for i, (n, role) in enumerate(ordered)]


def feature_columns(schema: T.StructType, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """The numeric and the categorical features of a table, each in vector order."""
    roles = feature_roles(schema, (*ID_COLUMNS, LABEL, *exclude))
    return [n for n, role, _ in roles if role == "numeric"], [n for n, role, _ in roles if role != "numeric"]


def quartile_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Minimum, q25, median and q75 of each column, nulls skipped, in one job.

    ``percentile`` is exact and interpolates linearly; its partial aggregate
    is a map of distinct values to counts, so memory follows the number of
    distinct values of a column, which for these integer features is small.
    """
    aggs = []
    for c in columns:
        aggs.append(F.min(F.col(c)).cast("double").alias(f"{c}__min"))
        aggs.append(F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{c}__q"))
    row = df.agg(*aggs).collect()[0]
    stats = {}
    for c in columns:
        q = row[f"{c}__q"]
        q25, q50, q75 = (q if q is not None else (None, None, None))
        scale = None if q25 is None else (q75 - q25 if q75 - q25 != 0 else 1.0)
        stats[c] = {"min": row[f"{c}__min"], "q25": q25, "median": q50, "q75": q75, "scale": scale}
    return stats


def _double(x: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if x is None else f"CAST('{float(x)!r}' AS DOUBLE)"


class _ColumnsParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input columns", typeConverter=TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class ExactRobustScaler(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Imputes each numeric column with its minimum and robust-scales it.

    Fitting runs one aggregate job; the fitted stage is a ``SQLTransformer``
    that adds ``<column>__scaled`` columns.
    """

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        cols = self.getInputCols()
        stats = quartile_stats(dataset, cols)
        exprs = []
        for c in cols:
            s = stats[c]
            fill = s["min"] if s["min"] is not None else 0.0
            median = s["median"] if s["median"] is not None else 0.0
            scale = s["scale"] if s["scale"] is not None else 1.0
            exprs.append(
                f"(COALESCE(CAST(`{c}` AS DOUBLE), {_double(fill)}) - {_double(median)}) / {_double(scale)}"
                f" AS `{c}{SCALED_SUFFIX}`"
            )
        return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def training_categories(dataset: DataFrame, columns: Sequence[str]) -> dict[str, list[str | None]]:
    """Distinct values of each column, ascending in binary order, null last.

    One aggregation job over the unpivoted columns; only the category lists
    reach the driver.
    """
    long = dataset.select(*columns).unpivot([], list(columns), "feature", "value")
    rows = long.distinct().collect()
    cats: dict[str, list] = {c: [] for c in columns}
    for r in rows:
        cats[r["feature"]].append(r["value"])
    return {c: sorted(v, key=lambda x: (x is None, x or "")) for c, v in cats.items()}


def indexer_of(labels: list[str], column: str, output: str) -> StringIndexerModel:
    """``StringIndexerModel.from_labels`` with an extra index for unseen values.

    The labels reach the JVM as one text that is split there, since sending them
    one by one takes seconds for some ten thousand.
    """
    text = "".join(labels)
    mark = next(c for c in map(chr, range(1, 0xD800)) if c not in text)
    split = SparkContext.getOrCreate()._jvm.java.util.regex.Pattern.compile(mark, 16).split  # 16: taken literally
    model = StringIndexerModel._create_from_java_class(
        "org.apache.spark.ml.feature.StringIndexerModel", split(mark.join(labels), -1)
    )
    return model.setInputCol(column).setOutputCol(output).setHandleInvalid("keep")


class CategoryIndexer(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Indexes categorical columns by sorted training categories, null last.

    The fitted stage is a ``PipelineModel`` of one ``StringIndexerModel`` per
    column, each built from its label list with ``handleInvalid='keep'``:
    unseen values get the extra index that the one-hot encoder then drops. Input columns hold the null token in place
    of null (see :func:`null_token_filler`); output columns are named after
    the feature with an ``__index`` suffix.
    """

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        cols = self.getInputCols()
        cats = training_categories(dataset, cols)
        indexers = []
        for c in cols:
            labels = sorted(cats[c], key=lambda v: (v == NULL_TOKEN, v))
            # A column with no training value still needs one label to index.
            indexers.append(indexer_of(labels or [NULL_TOKEN], c, f"{c.removesuffix(FILLED_SUFFIX)}{INDEX_SUFFIX}"))
        return PipelineModel(indexers)


def null_token_filler(columns: Sequence[str]) -> SQLTransformer:
    """Adds ``<column>__filled``: the categorical value with null as the null token."""
    parts = ", ".join(f"COALESCE(`{c}`, '{NULL_TOKEN}') AS `{c}{FILLED_SUFFIX}`" for c in columns)
    return SQLTransformer(statement=f"SELECT *, {parts} FROM __THIS__")


def encoder_stages(
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    output: str = "features",
) -> list:
    """Unfitted stages that turn the feature columns into one vector column."""
    numeric, categorical = list(numeric), list(categorical)
    return [
        ExactRobustScaler(inputCols=numeric),
        null_token_filler(categorical),
        CategoryIndexer(inputCols=[f"{c}{FILLED_SUFFIX}" for c in categorical]),
        # The indexer's metadata already lists the slot of unseen values last;
        # dropping the last slot encodes them as all zeros.
        OneHotEncoder(
            inputCols=[f"{c}{INDEX_SUFFIX}" for c in categorical],
            outputCols=[f"{c}{ONE_HOT_SUFFIX}" for c in categorical],
            dropLast=True,
            handleInvalid="error",
        ),
        VectorAssembler(
            inputCols=[f"{c}{SCALED_SUFFIX}" for c in numeric] + [f"{c}{ONE_HOT_SUFFIX}" for c in categorical],
            outputCol=output,
        ),
    ]


def encoder_pipeline(
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    output: str = "features",
) -> Pipeline:
    return Pipeline(stages=encoder_stages(numeric, categorical, output))


def robust_scale_table(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Median, quartiles and scale of each numeric feature, as a table.

    The features are unpivoted and grouped by name, so one aggregate serves
    all of them.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "feature", "value"
    )
    q = long.groupBy("feature").agg(
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q")
    )
    iqr = F.col("q")[2] - F.col("q")[0]
    return q.select(
        "feature",
        F.col("q")[1].alias("median"),
        F.col("q")[0].alias("q25"),
        F.col("q")[2].alias("q75"),
        F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"),
    )


def one_hot_slots(training: DataFrame, scoring: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Slot of each scoring row's value per categorical feature, null when unseen.

    The distinct training values are ranked over all features at once, in
    ranges (nulls last); a feature's slots count from its first rank. They are
    joined to the scoring values with null-safe equality. No list passes
    through the driver, and no task sees all values of a feature.
    """
    columns = list(columns)
    distinct = training.select(*columns).unpivot([], columns, "feature", "value").distinct()
    ranked = ranked_running_sum(
        distinct.withColumn("one", F.lit(1)), [F.col("feature"), F.col("value").asc_nulls_last()], "one"
    )
    firsts = ranked.groupBy("feature").agg(F.min("rank").alias("first"))
    cats = ranked.join(F.broadcast(firsts), "feature").select(
        "feature", "value", (F.col("rank") - F.col("first")).cast("int").alias("slot")
    )
    values = scoring.select("session_id", *columns).unpivot(["session_id"], columns, "feature", "value")
    joined = values.join(
        cats.withColumnRenamed("feature", "c_feature").withColumnRenamed("value", "c_value"),
        (values["feature"] == F.col("c_feature")) & values["value"].eqNullSafe(F.col("c_value")),
        "left",
    )
    return joined.select("session_id", "feature", "value", "slot")

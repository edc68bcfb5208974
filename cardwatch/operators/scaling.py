"""Standard scaling with the population standard deviation, as a saveable pipeline stage.

MLlib's ``StandardScaler`` divides by the sample standard deviation and
works on one vector column.  This stage keeps the feature columns by name,
centres them, divides by the population standard deviation (1 where that is
0) and can sit inside a ``PipelineModel`` that is saved and loaded by path.
The fit is a single aggregation; only the 2 × features fitted numbers reach
the driver.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _value(c: str) -> F.Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


class _ScalerParams(HasInputCols, HasOutputCols):
    means = Param(Params._dummy(), "means", "fitted mean of each input column",
                  typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted scale of each input column",
                 typeConverter=TypeConverters.toListFloat)


class PopulationStandardScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits mean and population standard deviation of each input column."""

    def __init__(self, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)
        if outputCols is not None:
            self._set(outputCols=outputCols)

    def fit_stats(self, df: DataFrame) -> DataFrame:
        """One row per column: position, feature, mean, std (0 replaced by 1; null without values)."""
        cols = self.getInputCols()
        one_row = df.agg(
            *[F.avg(_value(c)).alias(f"_m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(_value(c)).alias(f"_s{i}") for i, c in enumerate(cols)],
        )
        entries = [
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("feature"),
                F.col(f"_m{i}").alias("mean"),
                F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}")).alias("std"),
            )
            for i, c in enumerate(cols)
        ]
        return one_row.select(F.inline(F.array(*entries)))

    def _fit(self, df: DataFrame) -> "PopulationStandardScalerModel":
        rows = {r.feature: r for r in self.fit_stats(df).collect()}
        cols = self.getInputCols()
        means = [rows[c].mean if rows[c].mean is not None else float("nan") for c in cols]
        stds = [rows[c].std if rows[c].std is not None else float("nan") for c in cols]
        outputs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else None
        return PopulationStandardScalerModel(inputCols=cols, means=means, stds=stds, outputCols=outputs)


class PopulationStandardScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """(x − mean) / std for each input column, in place and as doubles; null stays null."""

    def __init__(self, inputCols: list[str] | None = None, means: list[float] | None = None,
                 stds: list[float] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        kwargs = {
            k: v
            for k, v in (("inputCols", inputCols), ("means", means), ("stds", stds), ("outputCols", outputCols))
            if v is not None
        }
        if kwargs:
            self._set(**kwargs)

    def stats(self) -> list[tuple[str, float, float]]:
        return list(zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.stds)))

    def _transform(self, df: DataFrame) -> DataFrame:
        outputs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else self.getInputCols()
        scaled = {}
        for (c, mean, std), out in zip(self.stats(), outputs):
            scaled[out] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)
        return df.withColumns(scaled)

"""Regression metrics on ``prediction`` and ``label``, as aggregate expressions that can share a single scan."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return the root mean squared error."""
    error = (F.col(prediction) if isinstance(prediction, str) else prediction) - F.col(
        "label"
    )
    return F.sqrt(F.avg(F.pow(error, 2)))


def mae() -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(F.col("prediction") - F.col("label")))


def label_stddev() -> Column:
    """Return the population standard deviation of the labels, or exactly 0 if they are all equal."""
    return F.when(F.min("label") < F.max("label"), F.stddev_pop("label")).otherwise(0.0)


def regression_metrics() -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``r2`` aggregates. ``r2`` is null if the label is constant."""
    r2 = 1 - F.pow(F.try_divide(rmse(), label_stddev()), 2)
    return [rmse().alias("rmse"), mae().alias("mae"), r2.alias("r2")]

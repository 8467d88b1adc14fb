"""Column expressions that the operators on texts share."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """`body` of a value that is computed once, however often `body` refers to it, also within its own lambdas."""
    return F.transform(F.array(value), body)[0]

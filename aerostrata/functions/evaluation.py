"""Control how often Spark evaluates an expensive expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so it is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projection's expressions into the filter, so text is parsed again for
    every reference. Spark cannot push down a predicate on the output of a generator.
    """
    return F.explode(F.array(expr))

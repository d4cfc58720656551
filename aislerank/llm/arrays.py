"""Array expressions that run in linear or near-linear time, for arrays built from very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an outer expression referenced in a lambda for each element, and it may
    inline a previously selected column. Binding the value to a lambda variable avoids both.
    """
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an array of non-negative integers.

    The scan doubles its stride in each of log n steps (Hillis and Steele, 1986), whereas appending
    to an accumulator would copy the array n times.
    """

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), floor(log2(greatest(size(items), lit(1)))))

        def scan_step(acc: Column, step: Column) -> Column:
            stride = F.pow(2, step).cast("int")
            return transform(
                acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
            )

        return aggregate(steps, items, scan_step)

    return bind_once(values, scan)

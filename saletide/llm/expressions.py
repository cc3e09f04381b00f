"""Column expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body and its lambdas use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def located(text: Column, pattern: str, kind: str) -> Column:
    """Kind, start, end and value of all matches of a Java pattern, left to right; positions in code points.

    The text between the matches gives their places.  The pattern must match no empty text.
    """
    empty = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)")

    def placed(found: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            def add(done: Column, i: Column) -> Column:
                start = done["at"] + F.length(F.get(gaps, i))
                value = F.get(found, i)
                span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"))
                return F.struct((start + F.length(value)).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))
            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), empty.alias("spans")), add,
                               lambda done: done["spans"])
        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), with_gaps)).otherwise(empty)
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)

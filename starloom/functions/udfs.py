"""Extension points: Python UDFs and SQL-defined functions.

The jobs in this package use built-in expressions, which stay inside
generated code.  These helpers show the supported ways to add custom logic
when a built-in cannot express it, fastest first:

* SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``) are inlined
  into the plan like any built-in expression;
* pandas UDFs exchange Arrow batches with Python workers;
* Arrow-backed Python UDFs call a plain function per value.
"""

from __future__ import annotations

import re
import sys
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.weblog import ACCESS_LOG_PATTERN

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOG_FIELDS = ("host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol",
               "response_code", "content_size")
_LOG_RE = re.compile(ACCESS_LOG_PATTERN)


@F.pandas_udf(T.IntegerType())
def hour_of_epoch_ms(ms: pd.Series) -> pd.Series:
    """UTC hour (0-23) of epoch milliseconds, vectorized over Arrow batches."""
    return pd.to_datetime(ms, unit="ms", utc=True).dt.hour.astype("Int32")


def _line_to_map(line: str | None) -> dict[str, str]:
    if line is None:
        return {}
    m = _LOG_RE.match(line)
    return dict(zip(_LOG_FIELDS, m.groups())) if m else {}


log_line_to_map = F.udf(_line_to_map, T.MapType(T.StringType(), T.StringType()), useArrow=True)
log_line_to_map.__doc__ = "Access-log line to a map of its nine fields; empty for a malformed line."


def map_to_columns(df: DataFrame, map_col: str, keys: tuple[str, ...] = _LOG_FIELDS) -> DataFrame:
    """Expand the entries of a map column into one column per key."""
    return df.select("*", *[F.try_element_at(F.col(map_col), F.lit(k)).alias(k) for k in keys])


def register_python_functions(spark: SparkSession) -> None:
    """Make the Python UDFs callable from SQL."""
    spark.udf.register("hour_of_epoch_ms", hour_of_epoch_ms)
    spark.udf.register("log_line_to_map", log_line_to_map)


def register_sql_functions(spark: SparkSession) -> None:
    """Scalar SQL functions, inlined by the optimizer."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION month_start(d DATE) RETURNS DATE RETURN trunc(d, 'MM')")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION month_end(d DATE) RETURNS DATE RETURN last_day(d)")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION capitalized(s STRING) RETURNS STRING "
        "RETURN concat(upper(substring(s, 1, 1)), lower(substring(s, 2)))"
    )


def register_stock_functions(spark: SparkSession, inventory: DataFrame, rental: DataFrame) -> tuple[str, str]:
    """Table functions ``copies_in_stock(film, store)`` and
    ``copies_out_of_stock(film, store)`` over the given tables.

    Returns the two function names; each call is planned as a semi- or
    anti-join against open rentals.
    """
    tag = uuid.uuid4().hex[:8]
    inv, ren = f"inventory_{tag}", f"rental_{tag}"
    inventory.createOrReplaceTempView(inv)
    rental.createOrReplaceTempView(ren)
    names = (f"copies_in_stock_{tag}", f"copies_out_of_stock_{tag}")
    for name, test in zip(names, ("NOT EXISTS", "EXISTS")):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(f BIGINT, s BIGINT) "
            f"RETURNS TABLE (inventory_id BIGINT) RETURN "
            f"SELECT i.inventory_id FROM {inv} i WHERE i.film_id = f AND i.store_id = s AND {test} "
            f"(SELECT 1 FROM {ren} r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)"
        )
    return names

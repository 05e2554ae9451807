"""Column expressions shared by many operators."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, lit, log1p, trunc
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField
from pyspark.sql.internal import InternalFunction

from scoremill.functions.sql_text import identifier, literal


def column(name: str) -> Column:
    """Return the column named exactly ``name``, even if the name contains a dot."""
    return col(identifier(name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in ``df``. Spark sorts NaN above all numbers, but this library treats it as missing."""

    def field_sql(field: StructField) -> str:
        name = identifier(field.name)
        return (
            f"if(isnan({name}), NULL, {name}) AS {name}"
            if is_floating(field.dataType)
            else name
        )

    return df.selectExpr(*map(field_sql, df.schema))


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating-point and can therefore contain NaN."""
    return isinstance(data_type, FloatType | DoubleType)


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({identifier(name)}), NULL)"


def event_flag(label_col: str) -> Column:
    """Convert the label to a long. Values other than 0 and 1 fail the job, as they would silently corrupt counts."""
    name = identifier(label_col)
    error_message = literal(f"the label {label_col} must be 0 or 1 in every row")
    return expr(
        f"CASE double({name}) WHEN 0 THEN 0L WHEN 1 THEN 1L ELSE raise_error({error_message}) END"
    )


def period_start(timestamp_col: str, period: str) -> Column:
    """Truncate the timestamp to the first day of its calendar ``period``, either 'month' or 'quarter'."""
    return trunc(column(timestamp_col).cast("date"), period)


def is_before(timestamp_col: str, cutoff_date: date) -> Column:
    """Return whether the timestamp is before the start of ``cutoff_date``."""
    return column(timestamp_col).cast("date") < lit(cutoff_date.isoformat()).cast(
        "date"
    )


def margin_to_probability(margin: Column) -> Column:
    """Convert log-odds to a probability of default."""
    return 1 / (1 + exp(-margin))


def log_loss(margin: Column, n: Column, events: Column) -> Column:
    """Compute the total logistic loss of ``n`` rows with this margin, in a stable form that avoids overflow."""
    return (
        n * (greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin)))) - events * margin
    )


def deterministic_sum(name: str) -> Column:
    """Sum a floating-point column so that the result is independent of row order.

    Each value is split into an integer part, a multiple of 2 ** -20 and a remainder. Each component sums exactly as a
    double until the total exceeds 2 ** 53 or the remainders span over 53 bits; beyond that only the last bit can vary.
    """
    value = f"double({identifier(name)})"
    fraction = f"({value} - rint({value}))"
    quantized = f"rint({fraction} * 1048576D) / 1048576D"
    return expr(
        f"sum(rint({value})) + (sum({quantized}) + sum({fraction} - {quantized}))"
    )


def collect_top_k(values: Column, k: int) -> Column:
    """Aggregate the ``k`` largest values into a descending array, buffering at most ``k`` values.

    Spark uses this aggregate internally for its recommender but does not yet expose it in ``pyspark.sql.functions``.
    """
    args = values, lit(k), lit(False)
    return InternalFunction._invoke_internal_function_over_columns(
        "collect_top_k", *args
    )

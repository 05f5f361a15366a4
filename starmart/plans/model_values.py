"""Expressions that apply a model column's transformation rules, type cast and default value."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from starmart.functions.dates import parse_date
from starmart.functions.keys import date_key
from starmart.functions.numbers import parse_decimal
from starmart.plans.data_model import DATE_KEY, SUBTRACT, TEXT_RULES, ColumnModel


def compute_column(inputs: Sequence[tuple[Column, str]], column: ColumnModel) -> Column:
    """Compute a column from its (value, type) inputs. Subtraction takes two inputs; all other rules take one."""
    if SUBTRACT not in column.rules:
        return apply_rules(*inputs[0], column)
    # Leaves enough precision for any difference, so an out-of-range result becomes null instead of failing.
    operand_type = "decimal(37,12)"
    left, right = (
        convert(value, value_type, operand_type) for value, value_type in inputs
    )
    return convert(left - right, operand_type, column.data_type.lower())


def apply_rules(value: Column, value_type: str, column: ColumnModel) -> Column:
    for rule in column.rules:
        if rule in TEXT_RULES:
            value = TEXT_RULES[rule](value.cast("string"))
            value_type = "date" if rule == "DATE_CAST" else "string"
        elif rule == DATE_KEY:
            value = date_key(convert(value, value_type, "date"))
            value_type = "int"
    return convert(value, value_type, column.data_type.lower())


def convert(value: Column, from_type: str, to_type: str) -> Column:
    """Cast a value to ``to_type``, returning null if it cannot be converted."""
    if from_type == to_type:
        return value
    if from_type == "string" and to_type == "date":
        return parse_date(value)
    if from_type == "string" and to_type.startswith("decimal"):
        return parse_decimal(value, to_type)
    if "string" not in (from_type, to_type) and from_type.startswith(
        ("date", "timestamp")
    ) != (to_type == "date"):
        return lit(None).cast(to_type)
    if from_type.startswith("decimal") and to_type in ("int", "bigint"):
        value = F.round(value)
    return value.try_cast(to_type)


def apply_default(value: Column, column: ColumnModel) -> Column:
    return (
        value
        if column.default is None
        else coalesce(value, lit(column.default).cast(column.data_type))
    )

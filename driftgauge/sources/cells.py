"""SQL expressions for parsing CSV cells into typed values."""

from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType

from driftgauge.operators.columns import quoted

# Missing-value markers used by spreadsheets, pandas, R and databases.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

_INFINITY_PATTERN = "(?i)^[+-]?inf(inity)?$"
_NUMBER_PATTERN = "^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def parse_cell(column: str, data_type: DataType, display_name: str) -> str:
    """Build SQL to parse a column. A malformed cell raises an error naming its file and column.

    Strings are unchanged, except that null markers and infinities become null. Doubles keep NaN
    and infinities, which are treated as missing downstream. Integers may be written as 1.0, as
    pandas does in columns with missing values; fractional values become null.
    """
    cell = quoted(column)
    if data_type == StringType():
        has_f = f"(contains({cell}, 'f') OR contains({cell}, 'F'))"
        is_infinite = _predicate_without_codegen(cell, f"RLIKE '{_INFINITY_PATTERN}'")
        return (
            f"if({cell} IN {NULL_MARKERS} OR {has_f} AND {is_infinite}, NULL, {cell})"
        )
    if data_type == IntegerType():
        return whole_number_or_null(parse_cell(column, DoubleType(), display_name))
    supports_nan = data_type == DoubleType()
    null_markers = tuple(
        marker
        for marker in NULL_MARKERS
        if not (supports_nan and marker.lower() == "nan")
    )
    escaped_name = display_name.replace("\\", "\\\\").replace("'", "\\'")
    error_message = f"concat(_metadata.file_path, ' has an unreadable value in column {escaped_name}: ', {cell})"
    is_padded_null = _predicate_without_codegen(f"trim({cell})", f"IN {null_markers}")
    null_or_error = f"if({is_padded_null}, NULL, raise_error({error_message}))"
    value = f"coalesce(try_cast({cell} AS {data_type.simpleString()}), {null_or_error})"
    return f"if({cell} NOT IN {null_markers}, {value}, NULL)"


def whole_number_or_null(double_expr: str) -> str:
    """Build SQL that returns a double if it is a whole number, and null otherwise."""
    return f"if({double_expr} % 1 = 0, {double_expr}, NULL)"


def share_of_numbers(column: str) -> str:
    """Build SQL for the fraction of non-null strings that are numeric; null if all are null."""
    return f"avg(int({quoted(column)} RLIKE '{_NUMBER_PATTERN}'))"


def _predicate_without_codegen(expr: str, condition: str) -> str:
    """Build SQL that wraps a rarely evaluated predicate in a lambda.

    The lambda disables whole-stage code generation for cell parsing. Otherwise, all columns of a
    wide table would be read in a single method that is too large for the JVM to compile.
    """
    return f"exists(array({expr}), cell -> cell {condition})"

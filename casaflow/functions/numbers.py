"""Number and date parsing for dirty text, and exact integer arithmetic."""

from casaflow.functions.sql import regex_full_match

INTEGER_PATTERN = "-?[0-9]++"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?"


def digits_to_int(text: str) -> str:
    """Concatenate all ASCII digits into an int: "85,50 m²" gives 8550. Return 0 if none, null on overflow."""
    return f"try_cast(concat_ws('', '0', regexp_replace({text}, '[^0-9]+', '')) AS INT)"


def parse_int(text: str) -> str:
    """Parse a digits-only string as an int. Return null for anything else."""
    return f"if({regex_full_match(text, '[0-9]++')}, try_cast({text} AS INT), NULL)"


def parse_number(text: str, sql_type: str) -> str:
    """Parse a plain decimal as `sql_type`, or return null. Integer types truncate; doubles also accept NaN."""
    if sql_type == "double":
        value = f"if(abs(double({text})) = double('inf'), NULL, double({text}))"
        return f"if({regex_full_match(text, DECIMAL_PATTERN + '|NaN')}, {value}, NULL)"
    return f"if({regex_full_match(text, DECIMAL_PATTERN)}, try_cast(substring_index({text}, '.', 1) AS {sql_type}), NULL)"


def parse_iso_date(text: str) -> str:
    """Parse a valid date in strict yyyy-MM-dd format. Return null for anything else."""
    return f"if({regex_full_match(text, '(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}')}, try_cast({text} AS DATE), NULL)"


def is_known(number: str) -> str:
    """Check that a number is neither null nor NaN."""
    return f"({number} IS NOT NULL AND NOT isnan({number}))"


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({number}) < double('inf'))"


def rounded_mean(total: str, count: str) -> str:
    """Compute `total / count` as an int, rounding half away from zero, without floating-point arithmetic."""
    divisor = f"nullif({count}, 0)"
    return f"int({total} div {divisor} + 2 * ({total} % {divisor}) div {divisor})"

"""Strict JSON parsing.

By default, `from_json` accepts single quotes, ignores trailing content and returns partial results for a
truncated document. To reject incomplete downloads, the text is wrapped in an envelope object whose final
sentinel field is only parsed if everything before it is well-formed. Text with trailing object members
would still pass that check, so it must also parse when wrapped in an array.
"""

from casaflow.functions.sql import let, literal

_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"


def _parse_with_envelope(text: str, schema: str = "complete boolean") -> str:
    envelope = f"""concat('{{"document":', {text}, ',"complete":true}}')"""
    return f"from_json({envelope}, {literal(schema)}, {_JSON_OPTIONS})"


def parse_json(text: str, sql_type: str) -> str:
    """Parse `text` as `sql_type`, or return null unless all of it is valid JSON. Fields of the wrong type are null."""
    # Spark flags both syntax errors and type mismatches as corrupt. Reparsing without field types tells them apart.
    valid_in_object = f"if(parsed.flaw IS NULL, parsed.complete, {_parse_with_envelope(text)}.complete)"
    valid_in_array = _parse_with_envelope(f"concat('[', {text}, ']')") + ".complete"
    parsed = _parse_with_envelope(
        text, f"document {sql_type}, complete boolean, flaw string"
    )
    return let(
        "parsed",
        parsed,
        f"if({valid_in_object} AND {valid_in_array}, parsed.document, NULL)",
    )

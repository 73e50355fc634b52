"""Parse raw chat updates into commands and arguments. All transformations are row-wise, so they support streaming."""

from pyspark.sql import DataFrame

from casaflow.frames import with_columns_no_pushdown, repartition_small_input
from casaflow.functions.json_text import parse_json
from casaflow.functions.sql import literal, map_values

UPDATE_SCHEMA = (
    "struct<update_id: bigint, message: struct<chat: struct<id: string>, text: string>>"
)

# User-facing command and argument names.
COMMAND_ACTIONS = {"buscar": "search", "tasar": "valuation", "ayuda": "help"}
ARGUMENTS = (
    "operacion",
    "ubicacion",
    "ambientes",
    "precio",
    "moneda",
    "tipo",
    "superficie",
)

# Both patterns use possessive quantifiers, so matching time is linear in the text length.
_COMMAND_PATTERN = r"\A/(\w++)(\s++\w++=\w[\w\s,*+=]*+)?\z"
# Matches a comma-separated field with exactly one "=" after stripping outer whitespace, then trailing "=" signs.
_KEY_VALUE_PATTERN = (
    r"(?:\A|,)\s*+([^,=]*+)=([^,=]++(?==)|(?:\s*+[^,=\s]++)++)=*+\s*+(?=,|\z)"
)


def extract_update_fields(updates: DataFrame) -> DataFrame:
    """Extract `update_id`, `chat_id` and `message_text`. The last two are null unless the update has both."""
    parsed = with_columns_no_pushdown(
        repartition_small_input(updates, "event_id"),
        payload=parse_json("body", UPDATE_SCHEMA),
    )
    return parsed.selectExpr(
        "event_id",
        "ts",
        "payload.update_id",
        "if(payload.message.text IS NULL, NULL, payload.message.chat.id) AS chat_id",
        "if(payload.message.chat.id IS NULL, NULL, payload.message.text) AS message_text",
    )


def extract_messages(updates: DataFrame) -> DataFrame:
    """Extract the update fields and keep only text messages."""
    return extract_update_fields(updates).filter("chat_id IS NOT NULL")


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse each update into `command`, `action`, string `ARGUMENTS` and a count of unknown keys (`other_keys`).

    Non-command messages get the command "default". Non-message updates get a null action.
    """
    command_pattern = literal(_COMMAND_PATTERN)
    key_value_pattern = literal(_KEY_VALUE_PATTERN)
    commands = with_columns_no_pushdown(
        extract_update_fields(updates),
        command=f"coalesce(get(regexp_extract_all(message_text, {command_pattern}, 1), 0), 'default')",
        arguments=f"regexp_extract(message_text, {command_pattern}, 2)",
    )
    # Reverse the arrays so that a duplicate key resolves to its last value.
    key_values = commands.selectExpr(
        "*",
        f"reverse(regexp_extract_all(arguments, {key_value_pattern}, 1)) AS keys",
        f"reverse(regexp_extract_all(arguments, {key_value_pattern}, 2)) AS given",
    )
    return key_values.selectExpr(
        "event_id",
        "ts",
        "chat_id",
        "command",
        f"if(chat_id IS NULL, NULL, {map_values('command', COMMAND_ACTIONS, 'greeting')}) AS action",
        *(
            f"get(given, int(array_position(keys, '{name}')) - 1) AS {name}"
            for name in ARGUMENTS
        ),
        f"size(array_except(keys, array({', '.join(map(literal, ARGUMENTS))}))) AS other_keys",
    )

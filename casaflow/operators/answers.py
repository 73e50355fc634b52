"""Chat back end: validate parsed commands and build replies."""

from pyspark.sql import DataFrame

from casaflow.frames import (
    aggregate,
    null_safe_join,
    top_n_per_key,
    union_all,
    with_columns,
)
from casaflow.functions import replies
from casaflow.functions.numbers import parse_int
from casaflow.functions.sql import case_when
from casaflow.functions.vocabulary import parse_operation
from casaflow.operators import search, valuation

REPLY_COLUMNS = ("event_id", "chat_id", "action", "reply")

_LINE_ORDER = (*search.PRICE_ORDER, "line")


def _any_invalid_integer(*columns: str) -> str:
    return " OR ".join(
        f"{name} IS NOT NULL AND {parse_int(name)} IS NULL" for name in columns
    )


def validate_commands(commands: DataFrame) -> DataFrame:
    """Parse numeric arguments as integers and add `outcome`: "ignored", "bad_args" or "answered".

    Searches require an operation and ignore unknown keys. Valuations require a location and reject unknown keys.
    """
    is_invalid_search = f"""
        operacion IS NULL OR {parse_operation("operacion")} IS NOT NULL AND ({_any_invalid_integer("ambientes", "precio")})
    """
    is_invalid_valuation = f"""
        ubicacion IS NULL OR other_keys > 0 OR coalesce(operacion, precio, moneda) IS NOT NULL
        OR {_any_invalid_integer("ambientes", "superficie")}
    """
    has_bad_args = f"action = 'search' AND ({is_invalid_search}) OR action = 'valuation' AND ({is_invalid_valuation})"
    return with_columns(
        commands,
        outcome=case_when(
            {"ignored": "action IS NULL", "bad_args": has_bad_args}, "answered"
        ),
        **{name: parse_int(name) for name in ("ambientes", "precio", "superficie")},
    )


def _filter_answerable(commands: DataFrame, action: str) -> DataFrame:
    return commands.filter(f"outcome = 'answered' AND action = '{action}'")


def select_search_candidates(listings: DataFrame) -> DataFrame:
    """Return the listings that can appear in a search reply. Searching them is equivalent to using the full table."""
    projected = listings.select("operation", *search.HIT_COLUMNS)
    return top_n_per_key(
        projected,
        ["operation", *search.FILTER_COLUMNS],
        search.PRICE_ORDER,
        search.MAX_HITS,
    ).drop("hit_no")


def build_search_replies(commands: DataFrame, listings: DataFrame) -> DataFrame:
    """Return `REPLY_COLUMNS` and the `hits` count for each valid search. Identical searches share one reply text."""
    searches = search.with_search_keys(_filter_answerable(commands, "search"))
    matches = search.find_top_matches_per_filter(
        searches, listings, _LINE_ORDER, line=replies.format_listing_line()
    )
    reply_lines = aggregate(
        matches,
        search.SEARCH_KEYS,
        lines="sort_array(collect_list((hit_no, line))).line",
    )
    return null_safe_join(searches, reply_lines, search.SEARCH_KEYS, "left").selectExpr(
        "event_id",
        "chat_id",
        "action",
        "coalesce(array_size(lines), 0) AS hits",
        f"{replies.format_search_reply('lines')} AS reply",
    )


def build_valuation_replies(
    commands: DataFrame, price_cells: DataFrame, rate: float | None
) -> DataFrame:
    """Return `REPLY_COLUMNS` and the ARS and USD values for each valid valuation request."""
    return valuation.with_valuations(
        _filter_answerable(commands, "valuation"), price_cells, rate
    ).selectExpr(
        "event_id",
        "chat_id",
        "action",
        "value_ars",
        "value_usd",
        f"{replies.format_valuation_reply('value_ars', 'value_usd')} AS reply",
    )


def build_all_replies(
    commands: DataFrame, listings: DataFrame, price_cells: DataFrame, rate: float | None
) -> DataFrame:
    """Return `REPLY_COLUMNS` for every answerable message. The sender supplies the static help and greeting text."""
    static_replies = commands.filter("action IN ('help', 'greeting')").selectExpr(
        "*", "string(NULL) AS reply"
    )
    reply_dfs = (
        build_search_replies(commands, listings),
        build_valuation_replies(commands, price_cells, rate),
        static_replies,
    )
    return union_all(df.selectExpr(*REPLY_COLUMNS) for df in reply_dfs)


def unanswered(commands: DataFrame) -> DataFrame:
    """Return the updates that get no reply, with their `outcome`."""
    return commands.filter("outcome != 'answered'").selectExpr(
        "event_id", "chat_id", "action", "outcome"
    )

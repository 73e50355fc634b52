"""How the chat and the search are used: load, visits, active chats and favourite searches."""

from pyspark.sql import DataFrame

from casaflow.frames import aggregate, with_columns

SESSION_GAP_MINUTES = 30
ACTIVITY_WINDOW_DAYS = (1, 7, 30)

# Sketches of 2^14 registers estimate distinct counts with a standard error below 1 percent.
DISTINCT_SKETCH_BITS = 14

MIN_FREQUENT_SHARE = 0.005
# A frequent-items sketch of this size miscounts by at most 0.035 percent of all rows.
MAX_TRACKED_SEARCHES = 10_000

_SEARCH_SCHEMA = "operacion string, ubicacion string, ambientes int"
_SESSION_COUNT_COLUMNS = ("messages", "searches", "valuations")


def hourly_commands(commands: DataFrame) -> DataFrame:
    """Updates per clock hour and action, "ignored" for those that are no message. Works on streams."""
    # `date_trunc` would pass through the session's time zone.
    hour_start = (
        "make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), 0, 0) AS hour_start"
    )
    return aggregate(
        commands,
        [hour_start, "coalesce(action, 'ignored') AS action"],
        updates="count(*)",
    )


def build_partial_sessions(commands: DataFrame) -> DataFrame:
    """Messages summed per chat and slot of the day as long as the session gap, as pieces of sessions.

    A slot never holds a gap, so this loses nothing, and it leaves even the busiest chat 48 rows a day.
    """
    slot = f"(60 * hour(ts) + minute(ts)) div {SESSION_GAP_MINUTES} AS slot"
    return aggregate(
        commands.filter("chat_id IS NOT NULL"),
        ["chat_id", "date(ts) AS day", slot],
        started_at="min(ts)",
        ended_at="max(ts)",
        messages="count(*)",
        searches="count_if(action = 'search')",
        valuations="count_if(action = 'valuation')",
    ).drop("day", "slot")


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Join each chat's sessions or bursts that overlap or lie at most the session gap apart."""
    in_order = "PARTITION BY chat_id ORDER BY started_at, ended_at"
    busy_until = f"max(ended_at) OVER ({in_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    marked = with_columns(
        pieces,
        continues=f"started_at <= {busy_until} + INTERVAL {SESSION_GAP_MINUTES} MINUTES",
    )
    numbered = with_columns(
        marked, session_start=f"max(if(continues, NULL, started_at)) OVER ({in_order})"
    )
    return aggregate(
        numbered,
        ["chat_id", "session_start AS started_at"],
        ended_at="max(ended_at)",
        **{count: f"sum({count})" for count in _SESSION_COUNT_COLUMNS},
    )


def estimate_active_chats(messages: DataFrame) -> DataFrame:
    """Per day with messages: their number, and estimates of the different chats in the last `ACTIVITY_DAYS`.

    The log is reduced to one sketch per day; only those sketches are merged into the longer periods.
    """
    days = aggregate(
        messages,
        ["date(ts) AS day"],
        messages="count(*)",
        chats=f"hll_sketch_agg(chat_id, {DISTINCT_SKETCH_BITS})",
    )
    estimates = {
        f"chats_{period}d": f"hll_sketch_estimate(hll_union_agg(chats) FILTER (WHERE age < {period}))"
        for period in ACTIVITY_WINDOW_DAYS
    }
    return aggregate(
        days.selectExpr(
            "*", f"explode(sequence(0, {max(ACTIVITY_WINDOW_DAYS) - 1})) AS age"
        ),
        ["date_add(day, age) AS active_on"],
        messages="sum(messages) FILTER (WHERE age = 0)",
        **estimates,
    ).filter("messages IS NOT NULL")


def find_frequent_searches(
    searches: DataFrame, share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """The combinations of operation, place and rooms that make up about `share` of the searches or more.

    One pass fills a fixed-size sketch. The cut lies at three quarters of the share, so that the sketch's error
    neither loses a search above the share nor admits one below half of it.
    """
    cut = 0.75 * share
    search = "to_json(struct(lower(operacion) AS operacion, ubicacion, ambientes))"
    top = f"approx_top_k({search}, {int(1 / cut) + 1}, {MAX_TRACKED_SEARCHES}) AS top"
    return (
        searches.selectExpr(top, "count(*) AS total")
        .selectExpr("inline(top)", "total")
        .filter(f"count >= {cut} * total")
        .selectExpr(
            f"from_json(item, '{_SEARCH_SCHEMA}') AS search",
            "count AS estimated_requests",
        )
        .selectExpr("search.*", "estimated_requests")
    )

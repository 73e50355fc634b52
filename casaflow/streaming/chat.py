"""Streaming jobs that process chat updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casaflow.frames import aggregate, cached, with_columns
from casaflow.jobs.chat import ChatResponder
from casaflow.operators import answers, commands, usage
from casaflow.schemas import parse_column_types
from casaflow.scratch import materialised
from casaflow.sources.stored import BatchMarker, StoredTable
from casaflow.streaming.runtime import StreamRunConfig

UNIQUE_UPDATES_SCHEMA = "update_id bigint, chat_id string, message_text string"


def start_reply_stream(
    updates: DataFrame, responder: ChatResponder, config: StreamRunConfig
) -> StreamingQuery:
    """Write replies to incoming updates to the responder's outbox.

    Search candidates and price aggregates are materialised once at startup, so micro-batches do not rescan the
    listings or the history. Restart the query to pick up newer listings or a newer exchange rate.
    """
    listings = materialised(
        answers.select_search_candidates(responder.listings()), "searchable-listings"
    )
    price_cells = materialised(responder.price_cells(), "price-cells")
    fx_rate = responder.rate()

    def process_batch(batch_df: DataFrame, batch: BatchMarker) -> None:
        with cached(
            answers.validate_commands(commands.parse_updates(batch_df))
        ) as validated:
            responder.unanswered.append(answers.unanswered(validated), batch)
            responder.outbox.append(
                answers.build_all_replies(validated, listings, price_cells, fx_rate),
                batch,
            )

    return config.each_batch(updates, process_batch)


def unique_updates(
    updates: DataFrame,
    path: str,
    config: StreamRunConfig,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Deduplicate messages and append them to `path`, regardless of how late duplicates arrive.

    The state holds one digest per message. If the redelivery window is known, set `forget_after` (e.g. "7 days")
    to bound the state with a watermark, at the cost of dropping any update that arrives later than that.
    """
    messages = commands.extract_messages(updates).filter("update_id IS NOT NULL")
    keyed = with_columns(
        messages,
        digest="unhex(sha2(to_json(struct(update_id, chat_id, message_text)), 256))",
    )
    if forget_after:
        watermarked = with_columns(keyed, received="timestamp(ts)").withWatermark(
            "received", forget_after
        )
        deduplicated = watermarked.dropDuplicatesWithinWatermark(["digest"])
    else:
        deduplicated = keyed.dropDuplicates(["digest"])
    return config.with_state_on_disk().append_to(
        deduplicated.selectExpr(*parse_column_types(UNIQUE_UPDATES_SCHEMA)), path
    )


def hourly_commands(
    updates: DataFrame, counts_path: str, config: StreamRunConfig
) -> StreamingQuery:
    """Upsert update counts per hour and action. The state grows by five counters per hour."""
    counts = usage.hourly_commands(commands.parse_updates(updates))
    return config.upsert_into(counts, counts_path, ["hour_start", "action"])


def chat_sessions(
    updates: DataFrame, sessions_path: str, config: StreamRunConfig
) -> StreamingQuery:
    """Incrementally sessionise chat updates into a table partitioned by the `ended_on` date.

    Spark's session windows emit only closed sessions and drop late rows, so the stored table serves as the state
    instead. Each batch reads only the sessions within its time range and rewrites only the partitions containing
    sessions that it extends. New sessions are appended.
    """
    table = StoredTable(updates.sparkSession, sessions_path, partition_by=["ended_on"])
    gap = f"INTERVAL {usage.SESSION_GAP_MINUTES} MINUTES"

    def build_sessions(partial_sessions: DataFrame) -> DataFrame:
        return with_columns(
            usage.merge_sessions(partial_sessions), ended_on="date(ended_at)"
        )

    def find_affected_sessions(partial_sessions: DataFrame) -> DataFrame:
        start, end = partial_sessions.selectExpr(
            f"min(started_at) - {gap}", f"max(ended_at) + {gap}"
        ).first()
        range_filter = (
            f"ended_on >= DATE'{start}' AND started_at <= TIMESTAMP_NTZ'{end}'"
            if start
            else "false"
        )
        # A chat has at most 48 partial sessions per day, so its intervals can be collected into one row.
        spans = aggregate(
            partial_sessions,
            ["chat_id"],
            spans="collect_list(struct(started_at, ended_at))",
        )
        overlap_filter = f"exists(spans, span -> span.started_at <= ended_at + {gap} AND started_at <= span.ended_at + {gap})"
        return (
            table.read_with_origins()
            .filter(range_filter)
            .join(spans, "chat_id")
            .filter(overlap_filter)
            .drop("spans")
        )

    def process_batch(batch_df: DataFrame, batch: BatchMarker) -> None:
        with cached(
            usage.build_partial_sessions(commands.parse_updates(batch_df))
        ) as partial_sessions:
            if not table.exists():
                table.append(
                    build_sessions(partial_sessions).hint("rebalance", "ended_on"),
                    batch,
                )
                return
            with cached(find_affected_sessions(partial_sessions)) as outdated:
                merged = build_sessions(
                    partial_sessions.unionByName(
                        outdated.select(partial_sessions.columns)
                    )
                )
                table.revise(outdated, ["chat_id", "started_at"], merged, batch)

    return config.each_batch(updates, process_batch)

"""Spelling suggestions for location names in requests."""

from pyspark.sql import DataFrame

from casaflow.frames import aggregate, null_safe_join, with_columns
from casaflow.functions.sql import named_struct
from casaflow.functions.text import normalize_name

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1


def _extract_segment(text: str, name_length: str, index: str, offset: str = "0") -> str:
    """Return SQL for a blocking key: segment `index` of `text` for a name of `name_length`, shifted by `offset`."""
    start, end = (
        f"int({name_length} * ({boundary}) div {_NUM_SEGMENTS})"
        for boundary in (index, f"{index} + 1")
    )
    segment = f"substr({text}, greatest({start} + {offset}, 0) + 1, {end} - {start})"
    return named_struct(name_length=name_length, index=index, piece=segment)


def suggest_locations(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Match each unknown `ubicacion` to the closest neighborhood within `MAX_EDIT_DISTANCE`, ignoring case and accents.

    Each name is split into `MAX_EDIT_DISTANCE + 1` segments, so any match contains at least one segment unchanged
    and near its original position. Using segments as join keys finds every match without a cross join.
    """
    known_locations = aggregate(
        listings.filter("neighborhood != ''"), ["neighborhood"], live_rows="count(*)"
    )
    requested_locations = aggregate(
        requests.filter("ubicacion IS NOT NULL"), ["ubicacion"], requests="count(*)"
    )
    unmatched = null_safe_join(
        requested_locations,
        known_locations.selectExpr("neighborhood AS ubicacion"),
        ["ubicacion"],
        "left_anti",
    )
    unmatched = with_columns(unmatched, typed=normalize_name("ubicacion"))

    segment_index_expr = f"explode(sequence(0, {_NUM_SEGMENTS - 1})) AS index"
    name_segments = known_locations.selectExpr(
        "*", f"{normalize_name('neighborhood')} AS name", segment_index_expr
    ).selectExpr(
        "* EXCEPT (index)",
        f"{_extract_segment('name', 'length(name)', 'index')} AS part",
    )
    probes = (
        unmatched.selectExpr("typed", segment_index_expr)
        .selectExpr(
            "*",
            f"explode(sequence(length(typed) - {MAX_EDIT_DISTANCE}, length(typed) + {MAX_EDIT_DISTANCE})) AS name_length",
        )
        .selectExpr("*", "explode(sequence(-index, index)) AS shift")
        .selectExpr(
            "typed",
            f"{_extract_segment('typed', 'name_length', 'index', 'shift')} AS part",
        )
        .distinct()
    )
    candidates = with_columns(
        probes.join(name_segments, "part"),
        distance=f"levenshtein(typed, name, {MAX_EDIT_DISTANCE})",
    )
    best_matches = aggregate(
        candidates.filter("distance >= 0"),
        ["typed"],
        best="min(struct(distance, -live_rows, neighborhood))",
    )
    return null_safe_join(unmatched, best_matches, ["typed"], "left").selectExpr(
        "ubicacion", "requests", "best.neighborhood AS suggestion", "best.distance"
    )


def with_corrected_locations(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Replace each unknown `ubicacion` with its suggested spelling, if there is one."""
    corrections = suggest_locations(requests, listings).select(
        "ubicacion", "suggestion"
    )
    with_suggestions = null_safe_join(requests, corrections, ["ubicacion"], "left")
    return with_columns(
        with_suggestions, ubicacion="coalesce(suggestion, ubicacion)"
    ).drop("suggestion")

"""Test scalar expressions on synthetic edge-case inputs."""

from datetime import date

import pytest
from casaflow.functions.sql import literal
from tests.support import evaluate


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "a\\b\\",
        "${env:HOME}",
        "line\nbreak",
        "%_\\%",
        "😀",
        -0.1,
        float("inf"),
        date(2020, 1, 2),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values

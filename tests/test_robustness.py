"""Odd input that must not lose rows: deep nesting, emptied days, late and split files."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from trendscope.functions.json_fields import number_value
from trendscope.operators.enrich import PROMPT_INTRO
from trendscope.schemas import CATEGORIES, MATURITY_TIERS
from trendscope.sources.signals import read_signals

DAY = dt.date(2026, 1, 2)


def test_number_texts(spark):
    texts = {"0.9": 0.9, " 1e-1 ": 0.1, ".5": 0.5, "0.9f": None, "0.9d": None, "": None}
    df = spark.createDataFrame([(t, json.dumps(t)) for t in texts], "t string, j string")
    assert {r.t: r.v for r in df.select("t", number_value(F.parse_json("j")).alias("v")).collect()} == texts


def test_prompt_names_every_label():
    assert all(label in PROMPT_INTRO for label in [*CATEGORIES, *MATURITY_TIERS])

"""Stored histories, registration, published orders and Z-order layouts on small inputs made up for these tests."""

import os
import random
from dataclasses import replace

from helpers import  order
from pyspark.sql import functions as F

from tidemark.operators.contracts import load_contract
from tidemark.operators.zorder import bucket_boundaries, bucket_of


def files(root):
    return {name: os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_strings_with_a_long_common_prefix_fill_many_buckets(spark):
    ids = spark.range(2000).select(F.format_string("customer-of-the-shop-%06d", "id").alias("name"))
    bounds = bucket_boundaries(ids, {"name": F.col("name")}, 64)["name"]
    assert ids.select(bucket_of(F.col("name"), bounds).alias("b")).distinct().count() == 64

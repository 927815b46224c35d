"""Reading sources with their declared schemas."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from callrecon.operators.columns import MissingColumnError
from callrecon.sources import schemas
from callrecon.sources.tables import Sources, read_table


def test_sources_read_with_declared_types(spark, small):
    src = Sources.from_folder(spark, small)
    assert src.verifications.schema == schemas.SALES_VERIFICATION
    assert src.calls.schema == schemas.CALLS
    assert src.history.columns == [f.name for f in schemas.HISTORY.fields]


def test_changed_upstream_type_fails_loudly(spark, small):
    folder = tempfile.mkdtemp(prefix="callrecon-sources-")
    contacts = spark.read.parquet(os.path.join(small, "contacts.parquet")).withColumn("id", F.col("id").cast("string"))
    contacts.write.parquet(os.path.join(folder, "contacts.parquet"))
    with pytest.raises(Exception):
        read_table(spark, folder, "contacts").collect()


def test_missing_source_column_is_named(spark, small):
    folder = tempfile.mkdtemp(prefix="callrecon-sources-")
    contacts = spark.read.parquet(os.path.join(small, "contacts.parquet")).withColumnRenamed("phone", "telephone")
    contacts.write.parquet(os.path.join(folder, "contacts.parquet"))
    with pytest.raises(MissingColumnError, match="phone"):
        read_table(spark, folder, "contacts")

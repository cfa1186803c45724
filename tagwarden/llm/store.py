"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tagwarden.tables import shared_dir


def shared_folder(df: DataFrame, purpose: str) -> str:
    """A new path below ``spark.checkpoint.dir``."""
    return f"{shared_dir(df.sparkSession)}/tagwarden-llm/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back: its lineage ends there, and a lost executor loses nothing."""
    path = shared_folder(df, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

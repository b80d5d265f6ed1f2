"""Groups of tables that are replaced together, in one step.

A new version of all tables is written beside the old one. It counts from the
moment a single small file with its number is there, so readers see all tables
of one version, and a run that is stopped leaves the version before it. Older
versions stay on disk until the folder's owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import path_exists

VERSIONS = "number long, location string, schemas map<string, string>"


def _current(spark: SparkSession, target: str) -> Row | None:
    """Number, folder and tables' schemas of the version that counts at ``target``."""
    path = f"{target}/versions"
    if not path_exists(spark, path):
        return None
    return spark.read.schema(VERSIONS).parquet(path).orderBy(F.desc("number")).first()


def _schema(version: Row, table: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(version.schemas[table]))


def published_table(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """Table ``name`` of the current version at ``target``; None if nothing was published."""
    current = _current(spark, target)
    return spark.read.schema(_schema(current, name)).parquet(f"{current.location}/{name}") if current else None


def name_tables(spark: SparkSession, target: str, names: Mapping[str, str]) -> None:
    """Let catalog tables (``names``: catalog name by table) show the current version at ``target``.

    An existing table of that name only gets another location; no data is
    dropped. Sessions find the names as long as their catalog keeps them: with
    a metastore for good, else while the application runs.
    """
    current = _current(spark, target)
    if current is None:
        return
    for table, name in names.items():
        location = f"{current.location}/{table}"
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=location, source="parquet", schema=_schema(current, table))


def publish_tables(spark: SparkSession, target: str, tables: Mapping[str, DataFrame], names: Mapping[str, str]) -> None:
    """Replace all ``tables`` at ``target`` in one step, and name them in the catalog.

    The tables may be made from the version that they replace. One run at a
    time may publish at a target.
    """
    current = _current(spark, target)
    location = f"{target}/data/{uuid.uuid4().hex[:16]}"
    with ThreadPoolExecutor(len(tables)) as pool:  # Spark writes the tables side by side
        list(pool.map(lambda name: tables[name].write.parquet(f"{location}/{name}"), tables))
    schemas = {name: frame.schema.json() for name, frame in tables.items()}
    version = (current.number + 1 if current else 1, location, schemas)
    spark.createDataFrame([version], VERSIONS).coalesce(1).write.mode("append").parquet(f"{target}/versions")
    name_tables(spark, target, names)

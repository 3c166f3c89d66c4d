"""Versioned Parquet tables in a folder.

A write puts its files in a folder of their own and then adds one small catalog file that names the current folder
of every table. Readers follow the latest catalog file, so they find either all of a change or nothing of it, and
results already planned keep their files. A table may be kept in *parts*, which are replaced one by one.

Old versions stay on disk; clear them when no reader needs them any more.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.sources.delimited import located

PART = "_part"
_COMMIT = threading.Lock()


def _catalog(spark: SparkSession, root: str, version: int | None = None) -> tuple[int, dict]:
    """The number and entries of a catalog version, by default the latest; 0 and nothing before the first."""
    folder, fs = located(spark, f"{root.rstrip('/')}/_catalog")
    if version is None:
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        version = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
    if not version:
        return 0, {}
    stream = fs.open(located(spark, f"{root.rstrip('/')}/_catalog/{version:012d}.json")[0])
    try:
        return version, json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _commit(spark: SparkSession, root: str, change: Callable[[dict], None]) -> int:
    """Apply ``change`` to the latest entries and make them the next version, whoever else commits meanwhile."""
    with _COMMIT:
        while True:
            version, entries = _catalog(spark, root)
            change(entries)
            draft, fs = located(spark, f"{root.rstrip('/')}/_catalog/{uuid.uuid4().hex}.draft")
            out = fs.create(draft, False)
            out.write(json.dumps(entries).encode("utf-8"))
            out.close()
            target = located(spark, f"{root.rstrip('/')}/_catalog/{version + 1:012d}.json")[0]
            if not fs.exists(target) and fs.rename(draft, target):
                return version + 1
            fs.delete(draft, False)


def _write(df: DataFrame, folder: str, by: str | None = None) -> None:
    """Write a new folder, closely packed; a failed write leaves nothing behind."""
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    try:
        (writer.partitionBy(by) if by else writer).parquet(folder)
    except Exception:
        made, fs = located(df.sparkSession, folder)
        fs.delete(made, True)
        raise


def current_version(spark: SparkSession, root: str) -> int:
    """The number of the catalog's latest version, 0 if nothing was published."""
    return _catalog(spark, root)[0]


def write_version(df: DataFrame, root: str, name: str) -> dict:
    """Write a new version of a table that no reader finds yet; returns its entry for :func:`commit`."""
    folder = f"{name}/{uuid.uuid4().hex}"
    _write(df, f"{root.rstrip('/')}/{folder}")
    return {"schema": df.schema.jsonValue(), "parts": {"": folder}}


def commit(spark: SparkSession, root: str, entries: dict[str, dict]) -> int:
    """Make written versions current, all at once; returns the catalog version."""
    return _commit(spark, root.rstrip("/"), lambda catalog: catalog.update(entries))


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> int:
    """Replace whole tables, all at once, after the last of them is written; returns the catalog version."""
    return commit(spark, root, {name: write_version(df, root, name) for name, df in tables.items()})


def publish_parts(spark: SparkSession, root: str, name: str, df: DataFrame, others: bool = True) -> int:
    """Replace those parts of a table that ``df`` has rows of; its column ``_part`` (text) names each row's part.

    Without ``others`` the remaining parts go, so ``df`` is the whole table.
    """
    root, folder = root.rstrip("/"), f"{name}/{uuid.uuid4().hex}"
    schema = df.drop(PART).schema.jsonValue()
    _write(df, f"{root}/{folder}", by=PART)
    here, fs = located(spark, f"{root}/{folder}")
    found = [f.getPath().getName() for f in fs.listStatus(here) if f.isDirectory()]
    unescape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    parts = {unescape(p.removeprefix(f"{PART}=")): f"{folder}/{p}" for p in found}

    def change(catalog: dict) -> None:
        before = catalog.get(name, {"parts": {}})["parts"] if others else {}
        catalog[name] = {"schema": schema, "parts": {k: v for k, v in before.items() if k} | parts}
    return _commit(spark, root, change)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether a table was ever published."""
    return name in _catalog(spark, root)[1]


def read_tables(spark: SparkSession, root: str, names: Iterable[str], version: int | None = None) -> dict[str, DataFrame]:
    """Tables of one catalog version, by default the latest; a table that it lacks is a :class:`KeyError`."""
    entries = _catalog(spark, root, version)[1]
    return {name: _read(spark, root, name, entries) for name in names}


def read_version(spark: SparkSession, root: str, entry: dict) -> DataFrame:
    """A written version by its entry, current or not."""
    return _read(spark, root, "", {"": entry})


def read_table(spark: SparkSession, root: str, name: str, parts: Iterable[str] | None = None,
               version: int | None = None) -> DataFrame:
    """One table by name, or only the given parts of it; parts that it lacks are empty."""
    return _read(spark, root, name, _catalog(spark, root, version)[1], parts)


def _read(spark: SparkSession, root: str, name: str, entries: dict, parts: Iterable[str] | None = None) -> DataFrame:
    if name not in entries:
        raise KeyError(f"no table {name!r} in {root}")
    schema, held = StructType.fromJson(entries[name]["schema"]), entries[name]["parts"]
    wanted = held.keys() if parts is None else set(parts)
    folders = [held[p] for p in held if p in wanted]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root.rstrip('/')}/{f}" for f in folders])

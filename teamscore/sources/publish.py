"""Publishing results as tables that change all at once.

Every run writes its tables to folders of its own, ``<root>/<table>/run=<id>``, and
adds a commit record last. The record says which tables the run wrote and whether it
covers the whole archive or only the tournaments, or matches, listed in ``covers``. Readers take
each of them from the newest committed run that covers it. A run that fails
leaves no record, so everything published before stays as it was, and a tournament that
yields no rows any more disappears with the run that covers it.

Jobs that publish in many small runs, such as streams, call :func:`merge_runs` now and then. It joins
neighbouring runs of similar size to one, so a reader opens few of them however many there were.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Session setting naming the folder that published tables go to.
OUTPUT_DIR_CONF = "spark.teamscore.outputDir"

# One record per run and table. ``since`` is the oldest run that a merged run stands for,
# ``level`` how often its rows were merged, ``batch`` the stream batch that it comes from and
# ``covers`` the schema of the keys that it covers.
COMMITS = "table string, columns string, whole boolean, since long, level int, batch long, covers string, run long"

# So many neighbouring runs of one level are merged.
MERGE = 8

# Runs that this program has written, by folder, and those of them that no reader needs any more.
_written: dict[str, set[int]] = {}
_spent: dict[str, set[int]] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors share. Only a
    local session without the setting gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="teamscore-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def output_root(spark: SparkSession, path: str) -> str:
    """Folder of the tables published from the archive at ``path``:
    ``spark.teamscore.outputDir`` when set (one archive per output folder), else a
    folder for this archive in the shared folder."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return f"{shared_folder(spark)}/teamscore/{name}-{source_tag(path)}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared folder and continue from there, so the
    several outputs built from it neither recompute it nor depend on a long
    lineage when an executor is lost."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


# Version of the layout of stream state and sinks; a change of layout starts
# streams afresh instead of resuming state they cannot read.
STATE_VERSION = 4


def source_tag(path: str) -> str:
    """Short stable tag of an input location and the state layout, so that state
    kept for one archive is never resumed against another."""
    return hashlib.sha1(f"{STATE_VERSION}:{path.rstrip('/')}".encode()).hexdigest()[:12]


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            covers: DataFrame | None = None, batch: int | None = None,
            since: int | None = None, level: int = 0) -> None:
    """Publish ``tables`` under ``root`` in one run.

    The rows replace those of the keys in ``covers`` (mostly ``tourn`` or a whole match key), or
    everything. All runs of a table but whole ones must cover the same kind of key.
    ``batch`` is the number of the stream batch; ``since`` and ``level`` are set by merges.
    Spark sizes the files and splits large tournaments; each file is sorted by
    tournament, so reads of a few skip most of it.
    """
    run = time.time_ns()

    def write(df: DataFrame, name: str) -> None:
        by = "tourn" if "tourn" in df.columns else df.columns[0]
        (df.hint("rebalance", by).sortWithinPartitions(by)
         .write.parquet(f"{root}/{name}/run={run}"))

    writes = list(tables.items())
    if covers is not None:
        writes.append(("covers", covers.distinct()))
    _written.setdefault(root, set()).add(run)
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for job in [pool.submit(write, df, name) for name, df in writes]:
            job.result()
    keys = None if covers is None else covers.schema.json()
    record = [(name, df.schema.json(), covers is None, since, level, batch, keys) for name, df in tables.items()]
    (spark.createDataFrame(record, COMMITS.removesuffix(", run long")).coalesce(1)
     .write.parquet(f"{root}/commits/run={run}"))


def _records(spark: SparkSession, root: str, before: int | None = None) -> dict[str, list[Row]]:
    """The commit records that readers go by, newest first, for each table. Those of stream
    batches from ``before`` on are left out."""
    try:
        found = spark.read.schema(COMMITS).parquet(f"{root}/commits").collect()  # a few per run
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    tables: dict[str, list[Row]] = {}
    oldest: dict[str, int] = {}
    for c in sorted(found, key=lambda c: -c["run"]):
        if before is not None and c["batch"] is not None and c["batch"] >= before:
            continue
        if c["run"] >= oldest.get(c["table"], c["run"] + 1):
            continue  # a later merge stands for it
        if c["since"] is not None:
            oldest[c["table"]] = c["since"]
        kept = tables.setdefault(c["table"], [])
        if not (kept and kept[-1]["whole"]):
            kept.append(c)
    return tables


def _read_runs(spark: SparkSession, root: str, name: str, columns: str, runs: list[int]) -> DataFrame:
    """What some runs wrote to a folder, with ``run``; ``columns`` is its schema."""
    schema = StructType([*StructType.fromJson(json.loads(columns)), StructField("run", LongType())])
    return (spark.read.schema(schema).option("basePath", f"{root}/{name}")
            .parquet(*[f"{root}/{name}/run={r}" for r in runs]))


def _covers(spark: SparkSession, root: str, records: list[Row]) -> DataFrame:
    """The keys that runs over parts of the archive cover. Runs without the schema list tournaments."""
    partial = [c for c in records if not c["whole"]]
    columns = partial[0]["covers"] or StructType().add("tourn", LongType()).json()
    return _read_runs(spark, root, "covers", columns, [c["run"] for c in partial])


def _rows(spark: SparkSession, root: str, name: str, records: list[Row],
          tourns: list[int] | None = None) -> DataFrame:
    """Rows of the newest run for every key, among some runs."""
    rows = _read_runs(spark, root, name, records[0]["columns"], [c["run"] for c in records])
    whole = next((c["run"] for c in records if c["whole"]), None)
    if tourns is not None:
        rows = rows.where(F.col("tourn").isin(tourns))
    if len(records) > 1:
        covers = _covers(spark, root, records)
        keys = [c for c in covers.columns if c != "run"]
        if tourns is not None:
            covers = covers.where(F.col("tourn").isin(tourns))
        newest = covers.groupBy(*keys).agg(F.max("run").alias("_newest"))
        rows = rows.join(newest, keys, "left").where(F.col("run") == F.coalesce("_newest", F.lit(whole)))
    return rows.select(*StructType.fromJson(json.loads(records[0]["columns"])).names)


def read_published(spark: SparkSession, root: str, name: str, before: int | None = None,
                   tourns: list[int] | None = None) -> DataFrame | None:
    """The published table ``name``, or None if no run has published it yet.

    ``before`` gives it as it was before a stream batch; ``tourns`` reads only those tournaments.
    """
    records = _records(spark, root, before).get(name)
    return _rows(spark, root, name, records, tourns) if records else None


def merge_runs(spark: SparkSession, root: str) -> None:
    """Join the newest runs of each table wherever ``MERGE`` of them have the same level.

    Rows are rewritten once per level, and levels grow with the logarithm of the number of runs. What this
    program itself has written and no reader has needed since the last merge is
    removed; older folders stay until their owner removes them. Call it between runs, not beside one.
    """
    merged = False
    while True:
        tables = _records(spark, root)
        due: dict[tuple[int, ...], list[str]] = {}
        for name, records in tables.items():
            level = records[0]["level"] or 0
            same = list(takewhile(lambda c: not c["whole"] and (c["level"] or 0) == level, records))
            if len(same) >= MERGE:
                due.setdefault(tuple(c["run"] for c in same), []).append(name)
        if not due:
            break
        merged = True
        for runs, names in due.items():
            of = {name: [c for c in tables[name] if c["run"] in runs] for name in names}
            batches = [c["batch"] for c in of[names[0]] if c["batch"] is not None]
            publish(spark, root, {name: _rows(spark, root, name, of[name]) for name in names},
                    _covers(spark, root, of[names[0]]).drop("run"), batch=max(batches, default=None),
                    since=min(c["since"] or c["run"] for c in of[names[0]]), level=(of[names[0]][0]["level"] or 0) + 1)
    if merged:
        read = {c["run"] for records in _records(spark, root).values() for c in records}
        own = _written.get(root, set())
        for run in _spent.get(root, set()) & own:
            _remove_run(spark, root, run)
            own.discard(run)
        _spent[root] = own - read


def _remove_run(spark: SparkSession, root: str, run: int) -> None:
    """Remove the folders of a run; its record goes first, so that no reader looks for the rest."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.delete(path(f"{root}/commits/run={run}"), True)
    for table in files.listStatus(path(root)):
        files.delete(path(table.getPath(), f"run={run}"), True)

"""Streaming ingest of result sheets.

Sheets arrive as files of cells (every cell of a sheet in one file).  Each
micro-batch writes to folders of its own and replaces nothing:

* the sheets it brought, under ``sheet_store/batch=<n>``;
* the regatta results of the rounds it touches, rebuilt from the latest versions
  of those rounds' sheets (the greatest path counts, whatever the arrival order);
* the standings of the league seasons it touches.

Readers take each round, and each league season, from the last batch that wrote
it.  A batch depends only on its own sheets and on earlier batches' folders, so
one that broke off anywhere is simply written again when the stream restarts:
no row is lost or repeated.  A round or league season without rows gets a marker
row, so it still replaces what earlier batches wrote; readers drop markers.

The store is partitioned by season and sorted by league within a file, so that the
number of files doesn't grow with the number of leagues.  A batch finds the rounds and
league seasons that it touches by joins, however many they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sailleague.operators import results, sheets, standings

CELL_SCHEMA = "path string, row_no int, col_no int, header string, value string, modified_at timestamp"
ROUND = ["season", "league", "round_no"]
LEAGUE_SEASON = ["season", "league"]
RESULT_COLUMNS = ["row_no", "regatta_id", "variant_id", "code_key", "name", "place"]


def latest_versions(cells: DataFrame) -> DataFrame:
    """Keep only the latest version of every path: the newest, and of equally new ones that of the last batch."""
    version = F.struct("modified_at", "batch")
    newest = F.max(version).over(Window.partitionBy("path"))
    return cells.withColumn("_newest", newest).filter(version == F.col("_newest")).drop("_newest", "batch")


def among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose values in the columns of ``keys`` are among them; NULL equals NULL."""
    wanted = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns]).distinct()
    return rows.join(wanted, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys.columns]), "left_semi")


def last_written(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows of each key from the last batch that wrote it."""
    newest = F.max("batch").over(Window.partitionBy(*key))
    return rows.withColumn("_newest", newest).filter("batch = _newest").drop("_newest", "batch")


class SheetStreamState:
    """Folders of one streaming ingest: sheet store, results, standings and rejects, each with a folder per batch."""

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")
        self.store = f"{self.out}/sheet_store"
        self.results = f"{self.out}/regatta_results"
        self.standings = f"{self.out}/season_standings"
        self.rejects = f"{self.out}/rejects"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of cells and rebuild the rounds it touches."""
        spark = batch.sparkSession
        own = f"batch={batch_id}"
        f = sheets.path_fields("path")
        keyed = batch.select(*[c.strip().split(" ")[0] for c in CELL_SCHEMA.split(",")], *(f[c].alias(c) for c in ROUND))
        no_round = keyed.filter(F.col("round_no").isNull()).select("path", "modified_at").distinct()
        no_round.write.mode("overwrite").parquet(f"{self.rejects}/{own}")
        arrived = keyed.filter(F.col("round_no").isNotNull())
        arrived.repartition("season").sortWithinPartitions(*LEAGUE_SEASON).write.mode("overwrite").partitionBy("season").parquet(f"{self.store}/{own}")

        store = spark.read.schema(f"{CELL_SCHEMA}, league string, round_no int, batch int, season int").parquet(self.store).filter(F.col("batch") <= batch_id)
        rounds = store.filter(F.col("batch") == batch_id).select(*ROUND).distinct().cache()
        if not rounds.isEmpty():
            versions = latest_versions(among(store, rounds))
            self.round_results(versions).write.mode("overwrite").parquet(f"{self.results}/{own}")

            table = standings.season_standings(among(self.read_results(spark, batch_id), rounds.select(*LEAGUE_SEASON)))
            markers = rounds.select(*LEAGUE_SEASON).distinct().select(*LEAGUE_SEASON, *[F.lit(None).cast(t).alias(c) for c, t in STANDING_FIELDS])
            table = table.select(*LEAGUE_SEASON, *[c for c, _ in STANDING_FIELDS]).unionByName(markers)
            table.write.mode("overwrite").parquet(f"{self.standings}/{own}")
        rounds.unpersist()

    @staticmethod
    def round_results(staged: DataFrame) -> DataFrame:
        """Regatta results of the rounds in ``staged``, with a marker per round."""
        cells = staged.drop(*ROUND)
        annotated = sheets.annotate_cells(sheets.dedupe_cells(sheets.team_cells(cells)))
        catalog = sheets.sheet_catalog(cells)
        counted = annotated.join(
            catalog.filter("counted").select("path", *ROUND, "city", "regatta_id"), "path"
        )
        rows = results.regatta_results_from_counted(counted).select(*ROUND, *RESULT_COLUMNS)
        markers = staged.select(*ROUND).distinct().select(
            *ROUND, *[F.lit(None).cast(t).alias(c) for c, t in RESULT_FIELDS]
        )
        return rows.unionByName(markers)

    def read_results(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """Current regatta results, or those after an earlier batch."""
        rows = spark.read.parquet(self.results)
        rows = rows if up_to is None else rows.filter(F.col("batch") <= up_to)
        return last_written(rows, ROUND).filter(F.col("row_no").isNotNull())

    def read_standings(self, spark: SparkSession) -> DataFrame:
        """Current season standings."""
        return last_written(spark.read.parquet(self.standings), LEAGUE_SEASON).filter(F.col("code_key").isNotNull())


RESULT_FIELDS = [
    ("row_no", "int"), ("regatta_id", "long"), ("variant_id", "long"),
    ("code_key", "string"), ("name", "string"), ("place", "int"),
]
STANDING_FIELDS = [
    ("code_key", "string"), ("season_points", "long"), ("best1", "int"), ("best2", "int"),
    ("best3", "int"), ("best4", "int"), ("season_rank", "int"),
]


def start_sheet_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> tuple[StreamingQuery, SheetStreamState]:
    """Start the streaming ingest of cell files arriving in ``source_dir``.

    Files are taken oldest first (by file modification time),
    ``files_per_batch`` per micro-batch.  Progress is checkpointed under
    ``checkpoint_dir`` (default ``<out_dir>/_checkpoint``), so a restarted
    query resumes after the last committed batch.
    """
    state = SheetStreamState(out_dir)
    stream = (
        spark.readStream.schema(CELL_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    writer = (
        stream.writeStream.foreachBatch(state.process_batch)
        .option("checkpointLocation", checkpoint_dir or f"{state.out}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), state


def run_sheet_stream(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int = 1) -> SheetStreamState:
    """Process every file now in ``source_dir`` and stop; safe to call again."""
    query, state = start_sheet_stream(spark, source_dir, out_dir, files_per_batch=files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return state

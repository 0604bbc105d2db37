"""Streaming versions of three jobs: newest listing cells, house lookup URLs, filtered tokens.

Inputs are read as file streams; a single-file table is matched by an exact glob so the file
source can list it. Each job keeps its progress and aggregation state in a checkpoint folder
under ``out`` (by default a stable folder per input under the session's checkpoint folder), so a
stopped job restarts where it left off without losing or repeating rows. Runs use the
``availableNow`` trigger: they process everything present and stop, which is also how a
scheduled incremental job runs; pass another trigger for a long-running query.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tessera

from tessera.functions.urls import DEFAULT_LOOKUP_BASE
from tessera.operators import bloom
from tessera.operators.addresses import PLACE, STREET, form_urls
from tessera.operators.cells import CELL_KEY, version_order
from tessera.operators.tokens import clean_tokens
from tessera.plans.membership import ensure_member_filter
from tessera.session import state_folder
from tessera.sources import fs
from tessera.sources.tables import CELL_SCHEMA, table_path
from tessera.streaming.upserts import read_latest, upsert_batch

URL_SCHEMA = "row_key string, url string"
# Files read per micro-batch, so a large backlog becomes bounded batches.
FILES_PER_BATCH = 1000


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as an exact glob."""
    fsys, p = fs._path(spark, path)
    if fsys.exists(p) and fsys.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{name[:-1]}[{name[-1]}]"
    return path


def _folder(spark: SparkSession, job: str, src: str, out: str | None, *settings: object) -> str:
    """``out``, or a stable folder for this job over ``src``; new files there continue the same stream."""
    if out:
        return out.rstrip("/")
    return state_folder(spark, job, tessera.__version__, fs.qualified(spark, src), *settings)


def _run(query_writer, checkpoint: str, trigger: dict | None) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()


def stream_newest_cells(
    spark: SparkSession, src: str, out: str, max_files_per_trigger: int | None = None, trigger: dict | None = None
) -> DataFrame:
    """Keep ``<out>/table`` holding the newest version of every cell of the cell stream at ``src``.

    The current version per cell is a streaming ``max`` aggregation (greatest ts, null as 0, then
    greatest value), so late rows with old ts never replace newer ones and repeats change nothing.
    """
    reader = spark.readStream.schema(CELL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cells = reader.parquet(stream_path(spark, src))
    newest = cells.groupBy(*CELL_KEY).agg(F.max(version_order()).alias("_v")).select(
        *CELL_KEY, F.col("_v.value").alias("value"), F.col("_v.ts").alias("ts")
    )
    table = f"{out}/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table, CELL_SCHEMA, CELL_KEY)

    _run(newest.writeStream.outputMode("update").foreachBatch(apply), f"{out}/checkpoint", trigger)
    return read_latest(spark, table, CELL_SCHEMA, CELL_KEY)


def stream_newest_listing_cells(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The newest version of every listing cell, maintained from the listing rows as a stream."""
    src = table_path(base, "listing_cells")
    return stream_newest_cells(spark, src, _folder(spark, "stream_newest_listing_cells", src, out), FILES_PER_BATCH)


def stream_house_urls(
    spark: SparkSession,
    src: str,
    out: str,
    base_url: str = DEFAULT_LOOKUP_BASE,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Keep ``<out>/table`` holding one lookup URL per house row key of the cell stream at ``src``.

    State per row key is the current version of each address cell; every batch recomputes the
    URLs of the row keys it touched and upserts them.
    """
    reader = spark.readStream.schema(CELL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cells = reader.parquet(stream_path(spark, src))

    def current(q: str):
        return F.max(F.when((F.col("family") == "property") & (F.col("qualifier") == q), version_order()))

    parts = cells.groupBy("row_key").agg(current(STREET).alias("_s"), current(PLACE).alias("_p")).select(
        "row_key", F.col("_s.value").alias("street"), F.col("_p.value").alias("place")
    )
    table = f"{out}/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(form_urls(batch, base_url), batch_id, table, URL_SCHEMA, ["row_key"])

    _run(parts.writeStream.outputMode("update").foreachBatch(apply), f"{out}/checkpoint", trigger)
    return read_latest(spark, table, URL_SCHEMA, ["row_key"])


def stream_house_url_upserts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each house's lookup URL, kept up to date as address cells stream in."""
    src = table_path(base, "house_cells")
    return stream_house_urls(spark, src, _folder(spark, "stream_house_url_upserts", src, out), max_files_per_trigger=FILES_PER_BATCH)


def stream_filtered_tokens(
    spark: SparkSession,
    src: str,
    filter_path: str,
    out: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Cleaned tokens of the line stream at ``src`` that pass the stored filter at ``filter_path``.

    The filter is loaded from storage (never rebuilt per batch); each batch's passing tokens are
    written to a new folder ``<out>/tokens/batch=<id>.<attempt>``. A replayed batch writes an
    identical attempt; the result reads exactly one complete attempt per batch.
    """
    params, words = bloom.load_bloom(spark, filter_path)
    bits = bloom.bits_constant(spark, params, words) if params.n_words <= bloom.MAX_LITERAL_WORDS else None
    reader = spark.readStream.schema("line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    tokens = clean_tokens(reader.parquet(stream_path(spark, src)))
    sink = f"{out}/tokens"

    def apply(batch: DataFrame, batch_id: int) -> None:
        kept = bloom.bloom_filter_rows(batch, "token", params, words, bits=bits)
        kept.write.mode("errorifexists").parquet(f"{sink}/batch={batch_id:012d}.{uuid.uuid4().hex[:12]}")

    _run(tokens.writeStream.foreachBatch(apply), f"{out}/checkpoint", trigger)
    chosen: dict[str, str] = {}
    for name in fs.child_names(spark, sink):
        batch = name.split(".", 1)[0]
        if name.startswith("batch=") and batch not in chosen and fs.is_complete(spark, f"{sink}/{name}"):
            chosen[batch] = f"{sink}/{name}"
    if not chosen:
        return spark.createDataFrame([], "token string")
    return spark.read.parquet(*sorted(chosen.values())).select("token")


def stream_bloom_filter_tokens(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Corpus lines as a stream, filtered by the stored member Bloom filter, one row per passing token."""
    src = table_path(base, "corpus_lines")
    filter_path = ensure_member_filter(spark, base)
    folder = _folder(spark, "stream_bloom_filter_tokens", src, out, filter_path)
    return stream_filtered_tokens(spark, src, filter_path, folder, max_files_per_trigger=FILES_PER_BATCH)

"""The opportunity change stream: replica rows synced after the staged watermark, applied in order.

Live rows (``is_deleted`` false) are projected as in staging and upserted by opportunity_id into
the staged table; deleted or NULL-flagged rows are ignored and delete nothing. Each batch publishes
a new version of the staged table tagged with its batch id, so a replayed batch is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagemart.operators.dedup import latest_per_key
from stagemart.operators.incremental import advance, materialise, merge_upsert
from stagemart.plans import staging
from stagemart.sources.store import TableStore

TABLE = "opportunities"
RAW_SCHEMA = T.StructType(
    [
        T.StructField("opportunity_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("owner_id", T.StringType()),
        T.StructField("stage_name", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("close_date", T.DateType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("last_modified_date", T.TimestampNTZType()),
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("_fivetran_synced", T.TimestampNTZType()),
    ]
)


def read_opportunity_changes(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .select(*RAW_SCHEMA.fieldNames())
    )


@dataclass
class OpportunityBatchSink:
    store: TableStore

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.has_batch(TABLE, batch_id):
            return
        before = self.store.latest_before(TABLE, batch_id)
        # One batch can hold several changes of a record; the last one counts.
        last = [F.col(c).desc() for c in (staging.SYNC_STAMP, "last_modified_date")]
        changes = latest_per_key(staging.project_opportunities(batch), staging.OPPORTUNITY_KEY, last)
        live, n, top = materialise(changes, staging.SYNC_STAMP)
        if n == 0:
            return
        previous = None if before is None else self.store.read_version(before)
        table = merge_upsert(previous, live, staging.OPPORTUNITY_KEY)
        watermark = advance(before.watermark, top) if before is not None and before.watermark else top
        self.store.publish(TABLE, table, watermark=watermark, batch_id=batch_id)


def run_opportunity_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str, files_per_batch: int = 1) -> None:
    """Apply every change file available in ``landing`` to the store's staged opportunities."""
    query = (
        read_opportunity_changes(spark, landing, files_per_batch)
        .writeStream.foreachBatch(OpportunityBatchSink(store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def staged_opportunities(store: TableStore) -> DataFrame | None:
    return store.read(TABLE)

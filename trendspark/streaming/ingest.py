"""Exactly-once ingestion of the return feed, with daily arrival metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.numeric import is_finite
from trendspark.jobs.running import write_tables
from trendspark.operators import panel
from trendspark.sources.batches import BatchTable
from trendspark.sources.tables import DAILY_RETURNS
from trendspark.streaming.job import StreamJob

RECORDS = BatchTable("records")
QUARANTINE = BatchTable("quarantine")
ARRIVALS = BatchTable("arrivals", keys=("received_date",))


class ReturnIngest(StreamJob):
    """Deduplicate and append feed records, quarantine undated ones and count daily arrivals.

    Duplicates can arrive arbitrarily far apart, so streaming state would have to retain every ID indefinitely.
    The job deduplicates against the stored records instead. A duplicate keeps its original arrival time, so only
    the batches since that arrival date first appeared need to be scanned.
    """

    source = DAILY_RETURNS
    result_table = ARRIVALS

    def result(self) -> DataFrame:
        return super().result().drop("first_batch")

    def write_batch(self, df: DataFrame, batch: int) -> None:
        received_date = F.col("received_at").cast("date")
        df = df.withColumns(
            {
                "received_date": received_date,
                "ingest_batch": F.lit(batch).cast("bigint"),
            }
        )
        min_date, max_date = df.agg(
            F.min("received_date"), F.max("received_date")
        ).first()
        in_date_range = F.col("received_date").between(F.lit(min_date), F.lit(max_date))

        start_batch = batch
        if self.store.next_batch():
            arrivals_df = self.store.read(ARRIVALS).filter(in_date_range)
            start_batch = arrivals_df.agg(
                F.least(F.min("first_batch"), F.lit(batch))
            ).first()[0]

        new_records = {
            RECORDS: panel.filter_dated_records(df).distinct(),
            QUARANTINE: panel.undated(df).distinct(),
        }
        if start_batch < batch:
            for table, records_df in new_records.items():
                existing_df = self.store.read(table, since=start_batch).filter(
                    in_date_range
                )
                new_records[table] = records_df.join(
                    existing_df, "record_id", "left_anti"
                )
        write_tables(self.store, batch, new_records)

        dated_df, undated_df = (
            self.store.read(table, including=batch, since=start_batch)
            for table in new_records
        )
        self.store.write(
            ARRIVALS,
            batch,
            _count_daily_arrivals(
                dated_df.unionByName(undated_df).filter(in_date_range)
            ),
        )


def _count_daily_arrivals(records_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated records by ``received_date``, with total, undated, missing-return and late counts."""
    delay_days = F.datediff("received_date", "trade_date")
    return records_df.groupBy("received_date").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("asset").alias("n_assets"),
        F.count_if(F.isnull("trade_date")).alias("n_undated"),
        F.count_if(~is_finite("ret")).alias("n_missing"),
        F.count_if(delay_days > 0).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
        F.min("ingest_batch").alias("first_batch"),
    )

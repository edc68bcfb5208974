"""The prediction topic read into the prediction table, each transaction once.

A record's value is JSON of the form ``{column: {index: cell}}``, one index for
each transaction.  The stream stores every delivery under its batch, so a replay
replaces its own rows only; the table's next version then takes the earliest
delivery of each transaction, whatever the order in which partitions were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.messages import only_json
from cardwatch.schema import PREDICTION_LOG_SCHEMA
from cardwatch.session import work_path
from cardwatch.sources.streams import MESSAGE_SCHEMA, table_stream, write_batch
from cardwatch.sources.tables import read_parquet_if_exists
from cardwatch.sources.versions import write_version
from cardwatch.streaming.jobs import run_to_end

RECORD = ["msg_partition", "msg_offset"]


def _cells(records: DataFrame) -> DataFrame:
    """``records`` with each column's cells by index, and whether the value has the expected form."""
    names = PREDICTION_LOG_SCHEMA.fieldNames()
    found = records.withColumn("_json", only_json(F.col("value")))
    members = F.expr("try_variant_get(_json, '$', 'map<string,variant>')")
    found = found.withColumn("_members", members)
    form = "schema_of_variant(try_element_at(_members, '{0}'))"
    whole = " AND ".join(f"coalesce({form} LIKE 'OBJECT%' OR {form} = 'VOID', true)".format(n) for n in names)
    return found.select(
        *records.columns, F.expr(f"_members IS NOT NULL AND {whole}").alias("_readable"),
        *[F.expr(f"try_variant_get(_json, '$.{n}', 'map<string,string>')").alias(f"_{n}") for n in names])


def unreadable_records(records: DataFrame) -> DataFrame:
    """Records whose value is null or not of the expected form, as they came."""
    return _cells(records).where("NOT coalesce(_readable, false)").select(*RECORD, "value", "broker_time")


def decode_predictions(records: DataFrame) -> DataFrame:
    """One row for each transaction of each readable record; cells that don't convert are null."""
    def typed(field: T.StructField) -> Column:
        text = F.try_element_at(f"_{field.name}", F.col("_index"))
        if isinstance(field.dataType, T.IntegralType):
            text = text.try_cast("decimal(38,9)")
        return text.try_cast(field.dataType).alias(field.name)

    rows = _cells(records).where("_readable").withColumn("_index", F.explode(F.map_keys("_trans_num")))
    return rows.select(*map(typed, PREDICTION_LOG_SCHEMA.fields), *RECORD, "broker_time",
                       F.col("_index").alias("row_index")).where("trans_num IS NOT NULL")


def earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each transaction as its earliest delivery gave it."""
    columns = [*PREDICTION_LOG_SCHEMA.fieldNames(), *RECORD]
    order = F.struct("broker_time", *RECORD, F.col("row_index").try_cast("decimal(38,0)"), "row_index")
    return deliveries.groupBy("trans_num").agg(F.min_by(F.struct(*columns), order).alias("first")).select("first.*")


def _store_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    write_batch(unreadable_records(batch), f"{root}/unreadable", batch_id)
    write_batch(decode_predictions(batch), f"{root}/deliveries", batch_id)


def store_predictions(source: DataFrame, root: str) -> DataFrame:
    """Read the topic on from where the last run stopped; returns the prediction table's new version.

    ``root`` keeps the checkpoint, the deliveries, the unreadable records and the table.
    """
    run_to_end(source.writeStream.foreachBatch(lambda b, i: _store_batch(b, i, root))
               .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    spark = source.sparkSession
    deliveries = read_parquet_if_exists(spark, f"{root}/deliveries")
    if deliveries is None:  # nothing was ever sent
        deliveries = decode_predictions(spark.createDataFrame([], MESSAGE_SCHEMA))
    return write_version(earliest_deliveries(deliveries), f"{root}/table")


def store_predictions_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction table as the stored prediction topic gives it."""
    return store_predictions(table_stream(spark, data_dir, "prediction_messages", MESSAGE_SCHEMA),
                             work_path(spark, "prediction-topic"))

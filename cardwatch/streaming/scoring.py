"""Stream scoring: decode topic messages, score each transaction once, fan out to two sinks.

Which transactions were already delivered is kept as keyed state, which forgets them
after a while; no batch reads what earlier ones wrote.  ``foreachBatch`` then scores the
new ones with the model version in use and writes them to the prediction table and the
prediction topic.  Both sinks are folders partitioned by batch id and overwritten per batch.  A
replayed batch starts from the state before it and takes the model version that it had, so it writes
the same rows again.  Delivery counts come from the writes themselves.

Messages that cannot be decoded go to the quarantine table by a stream of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators import forest, messages
from cardwatch.schema import TRANSACTION_COLUMNS
from cardwatch.sources.models import version_in_use, version_path
from cardwatch.sources.streams import write_batch, write_topic
from cardwatch.sources.tables import read_parquet_if_exists

PREDICTION_COLUMNS = TRANSACTION_COLUMNS + ["prediction"]
REMEMBERED_DAYS = 30
# this store may outgrow an executor's memory; without the second setting empty batches would follow to expire state
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass
class ScoringSinks:
    """Folders of the stream job's outputs under one root."""

    root: str
    topic: str | None = None
    servers: str | None = None

    @property
    def table(self) -> str:
        return f"{self.root}/prediction_table"

    @property
    def topic_folder(self) -> str:
        return f"{self.root}/prediction_topic"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def counts(self) -> str:
        return f"{self.root}/delivery_counts"

    @property
    def model_versions(self) -> str:
        return f"{self.root}/model_versions"


def _first_of_each(order: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The lowest row by ``order`` of each transaction, whose deliveries are all in one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            rows = pa.Table.from_batches(parts).sort_by([(c, "ascending") for c in order])
            first = ~rows["trans_num"].to_pandas().duplicated()
            yield from rows.filter(pa.array(first)).to_batches(max_chunksize=10_000)

    return run


def once_each(decoded: DataFrame, days: int = REMEMBERED_DAYS) -> DataFrame:
    """A stream's transactions, each as first delivered; one sent again within ``days`` is dropped.

    Within a batch the lowest offset counts, then partition and place in the message.  Times are those of arrival, so
    that no transaction comes too late to count.
    """
    first = decoded.repartition("trans_num").mapInArrow(_first_of_each(messages.delivery_order(decoded)), decoded.schema)
    return (first.withColumn("_arrived", F.current_timestamp()).withWatermark("_arrived", f"{days} days")
            .dropDuplicatesWithinWatermark(["trans_num"]).drop("_arrived"))


class ModelInUse:
    """The model that a batch is scored with: the version in use at ``address`` when the batch first ran."""

    def __init__(self, address: str, log: str):
        self.address = address
        self.log = log
        self.loaded: tuple[int, PipelineModel] | None = None

    def for_batch(self, spark: SparkSession, batch_id: int) -> tuple[int, PipelineModel]:
        noted = read_parquet_if_exists(spark, f"{self.log}/batch_id={batch_id}")
        row = noted.first() if noted is not None else None
        version = row.version if row else version_in_use(spark, self.address)
        if version is None:
            raise ValueError(f"no model is in use at {self.address}")
        if not row:
            write_batch(spark.createDataFrame([(version,)], "version int").coalesce(1), self.log, batch_id)
        if not self.loaded or self.loaded[0] != version:
            self.loaded = version, PipelineModel.load(f"{version_path(self.address, version)}/model")
        return self.loaded


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("n")), seen


def score_batch(new: DataFrame, batch_id: int, model_in_use: ModelInUse, sinks: ScoringSinks) -> None:
    """Score a batch's new transactions and write them to both sinks, then how many each got."""
    spark = new.sparkSession
    version, model = model_in_use.for_batch(spark, batch_id)
    scored = forest.score(model, new).select(
        *PREDICTION_COLUMNS, "probability", "msg_offset", F.lit(version).alias("model_version"))
    rows, in_table = _counted(scored)
    write_batch(rows, sinks.table, batch_id)
    written = spark.read.schema(scored.schema).parquet(f"{sinks.table}/batch_id={batch_id}")
    records, in_topic = _counted(messages.encode_predictions(written.select(*PREDICTION_COLUMNS)))
    write_topic(records, sinks.servers or sinks.topic_folder, sinks.topic, batch_id)
    counts = [("prediction_table", in_table.get["n"]), ("prediction_topic", in_topic.get["n"])]
    write_batch(spark.createDataFrame(counts, "sink string, delivered long").coalesce(1), sinks.counts, batch_id)


def start_batches(stream: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream that may keep state and hand each batch to ``work``."""
    writer = stream.writeStream.foreachBatch(work).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    conf = stream.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_SETTINGS}
    try:  # a stream keeps the settings it was started with
        for name, value in STATE_SETTINGS.items():
            conf.set(name, value)
        return writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def start_scoring(source: DataFrame, address: str, sinks: ScoringSinks, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None, tasks: int | None = None,
                  after_batch: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the scoring stream with the model versions at ``address``; a switch counts from the next batch on.

    ``tasks`` deals out the messages of a topic that arrives in fewer parts than the cluster has cores.
    ``after_batch`` is called with each batch's number once its writes are done; if it fails, the batch runs again.
    """
    model_in_use = ModelInUse(address, sinks.model_versions)

    def work(new: DataFrame, batch_id: int) -> None:
        score_batch(new, batch_id, model_in_use, sinks)
        if after_batch:
            after_batch(batch_id)

    decoded = messages.decode(source.repartition(tasks) if tasks else source)
    return start_batches(once_each(decoded), work, checkpoint, available_now, processing_time)


def start_quarantine(source: DataFrame, sinks: ScoringSinks, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Write messages that cannot be decoded to the quarantine table, as they came and with the reason."""
    return start_batches(messages.quarantine(source), lambda bad, i: write_batch(bad, sinks.rejects, i), checkpoint,
                         available_now, processing_time)


def prediction_table(spark: SparkSession, sinks: ScoringSinks) -> DataFrame:
    return spark.read.parquet(sinks.table).select(*PREDICTION_COLUMNS)


def delivery_counts(spark: SparkSession, sinks: ScoringSinks) -> DataFrame:
    return spark.read.parquet(sinks.counts).groupBy("sink").agg(F.sum("delivered").alias("delivered"))

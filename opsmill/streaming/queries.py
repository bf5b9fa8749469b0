"""Running restartable streaming queries over what has arrived."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

#: The state store for state that outgrows memory; custom stateful steps need it.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_available(writer: DataStreamWriter, base: str, start: Callable = DataStreamWriter.start) -> None:
    """Process all that is there now and stop; a later run with the same ``base`` goes on from its checkpoint.

    The query gets its own copy of the session's settings when it starts, so the
    state store is chosen for it alone and the caller's setting is put back.
    """
    spark = writer._df.sparkSession
    before = spark.conf.get(STATE_STORE[0], None)
    spark.conf.set(*STATE_STORE)
    try:
        query = start(writer.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True))
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE[0])
        else:
            spark.conf.set(STATE_STORE[0], before)
    query.awaitTermination()


def clocked(stream: DataFrame, column: str) -> DataFrame:
    """The stream with ``column`` as the clock of event-time timers, but without dropping late rows.

    Spark drops rows behind the watermark where the clock column itself reaches a
    stateful step.  Callers pass on the time under another name instead.
    """
    return stream.withWatermark(column, "0 seconds")

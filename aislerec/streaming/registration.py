"""Registration as a stream.

Sign-up requests arriving continuously are decided per micro-batch by the
same step as the batch job: names taken by accounts or by users appended in
earlier batches are refused, and ids continue after the highest id so far.
The account log under the sink folder is the state, so numbering and taken
names carry across batches and restarts.  The largest id of the static
inputs is computed once when the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aislerec.operators.users import max_user_id
from aislerec.plans.users import register_batch


def start_registration_stream(signups: DataFrame, accounts: DataFrame, history: DataFrame,
                              sink: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    base_last_id = max_user_id(accounts, history)
    writer = (signups.writeStream
              .foreachBatch(lambda df, batch_id: register_batch(
                  df.sparkSession, df, accounts, history, sink, batch_id, base_last_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

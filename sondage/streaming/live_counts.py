"""Live counts of submissions per stratum and segment, from one stream with keyed state.

Spark's state store keeps the group of each submission's latest line, for blocks of neighbouring submission ids. A micro-batch looks up the
blocks of its own ids only, takes the submissions out of their old group and adds them to the new one, however many came before. The state
belongs to the stream's checkpoint. Where several checkpoints feed one table, use the counts of :mod:`sondage.streaming.submissions` instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sondage.streaming.submissions import EPOCH, GROUP, cleaned_stream, committed, stream_inputs, typed_lines

LINE = ["id", "seq", "live", *GROUP]
LATEST = "latest array<struct<id: long, seq: long, live: boolean, stratum: string, segment: string>>"
CHANGE = "stratum string, segment string, d long"
#: A block has 2 to this power ids. Servers number submissions in turn, and calling Python for each single one takes milliseconds.
BLOCK_BITS = 10


def group_changes(key: tuple, lines: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new lines of a block of submissions change in the counts; lines older than a submission's latest one known change nothing."""
    latest = {row[0]: tuple(row[1:]) for row in state.get[0]} if state.exists else {}
    changes: Counter = Counter()
    newer = False
    for part in lines:
        part = part[LINE].astype(object)
        for submission, *line in part.where(part.notna(), None).itertuples(index=False, name=None):
            before = latest.get(submission)
            if before is None or line[0] > before[0]:
                for (_, live, *group), d in ((before or (None, False), -1), (line, 1)):
                    if live:
                        changes[tuple(group)] += d
                latest[submission] = tuple(line)
                newer = True
    if newer:
        state.update(([(submission, *line) for submission, line in latest.items()],))
    if changed := [(*group, d) for group, d in changes.items() if d]:
        yield pd.DataFrame(changed, columns=[*GROUP, "d"])


def run_live_counts(spark: SparkSession, source_dir: str, data_dir: str, form_id: int, root: str, max_files_per_trigger: int = 8) -> None:
    """Count every landed file of one form not yet counted, then stop; running again with the same ``root`` resumes.

    After each micro-batch the updated counts are in ``<root>/counts/epoch=<n>``. A micro-batch that is done again finds the
    state it started from and writes the same counts.
    """
    schema, fields, typing = stream_inputs(spark, source_dir, data_dir, form_id, with_typing=True)
    lines = typed_lines(cleaned_stream(spark, source_dir, schema, fields, form_id, max_files_per_trigger), typing)
    live = ~F.coalesce("is_deleted", F.lit(False))
    block = F.shiftright("id", BLOCK_BITS).alias("block")
    changes = lines.select(block, "id", "seq", live.alias("live"), *GROUP).groupBy("block").applyInPandasWithState(
        group_changes, CHANGE, LATEST, "update", GroupStateTimeout.NoTimeout
    )

    def commit(batch: DataFrame, epoch: int) -> None:
        counts = f"{root}/counts"
        earlier = committed(batch.sparkSession, counts, EPOCH, before=epoch)
        if earlier:
            batch = batch.unionByName(batch.sparkSession.read.parquet(earlier[-1][1]).withColumnRenamed("n", "d"))
        # the write also runs the keyed state, so it must happen in a repeated micro-batch too
        batch.groupBy(*GROUP).agg(F.sum("d").alias("n")).where("n <> 0").write.mode("overwrite").parquet(f"{counts}/epoch={epoch}")

    stream = changes.writeStream.outputMode("update").foreachBatch(commit).option("checkpointLocation", f"{root}/checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()


def live_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts after the last finished micro-batch: ``(stratum, segment, n)``."""
    done = committed(spark, f"{root}/counts", EPOCH)
    return spark.read.parquet(done[-1][1]) if done else spark.createDataFrame([], "stratum string, segment string, n long")

"""The streamed table does not depend on which checkpoint brought which lines."""

from pyspark.sql import functions as F

from sondage.plans.submissions import export_lines
from sondage.sources.tables import run_dir
from sondage.streaming import submissions as stream


def test_checkpoints_take_turns(spark, sf001):
    root, form = run_dir(spark, "turns"), 4821
    lines = export_lines(spark, sf001, form)

    def land(folder, part):
        lines.where(F.pmod("seq", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{root}/{folder}")

    def run(name):
        stream.stream_job(spark, f"{root}/{name}", sf001, form, f"{root}/state", f"{root}/checkpoint-{name}", with_typing=True)

    for name, part in (("a", 0), ("b", 1), ("a", 2)):
        land(name, part)
        run(name)
        if name == "b":
            stream.compact(spark, f"{root}/state")
    lines.write.parquet(f"{root}/all")
    stream.stream_job(spark, f"{root}/all", sf001, form, f"{root}/fresh", f"{root}/checkpoint-all", with_typing=True)
    for read in (stream.current_table, stream.current_counts):
        found, fresh = read(spark, f"{root}/state"), read(spark, f"{root}/fresh")
        assert found.exceptAll(fresh.select(found.columns)).isEmpty() and fresh.select(found.columns).exceptAll(found).isEmpty()

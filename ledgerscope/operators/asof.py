"""As-of join: every row with the latest event of its key before it.

Rows and events are first reduced to the time steps (say, days) in which a key
has any.  The latest event is carried from step to step over that short list,
and each row then looks up its own step.  A key holding a third of all rows
is therefore never sorted in one task: it only has as many entries as steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.components import with_key_value
from ledgerscope.operators.rounds import saved


def join_latest_before(rows: DataFrame, events: DataFrame, key: str, step: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with the ``values`` of the latest event of the same ``key`` in an earlier ``step``.

    Both tables have the columns ``key`` and ``step``.  Of several events in
    one step, the one with the smallest ``values`` counts.  The event's own
    step is added as ``event_step``.  All added columns are null where no
    event came before; events with a null step never do.  Rows with a null key
    or step are left out.  ``rows`` is read twice, so pass a table.
    """
    at = F.struct(F.col(key).alias("key"), F.col(step).alias("step"))
    keyed = rows.filter(F.col(key).isNotNull() & F.col(step).isNotNull()).withColumn("_at", at)
    known = events.filter(F.col(step).isNotNull()).select(
        at.alias("_at"), F.struct(F.col(step).alias("event_step"), *values).alias("_event"))
    counts = keyed.groupBy("_at").agg(F.count(F.lit(1)).alias("n"))
    nothing = F.lit(None).cast(known.schema["_event"].dataType)
    steps = counts.withColumn("_event", nothing).unionByName(known.withColumn("n", F.lit(0).cast("bigint"))).groupBy(
        "_at").agg(F.sum("n").alias("n"), F.min("_event").alias("_event"))
    earlier = Window.partitionBy("_at.key").orderBy("_at.step").rowsBetween(Window.unboundedPreceding, -1)
    # A struct around the event, since a missing one is a value too.
    latest = saved(steps.withColumn("_found", F.struct(F.last("_event", ignorenulls=True).over(earlier).alias("event"))).filter(
        "n > 0").select("_at", "_found", "n"), "latest-events")
    total = latest.agg(F.sum("n")).first()[0] or 0
    found = with_key_value(keyed, latest, "_at", "_found", total)
    return found.select(*(F.col(f"`{name}`") for name in rows.columns), "_found.event.event_step",
                        *(F.col(f"_found.event.`{name}`").alias(name) for name in values))

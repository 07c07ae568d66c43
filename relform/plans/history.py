"""Every version of a crash's attributes, with the deliveries it was valid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relform.crash_model import AREA_COLUMNS, SOURCE_ORDER
from relform.operators.ordering import first_row_per_key, task_count
from relform.plans.normalize import cleaned
from relform.plans.reports import delivery, named_delivery

ATTRIBUTES = (*AREA_COLUMNS, "crash_year", "crash_month", "dayweek", "road_type", "speed_limit")


def crash_versions(staged: DataFrame) -> DataFrame:
    """One row per crash and version of its cleaned attributes, numbered from 1.

    In each delivery (the YYYY-MM folder of a source file; rows without one come first), a crash has
    the attributes of its first row there. A version lasts from ``valid_from`` until the delivery
    ``valid_to``, in which some attribute differs from the delivery before; NULL equals NULL. Later
    deliveries only add versions and end the last one.

    Rows are reduced to one per crash and delivery before any crash is gathered in one place.
    """
    rows = staged.select("crash_id", delivery(F.col("src_file")).alias("delivery"), *SOURCE_ORDER, *ATTRIBUTES)
    seen = first_row_per_key(rows, ["crash_id", "delivery"], [*SOURCE_ORDER, *ATTRIBUTES])
    states = seen.select("crash_id", "delivery", F.struct(*[cleaned(c).alias(c) for c in ATTRIBUTES]).alias("now"))
    # There are at most as many states as staged rows, and those are quick to count.
    states = states.repartition(task_count(staged.sparkSession, staged.count()), "crash_id")
    by_delivery = Window.partitionBy("crash_id").orderBy("delivery")
    changed = (
        states.withColumn("before", F.lag("now").over(by_delivery))
        .where(~F.col("now").eqNullSafe(F.col("before")))
    )
    return changed.select(
        "crash_id",
        F.row_number().over(by_delivery).alias("version"),
        named_delivery(F.col("delivery")).alias("valid_from"),
        F.lead("delivery").over(by_delivery).alias("valid_to"),
        "now.*",
    )

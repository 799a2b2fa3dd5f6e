"""Incrementally update the shift table from time clock punches, including late-arriving ones.

A punch only affects that employee's shifts within the same month or spanning months. Each batch therefore
recomputes shifts for the affected employees and months, using just the first and last punch of all other months.
Punches and these monthly boundary punches are stored in sorted, append-only logs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import isin_null_safe
from tillhouse.functions.clock import month_start
from tillhouse.operators import union_by_name, workforce
from tillhouse.operators.key_ranges import build_key_range_filter
from tillhouse.operators.skew import adaptive_skew_join
from tillhouse.session import run_actions_concurrently
from tillhouse.sources.dated_table import DatePartitionedTable, collect_partition_values
from tillhouse.sources.folder import ParquetStore
from tillhouse.sources.raw import stream_raw
from tillhouse.sources.scratch import materialize_temporarily
from tillhouse.streaming.batches import (
    CATCH_UP,
    BatchLog,
    TriggerConfig,
    start_foreach_batch,
)

SHIFT_TABLE = "live_shifts"


def get_shift_table(target: ParquetStore) -> DatePartitionedTable:
    """Return the shift table, partitioned by month. Shifts not contained in one month go to the null partition."""
    month = month_start("start_time")
    return DatePartitionedTable(
        target,
        SHIFT_TABLE,
        F.when(month == month_start("end_time"), month),
        order=["employee_id"],
    )


def start(
    inbox: str, target: ParquetStore, pace: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Stream the attendance fact table and maintain ``live_shifts``."""
    punch_log = BatchLog(target, "live_punches", order=["month", "employee_id"])
    boundary_log = BatchLog(target, "live_month_edges", order=["employee_id"])
    table = get_shift_table(target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_punches = punch_log.add(
            batch_id, batch_df.withColumn("month", month_start("attendancedatetime"))
        )
        affected_months, key_range_filter, boundary_punches = run_actions_concurrently(
            target.spark,
            lambda: collect_partition_values(new_punches, F.col("month")) | {None},
            lambda: build_key_range_filter(new_punches, "employee_id"),
            lambda: boundary_log.add(
                batch_id,
                _get_monthly_boundary_punches(new_punches),
                condense=_get_monthly_boundary_punches,
            ),
        )
        is_affected_month = isin_null_safe("month", affected_months)
        affected_employees = new_punches.select("employee_id").distinct()
        other_month_boundaries = _get_monthly_boundary_punches(
            boundary_log.before(batch_id, boundary_punches).filter(
                key_range_filter & ~is_affected_month
            )
        )
        previous_punches = union_by_name(
            punch_log.before(batch_id, new_punches).filter(
                key_range_filter & is_affected_month
            ),
            other_month_boundaries,
        )
        with materialize_temporarily(
            adaptive_skew_join(
                previous_punches, affected_employees, "employee_id", "left_semi"
            ),
            "punches",
        ) as punch_history:
            shifts = workforce.pair_punches(
                union_by_name(new_punches, punch_history)
            ).drop("employee_name", "ismanualcorrection")
            # A month's two boundary punches may form a spurious shift, but it falls outside the rewritten partitions.
            with materialize_temporarily(
                shifts.filter(isin_null_safe(table.period, affected_months)), "shifts"
            ) as updated_shifts:
                if batch_id == 0:
                    table.replace(updated_shifts)
                else:
                    table.replace_keys(
                        affected_employees,
                        updated_shifts,
                        key_range_filter,
                        affected_months,
                    )

    stream = stream_raw(
        target.spark, inbox, "pos_fact_attendance_event", pace.max_files_per_batch
    )
    return start_foreach_batch(
        workforce.filter_pairable_punches(stream),
        process_batch,
        target,
        SHIFT_TABLE,
        pace,
    )


def _get_monthly_boundary_punches(punches: DataFrame) -> DataFrame:
    return workforce.first_and_last_punches(punches, "month")

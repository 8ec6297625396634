"""Grades for live forecasts, appended as results and their corrections arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from formbook.folders import Folder
from formbook.functions.probability import is_correct
from formbook.operators.forecasts import filter_valid_forecasts
from formbook.operators.keys import drop_exact_duplicates, lookup_join
from formbook.operators.updates import get_reported_results, normalize_updates
from formbook.schema import LABEL
from formbook.sources.tables import AppendTable
from formbook.streaming.live_table import LiveTable, create_live_table

# Lookback window: forecasts issued up to this many days before a result are graded against it.
GRADING_DAYS = 14


def forecast_grades(
    forecasts: DataFrame, updates: DataFrame, output: Folder
) -> LiveTable:
    """Emit one grade per forecast and result with a later event time, regardless of arrival order.

    Without a watermark, a stream-stream join would keep both feeds in state forever, with all rows
    of a game in one task. Both feeds are stored as tables instead and joined incrementally per batch.
    """
    forecasts = filter_valid_forecasts(forecasts)
    results = get_reported_results(normalize_updates(updates)).select(
        "update_id", "game_id", "updated_at", LABEL
    )
    forecasts_table = AppendTable(output / "forecasts", forecasts.schema)
    results_table = AppendTable(output / "results", results.schema)
    grades_table = AppendTable(
        output / "grades",
        _grade_forecasts(forecasts_table.read(), results_table.read()).schema,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Rows before the cutoff cannot duplicate or join with rows in this batch, so their files are skipped.
        cutoff_expr = (
            f"min(coalesce(issued_at, updated_at)) - interval {GRADING_DAYS} days"
        )
        cutoff = lit(batch.selectExpr(f"string({cutoff_expr})").first()[0]).cast(
            "timestamp_ntz"
        )
        old_forecasts = forecasts_table.read(batch_id - 1).filter(
            col("issued_at") >= cutoff
        )
        old_results = results_table.read(batch_id - 1).filter(
            col("updated_at") >= cutoff
        )

        def append_new_messages(
            table: AppendTable, id_column: str, existing: DataFrame
        ) -> DataFrame:
            incoming = drop_exact_duplicates(
                batch.filter(f"{id_column} is not null").select(*existing.columns),
                id_column,
            )
            table.append(incoming.join(existing, id_column, "left_anti"), batch_id)
            return table.added_in(batch_id)

        new_forecasts = append_new_messages(
            forecasts_table, "forecast_id", old_forecasts
        )
        new_results = append_new_messages(results_table, "update_id", old_results)
        new_forecast_grades = _grade_forecasts(
            new_forecasts, old_results.unionByName(new_results)
        )
        grades_table.append(
            new_forecast_grades.unionByName(
                _grade_forecasts(old_forecasts, new_results)
            ),
            batch_id,
        )

    combined_stream = forecasts.unionByName(results, allowMissingColumns=True)
    return create_live_table(combined_stream, output, process_batch, grades_table.read)


def _grading_period(timestamp_column: str) -> Column:
    return expr(f"floor(unix_date(date({timestamp_column})) / {GRADING_DAYS})")


def _grade_forecasts(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Grade forecasts with a binned range join, matching each result only within its own and the previous period."""
    binned_forecasts = forecasts.withColumn("period", _grading_period("issued_at"))
    result_period = _grading_period("updated_at")
    binned_results = results.withColumn(
        "period", explode(array(result_period - 1, result_period))
    )
    correct = is_correct(col("p_home"), col(LABEL)).alias("correct")
    return (
        lookup_join(binned_forecasts, binned_results, ["game_id", "period"], "inner")
        .filter(
            f"updated_at > issued_at and updated_at <= issued_at + interval {GRADING_DAYS} days"
        )
        .select(
            "forecast_id",
            "update_id",
            "game_id",
            "forecaster",
            "p_home",
            LABEL,
            correct,
        )
    )

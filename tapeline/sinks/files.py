"""File sinks: archive export and date-partitioned archive layouts.

Writers never delete: each writes into a folder that does not exist yet
(``errorifexists``), so a mistaken path fails instead of replacing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapeline.operators.bars import with_trade_date
from tapeline.schemas import BAR_FIELDS


def export_archive(bars: DataFrame, target: str, n_files: int = 1, fmt: str = "json") -> None:
    """Compact an archive into exactly ``n_files`` files in a new folder.

    ``repartition(n)`` spreads rows evenly over ``n`` writers, so every file
    gets rows and the read side keeps its full parallelism (``coalesce`` would
    squeeze the whole scan into ``n`` tasks). Nulls are written as null.
    """
    writer = bars.select(*BAR_FIELDS).repartition(n_files).write.mode("errorifexists")
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.format(fmt).save(target)


def write_by_trade_date(bars: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Rewrite bars into a new folder partitioned by ``trade_date``.

    Readers that filter on a date range then list and read only those days.
    Rows whose time does not parse go to the null partition. Rows are
    clustered by day before writing so each task writes few files; a large day
    is split over several tasks.
    """
    dated = with_trade_date(bars.select(*BAR_FIELDS))
    dated.hint("rebalance", "trade_date").write.mode("errorifexists").partitionBy("trade_date").format(fmt).save(target)

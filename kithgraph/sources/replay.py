"""Replay an archived log into a file stream source, for example to backfill a new streaming job."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, lit, percentile_approx

from kithgraph import folders


def replay(
    log_df: DataFrame,
    order_by: Column,
    input_dir: str,
    num_batches: int,
    text_column: str | None = None,
) -> Iterator[str]:
    """Write ``log_df`` to ``input_dir`` in batches of roughly equal size, by ascending ``order_by``.

    Each batch is staged and then moved into place as a complete subdirectory. Its path is yielded before
    the next batch is moved. Files are Parquet, or text if ``text_column`` names the column to write.
    """
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    bounds = (
        log_df.select(percentile_approx(order_by, quantiles, 1000)).first()[0] or []
    )
    batch_index = sum(((order_by > bound).cast("int") for bound in bounds[:-1]), lit(0))
    staged_df = log_df.select(
        text_column or "*", format_string("%06d", batch_index).alias("delivery")
    )
    staging_dir = f"{input_dir}-staged"
    staged_df.write.save(
        staging_dir, "text" if text_column else "parquet", partitionBy="delivery"
    )

    for name in folders.names(log_df.sparkSession, staging_dir):
        if name.startswith("delivery="):
            target_dir = f"{input_dir}/{name.replace('=', '-')}"
            folders.move(log_df.sparkSession, f"{staging_dir}/{name}", target_dir)
            yield target_dir

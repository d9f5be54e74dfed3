"""Row count helpers for reporting what jobs wrote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.columns import Columns, alias_columns
from chandlery.operators.joins import union_frames


def count_rows(**frames: DataFrame) -> DataFrame:
    """Return one row per symbol found in any DataFrame, with its row count in each."""
    return count_where(*((df, {name: F.lit(True)}) for name, df in frames.items()))


def count_where(*count_specs: tuple[DataFrame, Columns]) -> DataFrame:
    """Count each DataFrame's rows matching each of its conditions, per symbol, in one aggregation."""
    flags = union_frames(
        *(
            df.select("symbol", *alias_columns(conditions))
            for df, conditions in count_specs
        )
    )
    counts = {
        name: F.count_if(name) for _, conditions in count_specs for name in conditions
    }
    return flags.groupBy("symbol").agg(*alias_columns(counts))

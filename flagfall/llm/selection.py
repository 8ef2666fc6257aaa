"""Filter documents by an operator's output keys, shuffling the texts only if the keys are too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.cluster import materialize
from flagfall.llm.joins import join_skewed, unique_column_name


def exclude_by_key(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose `key` is not in the single column of `excluded_keys`. The key may be heavily skewed."""
    key_col = unique_column_name()
    matched_col = unique_column_name()
    keys = materialize(
        excluded_keys.toDF(key_col).distinct().withColumn(matched_col, F.lit(True))
    )
    return (
        join_skewed(docs.withColumn(key_col, key), keys, key_col)
        .filter(F.isnull(matched_col))
        .drop(key_col, matched_col)
    )


def select_one_per_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one document for each `key` in the single column of `selected_keys`."""
    key_col = unique_column_name()
    keys = materialize(selected_keys.toDF(key_col).distinct())
    return (
        join_skewed(docs.withColumn(key_col, key), keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )

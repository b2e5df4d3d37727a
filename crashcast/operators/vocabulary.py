"""Category vocabularies: value counts, top-N lists and collapsing rare values.

A vocabulary is a small table ``(column_name, rank, value, rows)`` holding the
N most frequent values of a column, ranked by count descending, then value
ascending in code-point order with NULL last among equal counts.  It is
learned once from the training rows, saved beside the models and reused by
every scoring run, so a record's features never depend on the other records
in its batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashcast.functions.codes import fill_missing_category
from crashcast.session import work_dir

SCHEMA = "column_name string, rank int, value string, rows bigint"

OTHER = "Other"
NULL_TOKEN = "NULL"


@dataclass(frozen=True)
class VocabularySpec:
    """One vocabulary: the column, how many values to keep and the cleaned column's name."""

    column: str
    n: int
    cleaned: str
    null_token: str | None = None  # when set, a NULL value becomes this text first


# City and street keep 128 values; weather keeps 30 after NULL becomes a category.
DEFAULT_SPECS = (
    VocabularySpec("city", 128, "City_Cleaned"),
    VocabularySpec("street", 128, "Street_Cleaned"),
    VocabularySpec("weather_condition", 30, "Weather_Condition_Cleaned", NULL_TOKEN),
)


def value_counts(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Rows per value of ``col``; NULL is a group of its own.

    Partial aggregation before the shuffle keeps a hot value (one city with a
    tenth of all rows) from landing whole in one task.
    """
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def spec_value(spec: VocabularySpec) -> Column:
    c = F.col(spec.column)
    return fill_missing_category(c, spec.null_token) if spec.null_token else c


def stacked_value_counts(df: DataFrame, specs: Sequence[VocabularySpec] = DEFAULT_SPECS,
                         count_col: str = "rows") -> DataFrame:
    """Counts of several columns in one scan: ``(column_name, value, <count_col>)``.

    The columns are stacked with ``explode`` inside the scan's stage and counted
    with a partial (map-side) aggregate, so the shuffle carries one row per
    distinct value per task rather than one per input row.
    """
    pairs = F.array(*[
        F.struct(F.lit(s.column).alias("column_name"), spec_value(s).cast("string").alias("value"))
        for s in specs
    ])
    return (df.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias(count_col)))


def top_values(counts: DataFrame, value_col: str, n: int, count_col: str = "rows",
               rank_col: str = "rank") -> DataFrame:
    """The ``n`` most frequent values with a deterministic tie-break and a 1-based rank.

    ``orderBy(...).limit(n)`` plans as a top-k: every task keeps its own best
    ``n`` rows and one task merges ``n`` per task, so the work stays bounded
    however many distinct values there are.
    """
    order = [F.col(count_col).desc(), F.col(value_col).asc_nulls_last()]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def learn_vocabularies(df: DataFrame, specs: Sequence[VocabularySpec] = DEFAULT_SPECS) -> DataFrame:
    """All vocabularies in one pass over ``df``: ``(column_name, rank, value, rows)``.

    The stacked counts (one row per distinct value, not per input row) are
    computed once and checkpointed to the shared work folder; each column's
    top-k then reads them.  Without the checkpoint Catalyst pushes each
    column's filter below the aggregation and scans the input once per column.
    Runs one job now; the returned table is small and cheap to read.
    """
    work_dir(df.sparkSession)
    counts = stacked_value_counts(df, specs).checkpoint(eager=True)
    parts = [
        top_values(counts.filter(F.col("column_name") == s.column), "value", s.n)
        .select("column_name", "rank", "value", "rows")
        for s in specs
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def vocabulary_lists(vocabulary: DataFrame) -> dict[str, list[str]]:
    """The non-NULL values of every column's vocabulary, collected to the driver in one job.

    The lists hold at most the vocabularies' N entries each, a bound fixed by
    the specs, not by the data.
    """
    lists: dict[str, list[str]] = {}
    for row in vocabulary.select("column_name", "value").collect():
        lists.setdefault(row["column_name"], [])
        if row["value"] is not None:
            lists[row["column_name"]].append(row["value"])
    return {k: sorted(v) for k, v in lists.items()}


def collapse_rare(c: Column, values: Sequence[str], other: str = OTHER) -> Column:
    """The value when it is one of ``values`` (exact text), else ``other``; NULL gives ``other``."""
    return F.when(c.isin(list(values)), c).otherwise(F.lit(other))


def cleaned_columns(lists: dict[str, list[str]],
                    specs: Sequence[VocabularySpec] = DEFAULT_SPECS) -> dict[str, Column]:
    """Each spec's cleaned column, from vocabulary lists already on the driver."""
    return {s.cleaned: collapse_rare(spec_value(s), lists.get(s.column, [])) for s in specs}


def apply_vocabularies(df: DataFrame, vocabulary: DataFrame,
                       specs: Sequence[VocabularySpec] = DEFAULT_SPECS) -> DataFrame:
    """Add each spec's cleaned column from a learned vocabulary."""
    return df.withColumns(cleaned_columns(vocabulary_lists(vocabulary), specs))


def save_vocabulary(vocabulary: DataFrame, path: str) -> DataFrame:
    """Write the vocabulary table, replacing any earlier copy, and return it as read back."""
    vocabulary.coalesce(1).write.mode("overwrite").parquet(path)
    return vocabulary.sparkSession.read.parquet(path)


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)

"""The four KPI measures, computed with a two-stage aggregation.

Facts are pre-aggregated to sums and counts per surrogate key. Later joins and aggregations then shuffle far
fewer rows, and each skewed key is reduced to one row before the dimension join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.functions import ColumnOrName, built_once
from playtide.functions.numbers import rounded_ratio
from playtide.operators.joins import join_dimension

# Output column -> (fact column, decimal places, result type).
MEANS = {
    "precio_promedio": ("price", 2, "decimal(10,2)"),
    "pct_pos_promedio": ("pct_pos_total", 2, "decimal(12,2)"),
    "avg_playtime_promedio": ("average_playtime_forever", 0, "int"),
}
MEASURE_COLUMNS = [column for column, _, _ in MEANS.values()]
SUM_COLUMNS = [
    "n_facts",
    *(f"{prefix}_{column}" for column in MEASURE_COLUMNS for prefix in ("sum", "n")),
]


def fact_sums(facts: DataFrame, *group_cols: ColumnOrName) -> DataFrame:
    """Compute the additive partial aggregates (`SUM_COLUMNS`) for each group."""
    agg_exprs = [F.count("*").alias("n_facts")]
    for column in MEASURE_COLUMNS:
        agg_exprs += [
            F.sum(column).alias(f"sum_{column}"),
            F.count(column).alias(f"n_{column}"),
        ]
    return facts.groupBy(*group_cols).agg(*agg_exprs)


@built_once
def kpi_measures() -> tuple[Column, ...]:
    """Return aggregate expressions over `fact_sums` rows: the fact count and the three exact, rounded means."""
    means = [
        rounded_ratio(F.sum(f"sum_{column}"), F.sum(f"n_{column}"), scale)
        .cast(data_type)
        .alias(name)
        for name, (column, scale, data_type) in MEANS.items()
    ]
    return (F.sum("n_facts").alias("total_juegos"), *means)


def kpi_by(
    facts: DataFrame, dimension: DataFrame, join_key: str, attribute: str
) -> DataFrame:
    """Aggregate KPIs by a dimension attribute, cast to string as `categoria`. Keys with the same value are merged."""
    sums = join_dimension(fact_sums(facts, join_key), dimension, join_key)
    return sums.groupBy(F.col(attribute).cast("string").alias("categoria")).agg(
        *kpi_measures()
    )

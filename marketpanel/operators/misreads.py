"""Snapshot values misread by a power of ten, as wrong decimal marks cause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

MISREAD_MEASURES = ("cotacao", "dividend_yield", "pvp", "valor_de_mercado")
SHIFTS = (-3, -2, -1, 1, 2, 3)


def median(values: Column) -> Column:
    """The median of an array without nulls; the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) / 2


def find_misreads(panel: DataFrame, measures=MISREAD_MEASURES, rows_around: int = 10, least_values: int = 5) -> DataFrame:
    """The panel with ``misreads``: what was misread in each row, as an array.

    A value above 0 is compared with ``reference``, the median of the same measure's values above 0 in the fund's
    ``rows_around`` rows before it and as many after it. It is misread if dividing it by 10 to the
    power of ``shift`` (-3 to 3, not 0) brings it to between half and twice the reference. With fewer than
    ``least_values`` values around it, a value is not judged. An array entry holds
    ``measure``, ``value``, ``reference``, ``shift`` and ``corrected``.

    All measures share one window sort per fund; a row sees a bounded number of others.
    """
    by_day = Window.partitionBy("papel").orderBy("dt")
    values = F.struct(*measures)
    rows = panel.withColumn(
        "around",
        F.concat(
            F.collect_list(values).over(by_day.rowsBetween(-rows_around, -1)),
            F.collect_list(values).over(by_day.rowsBetween(1, rows_around)),
        ),
    )
    judged = {c: F.filter(F.col("around")[c], lambda x: x > 0) for c in measures}
    rows = rows.withColumns({f"{c}_reference": F.when(F.size(v) >= least_values, median(v)) for c, v in judged.items()})
    found = []
    for c in measures:
        value, reference = F.col(c), F.col(f"{c}_reference")
        shift = F.lit(None).cast("int")
        for power in SHIFTS:
            shift = F.when((value / 10.0**power).between(reference / 2, reference * 2), power).otherwise(shift)
        entry = F.struct(
            F.lit(c).alias("measure"),
            value.alias("value"),
            reference.alias("reference"),
            shift.alias("shift"),
            (value / F.pow(F.lit(10.0), shift)).alias("corrected"),
        )
        found.append(F.when((value > 0) & shift.isNotNull(), entry))
    return rows.withColumn("misreads", F.array_compact(F.array(*found))).select(*panel.columns, "misreads")


def correct_misreads(found: DataFrame, measures=MISREAD_MEASURES) -> DataFrame:
    """The rows of ``find_misreads`` with corrected values in place; ``misreads`` still tells what was read."""
    corrected = F.map_from_arrays("misreads.measure", "misreads.corrected")
    return found.withColumns({c: F.coalesce(corrected[c], F.col(c)) for c in measures})


def misread_values(found: DataFrame) -> DataFrame:
    """One row per misread value, from rows with ``misreads``."""
    return found.select("papel", "dt", F.inline("misreads"))

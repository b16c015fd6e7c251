"""Removal of passages, made of whole lines, that occurred earlier in the corpus.

Winnowing picks a fingerprint from every stretch of lines that is long enough to count as
a passage. Stretches whose fingerprints occur more than once are matched by their
content, and matches that overlap or adjoin grow into whole passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.stages import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest stretches of at least ``min_words`` words that begin or end at each line.

    Each has its first and last line, a key of its content, and its fingerprint:
    the smallest hash among its lines, with the line it is at. Equal stretches
    have equal fingerprints.
    """
    order = Window.partitionBy("id").orderBy("line")
    counted = lines.withColumn("after", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    counted = counted.withColumn("before", F.col("after") - F.col("words"))
    own = Window.partitionBy("id")
    onward = own.orderBy("before").rangeBetween(0, min_words - 1)
    back = own.orderBy("after").rangeBetween(1 - min_words, 0)

    def stretch(frame) -> Column:
        return F.struct(
            F.min("line").over(frame).alias("first"),
            F.max("line").over(frame).alias("last"),
            F.sum("words").over(frame).alias("words"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("key"),
            F.min(F.struct("hash", "line")).over(frame).alias("smallest"),
        )

    both = counted.select("id", stretch(onward).alias("onward"), stretch(back).alias("back"))
    return both.select("id", F.explode(F.array_distinct(F.array("onward", "back"))).alias("s")).select(
        "id", "s.first", "s.last", "s.words", "s.key", F.col("s.smallest.hash").alias("fingerprint"), F.col("s.smallest.line").alias("at")
    ).where(F.col("words") >= min_words)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Runs of lines that repeat a run from earlier in the corpus: ``id``, ``first`` and ``last`` line from 0.

    A run has at least ``min_words`` words; lines without words are ignored when
    runs are compared. Earlier means in a document with a smaller id, or further
    up in the same one. Overlapping and adjoining matches are one run.
    """
    # Stored before windows: splitting and hashing the texts happens once.
    lines = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n", -1)).alias("line", "content"))
        .select("id", "line", F.xxhash64("content").alias("hash"), F.regexp_count("content", F.lit(WORD)).cast("long").alias("words"))
        .where("words > 0"),
        "lines",
    )
    stretches = stored(_stretches(lines, min_words), "stretches")
    # A fingerprint that is at one place only cannot mark a repeated passage. Aggregates are stored before they are joined on
    # their key, so that adaptive execution can split the stretches of a passage that very many texts share.
    marks = stored(
        stretches.groupBy("fingerprint")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.min("at").alias("top"), F.max("at").alias("bottom"))
        .where("low < high or top < bottom")
        .select("fingerprint"),
        "marks",
    )
    shared = stretches.join(marks, "fingerprint", "left_semi")
    place = F.struct("id", "first")
    earliest = shared.groupBy("key", "words").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest < latest")
    earliest = stored(earliest, "earliest")
    later = shared.join(earliest, ["key", "words"]).where(place > F.col("earliest")).groupBy("id", "first").agg(F.max("last").alias("last"))
    so_far = Window.partitionBy("id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("first") > F.max("last").over(so_far) + 1, F.lit(True))
    runs = later.withColumn("opens", opens.cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(Window.partitionBy("id").orderBy("first")))
    return runs.groupBy("id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def without_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """The documents without the runs that ``repeated_runs`` finds.

    Keeps all rows and columns and adds ``n_removed_lines``. Texts without such
    runs, null ones included, stay as they are; the lines left of the others are
    joined again. A text may become empty. A run that overlaps its own earlier
    copy is cut where the overlap begins.
    """
    found, split = free_name(docs, "found_runs"), free_name(docs, "split_lines")
    runs = repeated_runs(docs, id_col, text_col, min_words).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"), F.sum(F.expr("last - first + 1")).alias("n_removed")
    )
    joined = docs.join(runs.select(F.struct("*").alias(found)), F.col(id_col) == F.col(f"{found}.id"), "left")
    joined = joined.withColumn(split, F.when(F.col(found).isNotNull(), F.split(F.col(text_col), "\n", -1)))
    # What stays lies between one run's end and the next one's begin.
    runs = F.col(f"{found}.runs")
    begins = F.concat(F.array(F.lit(0)), F.transform(runs, lambda r: r["last"] + 1))
    ends = F.concat(F.transform(runs, lambda r: r["first"]), F.array(F.size(split)))
    between = F.zip_with(begins, ends, lambda a, b: F.slice(F.col(split), a + 1, b - a))
    left = F.when(F.col(found).isNotNull(), F.array_join(F.flatten(between), "\n")).otherwise(F.col(text_col))
    return joined.withColumns({text_col: left, "n_removed_lines": F.coalesce(f"{found}.n_removed", F.lit(0))}).drop(found, split)

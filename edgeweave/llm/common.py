"""Small pieces shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.session import new_run_dir

# A run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that no other letter changes its length or bytes."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column, gaps: str = " \t\n\x0b\x0c\r", lower: bool = False) -> Column:
    """The runs of characters not in ``gaps``, with A-Z lower-cased if asked; none for null.

    Splitting at one plain character is several times faster than searching
    for the runs with a regular expression.
    """
    change = UPPER if lower else ""
    spaced = F.translate(F.coalesce(text, F.lit("")), change + gaps, change.lower() + " " * len(gaps))
    return F.array_remove(F.split(spaced, " ", -1), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Cuts the lineage: what follows is planned on the stored rows, and a lost
    executor costs no more than the stage that was running.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

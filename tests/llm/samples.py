"""Rows for the tests: the small documents table, and odd rows made up here."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

LONG = " ".join(f"word{i % 977}" for i in range(30_000))

#: Made up: nulls, empty and blank texts, one very long text, ties, repeated rows and characters beyond ASCII.
ODD_TEXTS = [
    (1, None), (2, ""), (3, "   \n\t "), (4, "one"), (5, "One"), (6, "one two"), (7, "one two"), (7, "one two"),
    (8, LONG), (9, LONG), (10, LONG + " end"), (11, "Ünïcode çá 𝒳 text. " * 12), (12, " x y\x00z \x1f!"),
    (13, "a b c d e f g h i j k l m n o p q r s t u v w x y z"), (14, "z a b c d e f g h i j k l m n o p q r s t u v w x y"),
    (15, "la " * 100), (None, "no id here"), (16, "one two three " * 30),
]


def docs_frame(spark, rows=ODD_TEXTS):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], DOCS)


def with_clashing_columns(df):
    """Extra columns that carry names the operators use for their own results."""
    from pyspark.sql import functions as F

    names = ("row_key", "kept", "keep_id", "shard", "slot", "ids", "component_id", "log_weight", "_range")
    return df.withColumns({n: F.lit(f"made up {n}") for n in names})

"""Column helpers shared by the corpus operators, all implemented in plain Spark SQL."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscore.functions.columns import ColumnOrName, as_column

KEY_BYTES = 16


def _with_positional_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(str, range(len(df.columns))))


def select_exact(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by case-sensitive name, taking the first match if a name is duplicated."""
    columns = df.columns
    if missing := [name for name in names if name not in columns]:
        raise ValueError(f"The table has no column {', '.join(missing)}")
    return _with_positional_names(df).select(
        *(F.col(str(columns.index(n))).alias(n) for n in names)
    )


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and ``extra_cols``."""
    return select_exact(docs, "doc_id", "text", *extra_cols).withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.coalesce("text", F.lit(""))}
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Apply `select_texts`, preserving each original row in the struct column ``row``."""
    names = docs.columns
    columns = [F.col(str(i)).alias(name) for i, name in enumerate(names)]
    return select_texts(
        _with_positional_names(docs).select(F.struct(*columns).alias("row"), *columns),
        "row",
    )


def unwrap_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Reverse `wrap_rows` and replace the text column. Null text stays null."""
    names = df.schema["row"].dataType.names
    flat_df = _with_positional_names(df.select("row.*", text))
    old = str(names.index("text"))
    new = str(len(names))
    return (
        flat_df.withColumn(old, F.when(F.isnotnull(old), F.col(new)))
        .drop(new)
        .toDF(*names)
    )


def split_words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"\s"), "")


def digest(value: ColumnOrName) -> Column:
    """Return the SHA-256 of a string or binary value, truncated to 128 bits, as a join key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * KEY_BYTES))


def row_key() -> Column:
    """Return a `digest` that identifies a row by its ``doc_id`` and ``text``."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat(doc_id, F.lit(":"), F.col("text")))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % n_folds == fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def as_hex(value: ColumnOrName) -> Column:
    """Format a long as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Spark may inline a projected expression into a later filter or lambda, where it would be
    re-evaluated for every array element. It never does this with generator output.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(fields)))


def lookup_table(values: Iterable[int]) -> Column:
    """Build a constant integer array, sending all values to the JVM in a single call."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def hash_slot(hash_col: ColumnOrName, bits: int) -> Column:
    """Map a 64-bit hash to an index in a table of ``2 ** bits`` entries."""
    return F.shiftrightunsigned(as_column(hash_col), 64 - bits).cast("int")

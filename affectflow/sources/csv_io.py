"""CSV corpora: headered CSV text files that read back exactly as they were written.

Fields with quotes, commas or line breaks are quoted, and inner quotes are doubled.  NULL is an
empty field, an empty text is ``""``.  Timestamps are in UTC with microseconds.  Quoted fields may
span lines, so every file is read by one task; large corpora should arrive as many files.
CSV cannot hold arrays: tokens are written as a JSON array text column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False, "lineSep": "\n",
           "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
# Spark reads "" as this value, which tells an empty text from a NULL; it is no possible text,
# since its characters are reserved for internal use.
_EMPTY = "﷐empty﷑"


def read_corpus_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a headered CSV corpus with a declared schema, every value as it was written."""
    rows = spark.read.options(**_FORMAT, multiLine=True, emptyValue=_EMPTY, mode="FAILFAST").schema(schema).csv(path)
    return rows.select(*[
        F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in rows.schema.fields])


def write_corpus_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write flat columns; an existing folder is an error unless the caller asks for another ``mode``."""
    df.write.mode(mode).options(**_FORMAT).csv(path)


def write_processed_csv(df: DataFrame, path: str, tokens_col: str = "processed",
                        mode: str = "errorifexists") -> None:
    """Write the columns with the token array as JSON text."""
    write_corpus_csv(df.withColumn(tokens_col, F.to_json(tokens_col)), path, mode)

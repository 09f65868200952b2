"""JSON documents: catalogue exports, loose metadata dumps and JSON-array collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from shelfwise.schemas import BOOKS, STRING_LIST
from shelfwise.sources.records import ARRAY_OBJECTS, read_records


def export_documents(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write documents as JSON lines, one document per line; nested values keep their shape."""
    df.write.mode(mode).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = BOOKS) -> DataFrame:
    """Read JSON-lines documents against ``schema``, inferring one only when it is None."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per element of files that each hold one top-level JSON array of objects.

    The array may span lines or stand on one; large files are shared between
    tasks. Fields missing from an object are null. Raises if anything but
    objects stands before an object. If a file breaks off within its last
    object, that row holds what could be read of it, or only nulls.
    """
    objects = read_records(spark, path, ARRAY_OBJECTS).select(
        F.regexp_replace("record", r"^[\s,\[\]\x{FEFF}]+", "").alias("object")).where("object <> ''")
    parsed = F.from_json(F.concat("object", F.lit("}")), schema)
    whole = F.col("object").startswith("{")
    shown = F.concat(F.lit("not an object of a JSON array: "), F.substring("object", 1, 80))
    return objects.select(F.when(whole, parsed).otherwise(F.raise_error(shown)).alias("row")).select("row.*")


def read_relaxed_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines in the loose dialect: single quotes and unquoted field names allowed."""
    return (
        spark.read.schema(schema).option("allowSingleQuotes", "true")
        .option("allowUnquotedFieldNames", "true").json(path)
    )


# The metadata dump's fields as they are parsed from each line; price is read
# as text so that "n/a" or other non-numbers become null instead of failing.
DUMP_LINE = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("imUrl", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("categories", T.ArrayType(STRING_LIST)),
    T.StructField("related", T.StructType([T.StructField("also_bought", STRING_LIST)])),
    T.StructField("salesRank", T.MapType(T.StringType(), T.LongType())),
    T.StructField("_corrupt_record", T.StringType()),
])

# What a loose line consists of: quoted strings, None, and everything else.
_PIECES = r"""(?s)"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'|\bNone\b|[^"'N]++|."""


def _is_one_object(pieces: Column) -> Column:
    """Whether braces outside strings open at the start and close for the first time at the end."""
    outside = F.array_join(F.filter(pieces, lambda p: ~p.substr(1, 1).isin('"', "'")), "")
    braces = F.split(F.regexp_replace(outside, r"[^{}]", ""), "")
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closed"))

    def step(state: Column, brace: Column) -> Column:
        depth = state["depth"] + F.when(brace == "{", 1).when(brace == "}", -1).otherwise(0)
        closes = (brace == "}") & (depth == 0)
        return F.struct(depth.alias("depth"), (state["closed"] + closes.cast("int")).alias("closed"))

    end = F.aggregate(braces, start, step)
    return (end["depth"] == 0) & (end["closed"] == 1)


def parse_loose_documents(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse loose-JSON metadata lines into typed catalogue fields.

    A line (after trimming) must be exactly one object in JSON extended with
    single-quoted strings and ``None`` for null. Empty, truncated or non-object
    lines get ``bad = true`` and null fields. Other columns of ``lines`` are kept.
    """
    text = F.trim(F.col(line))
    pieces = F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0))
    jsonish = F.array_join(F.transform(pieces, lambda p: F.when(p == "None", "null").otherwise(p)), "")
    parsed = F.from_json(
        jsonish, DUMP_LINE,
        {"allowSingleQuotes": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
    )
    looks_like_object = text.startswith("{") & text.endswith("}") & _is_one_object(pieces)
    bad = F.coalesce(~looks_like_object | parsed.isNull() | parsed["_corrupt_record"].isNotNull(), F.lit(True))
    keep = [c for c in lines.columns if c != line]
    doc = lines.select(*keep, bad.alias("bad"), parsed.alias("d"))

    def field(name: str, value: Column) -> Column:
        return F.when(~F.col("bad"), value).alias(name)

    return doc.select(
        *keep, "bad",
        field("asin", F.col("d.asin")),
        field("title", F.col("d.title")),
        field("price", F.col("d.price").try_cast("double")),
        field("imUrl", F.col("d.imUrl")),
        field("description", F.col("d.description")),
        field("categories", F.col("d.categories")),
        field("also_bought", F.col("d.related.also_bought")),
        field("salesRank", F.col("d.salesRank")),
    )

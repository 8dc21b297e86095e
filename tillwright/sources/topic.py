"""Sale messages: UTF-8 JSON objects in the value of a message-topic record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwright.schemas import SALE_MESSAGE_SCHEMA


def decode_json(df: DataFrame, value: str = "value", schema: T.StructType = SALE_MESSAGE_SCHEMA,
                strict_strings: tuple[str, ...] = ("product_id",), keep: tuple[str, ...] = ()) -> DataFrame:
    """Bytes (or text) to flat columns of the declared schema, after the ``keep`` columns.

    A field of the wrong JSON type is null on its own (``"17"`` in a number field);
    missing fields are null and unknown ones ignored; a value that is not a JSON object
    gives a row of nulls. A number is never NaN or infinite after decoding. The
    ``strict_strings`` fields keep only real JSON strings (a number or boolean there is
    null); other string fields keep a number's digits.
    """
    parse_schema = T.StructType([
        T.StructField(f.name, T.VariantType()) if f.name in strict_strings else f for f in schema.fields
    ])
    # Read as an array, a value that holds anything but one object does not have one element.
    listed = F.from_json(
        F.concat(F.lit("["), F.col(value).cast("string"), F.lit("]")),
        T.ArrayType(parse_schema),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    # Each field reads the parsed value. As the only element of an exploded array it is a row's
    # own column, so the parse is not repeated for every field.
    parsed = df.select(*keep, F.explode_outer(F.array(listed)).alias("_parsed"))
    one = F.when(F.size("_parsed") == 1, F.col("_parsed")[0])
    fields = []
    for f in schema.fields:
        c = one[f.name]
        if f.name in strict_strings:
            c = F.when(F.schema_of_variant(c) == "STRING", F.variant_get(c, "$", "string"))
        elif isinstance(f.dataType, T.DoubleType):
            c = F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
        fields.append(c.alias(f.name))
    return parsed.select(*keep, *fields)


def decode_sale_values(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: the ``keep`` columns, then the flat decoded sale fields."""
    return decode_json(records, keep=keep)


def encode_sale_messages(sales: DataFrame) -> DataFrame:
    """Sale rows to JSON message values ready to publish: the sale time as integer epoch
    milliseconds, money with exactly two decimals, no white space; null fields are left
    out, so a row of nulls gives ``{}``."""
    body = F.struct(
        F.unix_millis("sale_ts").alias("timestamp"),
        F.col("store_id").cast("bigint").alias("store_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("quantity").cast("bigint").alias("quantity_sold"),
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
    )
    return sales.select(F.to_json(body).alias("value"))


def publish_messages(messages: DataFrame, path: str | None = None, options: dict | None = None,
                     mode: str = "errorifexists") -> None:
    """Send message values on: to a Kafka topic when ``options`` name its servers and ``topic``,
    otherwise as text lines, one value each, to the folder ``path``."""
    if options:
        messages.select("value").write.format("kafka").options(**options).save()
    elif path:
        messages.select("value").write.mode(mode).text(path)
    else:
        raise ValueError("name a folder, or the servers and the topic")

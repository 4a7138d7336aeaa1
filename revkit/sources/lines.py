"""Delivered text lines: recognise records, normalise them to strict JSON, and type fields.

A delivered line is a record when, trimmed, it is one object literal in JSON or in
Python-literal syntax (single or double quotes, ``true``/``True``, ``false``/``False``,
``null``/``None``, ``nan``/``NaN``).  Lines that are strict JSON objects are kept as they are.
Spark's JSON reader cannot read the other forms, so only those lines go through a small
per-line helper, run as an Arrow-batched pandas UDF.  It never evaluates code: Python literals go through the
tokenizer and ``ast.literal_eval``.  Typing the fields afterwards is Spark-native, through
the VARIANT type, whose field access is exact and case-sensitive.
"""

from __future__ import annotations

import ast
import io
import json
import math
import sys
import tokenize
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revkit.functions.text import NUMBER

# Functions of this module run inside Python workers; ship them by value so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bare words a record may contain, mapped to their Python-literal spelling; NaN becomes null.
_WORDS = {"true": "True", "false": "False", "null": "None", "True": "True", "False": "False",
          "None": "None", "nan": "None", "NaN": "None"}


def _no_nan(value):
    if isinstance(value, float) and not math.isfinite(value):
        return None
    if isinstance(value, dict):
        return {str(k): _no_nan(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_no_nan(v) for v in value]
    return value


def _python_literal(text: str):
    out = []
    for tok in tokenize.generate_tokens(io.StringIO(text).readline):
        if tok.type == tokenize.NAME:
            if tok.string not in _WORDS:
                raise ValueError(f"bare word {tok.string!r}")
            out.append((tok.type, _WORDS[tok.string]))
        else:
            out.append((tok.type, tok.string))
    return ast.literal_eval(tokenize.untokenize(out))


def to_strict_json(line: str | None) -> tuple[str | None, str | None]:
    """(strict JSON text, None) for a record line, else (None, reason)."""
    if line is None or not line.strip():
        return None, "blank"
    text = line.strip()
    try:
        value = json.loads(text, parse_constant=lambda _: None)
    except (ValueError, RecursionError):
        try:
            value = _python_literal(text)
        except (ValueError, SyntaxError, tokenize.TokenError, TypeError, MemoryError, RecursionError):
            return None, "unparsable"
    if not isinstance(value, dict):
        return None, "not_an_object"
    try:
        return json.dumps(_no_nan(value), ensure_ascii=False, allow_nan=False), None
    except (TypeError, ValueError, RecursionError):
        return None, "unparsable"


RESULT = T.StructType([T.StructField("record", T.StringType()), T.StructField("reason", T.StringType())])


def _normalise(lines: pd.Series) -> pd.DataFrame:
    pairs = [to_strict_json(x) for x in lines]
    return pd.DataFrame({"record": [p[0] for p in pairs], "reason": [p[1] for p in pairs]})


#: Marked nondeterministic so that a later filter on its result does not run it a second time.
normalise_lines = F.pandas_udf(_normalise, RESULT).asNondeterministic()

_END = "end of line"


def is_strict_object(text: Column) -> Column:
    """Whether a trimmed line is exactly one strict JSON object.

    Spark's parser ignores what follows the first value.  The line is therefore read as the
    first element of an array whose second element must come right after it.
    """
    row = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    whole = F.try_variant_get(row, "$[1]", "string") == _END
    return F.coalesce(text.startswith("{") & ~text.rlike("[\\r\\n]") & whole, F.lit(False))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind``, its strict JSON ``record`` (null if rejected) and ``reason``."""
    text = F.btrim(F.col("line"), F.lit(" \t\n\r\f\v"))
    parsed = (lines.withColumn("_strict", is_strict_object(text))
              .withColumn("_n", normalise_lines(F.when(~F.col("_strict"), F.col("line")))))
    return parsed.select(
        "line_id", "source_file", "arrived_at", "line",
        F.when(F.col("source_file").startswith("reviews_"), "review").otherwise("catalogue").alias("kind"),
        F.when(F.col("_strict"), text).otherwise(F.col("_n.record")).alias("record"),
        F.when(~F.col("_strict"), F.col("_n.reason")).alias("reason"))


def records(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("record").isNotNull()).select("line_id", "source_file", "arrived_at", "kind",
                                                                 "record")


def rejected(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("record").isNull()).select("line_id", "source_file", "reason")


_NUMERIC = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _field(v: Column, key: str) -> tuple[Column, Column]:
    path = "$." + json.dumps(key) if not key.isidentifier() else f"$.{key}"
    f = F.try_variant_get(v, path, "variant")
    return f, F.schema_of_variant(f)


def text_field(v: Column, key: str) -> Column:
    """A string field; a number becomes its text; any other type gives null."""
    f, t = _field(v, key)
    return F.when((t == "STRING") | t.rlike(_NUMERIC), F.try_variant_get(f, "$", "string"))


def string_field(v: Column, key: str) -> Column:
    """A string field; any other type gives null."""
    f, t = _field(v, key)
    return F.when(t == "STRING", F.try_variant_get(f, "$", "string"))


def double_field(v: Column, key: str) -> Column:
    """A double field; numeric text converts; any other type gives null."""
    f, t = _field(v, key)
    s = F.try_variant_get(f, "$", "string")
    return (F.when(t.rlike(_NUMERIC), F.try_variant_get(f, "$", "double"))
            .when((t == "STRING") & s.rlike(NUMBER), s.try_cast("double")))


def bigint_field(v: Column, key: str) -> Column:
    """A bigint field; numeric text converts (an integral value is required)."""
    f, t = _field(v, key)
    s = F.try_variant_get(f, "$", "string")
    as_dec = F.when(t.rlike(_NUMERIC), F.try_variant_get(f, "$", "decimal(38,6)")) \
        .when((t == "STRING") & s.rlike(NUMBER), s.try_cast("decimal(38,6)"))
    return F.when(as_dec == F.floor(as_dec), as_dec.try_cast("bigint"))


def boolean_field(v: Column, key: str) -> Column:
    f, t = _field(v, key)
    return F.when(t == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))


def string_array_field(v: Column, key: str) -> Column:
    """An array of strings; elements keep order and repeats; other types give null."""
    f, t = _field(v, key)
    return F.when(t.startswith("ARRAY"), F.try_variant_get(f, "$", "array<string>"))


def rank_field(v: Column, key: str = "rank") -> Column:
    """Rank text: a string is kept, an array's elements are joined by ', '."""
    f, t = _field(v, key)
    return (F.when(t == "STRING", F.try_variant_get(f, "$", "string"))
            .when(t.startswith("ARRAY"), F.array_join(F.try_variant_get(f, "$", "array<string>"), ", ")))


def parse_reviews(recs: DataFrame, carry: tuple[str, ...] = ("line_id", "arrived_at")) -> DataFrame:
    """Typed review fields from review records; the ``carry`` columns come first."""
    v = F.try_parse_json("record")
    return recs.select(
        *carry,
        text_field(v, "reviewerID").alias("reviewerID"), text_field(v, "asin").alias("asin"),
        text_field(v, "reviewerName").alias("reviewerName"), text_field(v, "reviewText").alias("reviewText"),
        text_field(v, "summary").alias("summary"), double_field(v, "overall").alias("overall"),
        text_field(v, "vote").alias("vote"), boolean_field(v, "verified").alias("verified"),
        bigint_field(v, "unixReviewTime").alias("unixReviewTime"))


def parse_catalogue(recs: DataFrame) -> DataFrame:
    """Typed catalogue fields from catalogue records, tolerating a string-or-array rank."""
    v = F.try_parse_json("record")
    return recs.select(
        "line_id",
        *[string_field(v, c).alias(c) for c in ("asin", "title", "brand", "main_cat", "price")],
        rank_field(v).alias("rank"),
        string_array_field(v, "also_buy").alias("also_buy"),
        string_array_field(v, "description").alias("description"))


def raw_reviews(recs: DataFrame) -> DataFrame:
    """Review records with all columns of the raw review table."""
    v = F.try_parse_json("record")
    style = F.try_variant_get(v, "$.style", "struct<format:string,color:string,size:string>")
    return (parse_reviews(recs.select("record", style.alias("style"), string_array_field(v, "image").alias("image")), ("style", "image"))
            .withColumn("reviewTime", F.lit(None).cast("string")))


def raw_catalogue(recs: DataFrame) -> DataFrame:
    """Catalogue records with all columns of the raw catalogue table."""
    v = F.try_parse_json("record")
    texts, lists = ("asin", "title", "brand", "main_cat", "price", "tech1", "tech2", "similar_item", "date"), ("description", "also_buy", "also_view", "category", "feature")
    return recs.select(*[string_field(v, c).alias(c) for c in texts], rank_field(v).alias("rank"), *[string_array_field(v, c).alias(c) for c in lists])


_JSON_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def field_types(record: str) -> set[tuple[str, str]]:
    """Every path of a JSON record with the types found there, at any depth.

    ``a.b`` is the key b of the object at a, and ``a[]`` an element of the array at a.
    """
    found, open_values = set(), [("", json.loads(record))]
    while open_values:
        path, value = open_values.pop()
        inner = ([(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict)
                 else [(f"{path}[]", v) for v in value] if isinstance(value, list) else [])
        found.update((p, _JSON_TYPES[type(v)]) for p, v in inner)
        open_values += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def _count_fields(batches):
    for batch in batches:
        counts = Counter((kind, *field) for kind, record in zip(batch["kind"], batch["record"]) for field in field_types(record))
        yield pd.DataFrame([(*field, n) for field, n in counts.items()], columns=["kind", "path", "type", "n"])


def infer_schema(recs: DataFrame) -> DataFrame:
    """(kind, path, type, n_records): the fields that the records hold and how many hold each type.

    Fields are counted within each batch first, so only sums are shuffled.
    """
    return (recs.select("kind", "record").mapInPandas(_count_fields, "kind string, path string, type string, n bigint")
            .groupBy("kind", "path", "type").agg(F.sum("n").alias("n_records")))

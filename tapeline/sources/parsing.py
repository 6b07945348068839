"""Parse CSV and JSON feed lines into typed common events using only column expressions.

Both formats are first decoded to one stripped string per field, or null if the field is missing.
Casting and validation are shared, so an event produces the same row in either format.
Nearly all lines are simple, so each decoder has a fast path that skips its expensive steps.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tapeline.functions.text import strip, to_decimal, to_integer, to_price, to_time
from tapeline.schema import BAD_LINE, COMMON_EVENT, KINDS, PRICE, QUOTE, TIME, TRADE

_FIELDS = {
    field.name: field.dataType for field in COMMON_EVENT if field.name != "partition"
}

# Index of each field in a CSV line. The trade price and the bid price share an index.
CSV_POSITIONS = {
    "trade_dt": 0,
    "symbol": 1,
    "rec_type": 2,
    "exchange": 3,
    "event_tm": 4,
    "event_seq_nb": 5,
    "arrival_tm": 6,
    "trade_pr": 7,
    "bid_pr": 7,
    "bid_size": 8,
    "ask_pr": 9,
    "ask_size": 10,
}
_CSV_COMMON_FIELDS = 7

# JSON lines use the column names as keys, except for the record type.
JSON_KEYS = {name: name for name in _FIELDS} | {"rec_type": "event_type"}

# The fast path accepts one flat object whose values are ASCII strings without escapes or padding,
# integer sequence numbers and sizes, and prices short enough to round-trip through a double.
_PLAIN_JSON_PATTERN = r"""(?x)
    \A\{ (?:
        "\w++ (?:
                            ":\ ? "(?!\ ) [\#-\[\]-~\ !]*+ (?<!\ )"
          | (?<=_nb|_size)  ":\ ? -?(?:0|[1-9]\d{0,9})
          | (?<=_pr)        ":\ ? -?(?:0|[1-9]\d{0,9}) (?:\.\d{1,4})?
        ) (?: ,\ ?(?=") | \}\z )
    )++ \z
"""

# Matches the contents of a JSON string (group 1) or an unquoted value that is not a key (group 2).
_JSON_SCALAR_PATTERN = (
    r'"((?:[^"\\]++|\\.)*+)"'
    r"|(?<=[:,\[\s])"
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null|NaN|-?Infinity)"
    r"(?!\s*+:)"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Marks a JSON value of the wrong type for its field. It cannot collide with a stripped string.
_WRONG_TYPE_SENTINEL = " "


def parse_csv(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` as CSV, adding the common event columns and a rejection ``reason``.

    The feed has no quoting, so every comma is a delimiter. Extra trailing fields are ignored.
    """
    line = col("raw_line")
    tokens = split(line, ",", max(CSV_POSITIONS.values()) + 2)
    # The only whitespace in printable ASCII is the space, which the cheaper trim below removes.
    decoded = when(line.rlike(r"\A[ -~]*+\z"), tokens).otherwise(
        transform(tokens, strip)
    )
    fields = col("_decoded")
    return _to_events(
        lines.withColumn("_decoded", decoded),
        well_formed=size(fields) >= _CSV_COMMON_FIELDS,
        text={
            name: trim(get(fields, position))
            for name, position in CSV_POSITIONS.items()
        },
    )


def parse_json(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` as JSON, adding the common event columns and a rejection ``reason``.

    Each line must be exactly one object. Only top-level keys are read, and duplicate keys resolve
    to the last value.
    """
    line = col("raw_line")
    fast_path = from_json(line, _string_schema(*JSON_KEYS.values()))
    decoded = when(line.rlike(_PLAIN_JSON_PATTERN), fast_path).otherwise(
        _decode_any_json(line)
    )
    fields = col("_decoded")
    return _to_events(
        lines.withColumn("_decoded", decoded),
        well_formed=fields.isNotNull(),
        text={name: fields[key] for name, key in JSON_KEYS.items()},
    )


PARSERS = {"csv": parse_csv, "json": parse_json}


def _string_schema(*keys: str) -> StructType:
    return StructType([StructField(key, StringType()) for key in keys])


def _decode_any_json(line: Column) -> Column:
    """Decode ``line`` to a struct of strings, or null if it is not exactly one JSON object.

    ``from_json`` alone cannot distinguish a missing key from a null, or ``5`` from ``"5"``, and it
    ignores trailing text. Each scalar is therefore first rewritten to the tagged string
    ``"<unquoted value>:<string value>"``, with one side left empty. The line is then parsed in an
    array with an end marker, which is the second element only if the line is exactly one value.
    Input keys cannot collide with the marker because they all start with a colon after tagging.
    ``error`` is set if the parser skipped a syntax error inside a value.
    """
    tagged = regexp_replace(line, _JSON_SCALAR_PATTERN, '"$2:$1"')
    wrapped = concat(lit('{"values":['), tagged, lit(',{"end":"."}]}'))
    element_schema = _string_schema(*(f":{key}" for key in JSON_KEYS.values()), "end")
    wrapper_schema = _string_schema("error").add("values", ArrayType(element_schema))
    parsed = from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)

    def extract_fields(document: Column) -> Column:
        values = document["values"]
        is_valid = document["error"].isNull()
        is_single_value = (
            is_valid & (size(values) == 2) & get(values, 1)["end"].isNotNull()
        )
        record = get(values, 0)
        fields = (
            _json_text(record[f":{key}"], _FIELDS[name]).alias(key)
            for name, key in JSON_KEYS.items()
        )
        return when(is_single_value & line.rlike(r"\A\s*+\{"), struct(*fields))

    # Transform a single-element array so the line is parsed once instead of once per field.
    return get(transform(array(parsed), extract_fields), 0)


def _json_text(tagged: Column, dtype: DataType) -> Column:
    """Decode a tagged JSON value to its string form for a field of type ``dtype``."""
    unquoted = substring_index(tagged, ":", 1)
    if dtype == PRICE:
        non_string_value = unquoted
    elif dtype == IntegerType():
        integer_part = (
            to_decimal(unquoted, DecimalType(38, 27)).cast("long").cast("string")
        )
        bool_as_int = when(unquoted == "true", "1").when(unquoted == "false", "0")
        non_string_value = coalesce(
            integer_part, bool_as_int, lit(_WRONG_TYPE_SENTINEL)
        )
    else:
        non_string_value = lit(_WRONG_TYPE_SENTINEL)
    string_value = strip(substr(tagged, lit(2)))
    return when(tagged.startswith(":"), string_value).when(
        tagged.isNotNull(), non_string_value
    )


def _to_events(
    lines: DataFrame, well_formed: Column, text: dict[str, Column]
) -> DataFrame:
    """Cast the decoded fields. For rejected lines, set ``reason`` and null out the event fields."""
    converters = {
        TIME: to_time,
        PRICE: to_price,
        IntegerType(): to_integer,
        StringType(): lambda value: when(value != _WRONG_TYPE_SENTINEL, value),
    }
    typed_df = lines.withColumns(
        {name: converters[dtype](text[name]) for name, dtype in _FIELDS.items()}
    )

    rec_type = col("rec_type")
    reason = (
        when(
            ~well_formed,
            when(strip(col("raw_line")) == "", "blank").otherwise("malformed"),
        )
        .when(rec_type == TRADE.code, _rejection_reason(TRADE.columns, text))
        .when(rec_type == QUOTE.code, _rejection_reason(QUOTE.columns, text))
        .otherwise("unknown_type")
    )
    # The explode blocks predicate pushdown on event columns. A pushed-down filter would duplicate
    # the parsing expressions and generate a method too large for the JVM to compile.
    validated_df = typed_df.withColumn("reason", explode(array(reason))).withColumn(
        "partition", when(col("reason").isNull(), rec_type).otherwise(BAD_LINE)
    )

    def null_if_unused(name: str) -> Column:
        codes = [kind.code for kind in KINDS if name in ("rec_type", *kind.columns)]
        return when(col("partition").isin(codes), col(name))

    return validated_df.withColumns(
        {name: null_if_unused(name) for name in _FIELDS}
    ).drop("_decoded")


def _rejection_reason(
    required_columns: tuple[str, ...], text: dict[str, Column]
) -> Column:
    """Return the rejection reason for a line with a known record type, or null if it is accepted.

    Invalid timestamps and prices do not cause rejection.
    """
    non_nullable_columns = [
        name for name in required_columns if _FIELDS[name] not in (TIME, PRICE)
    ]
    has_missing_field = reduce(or_, (text[name].isNull() for name in required_columns))
    has_bad_value = reduce(or_, (col(name).isNull() for name in non_nullable_columns))
    return when(has_missing_field, "missing_field").when(has_bad_value, "bad_value")

"""Reading fields of JSON request bodies.

A body is parsed once into a VARIANT (null when it is not valid JSON). Each field is
then extracted once into three columns: its JSON type, its numeric value and its text
value. A field keeps its JSON type, so a number sent as text can be told from a
number, a fraction from an integer and a boolean from both. The rule helpers below
work on those extracted columns, so the body is never navigated twice for a field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY = "_body"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
LONG_MAX = 9_223_372_036_854_775_807
INT_MAX = 2_147_483_647

# ISO 8601: a date, or a date and time with T, optional seconds, fraction and offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"

# local@domain.tld, with no spaces and one @.
EMAIL_SHAPE = r"^[^\s@]+@[^\s@.]+(\.[^\s@.]+)+$"


def parse_body(col: str = "body") -> Column:
    """The body as a VARIANT, or null when it is not exactly one JSON value.

    The parser ignores whatever follows a value, so the body is read as the first
    element of an array whose second one marks where it ended.
    """
    whole = f"try_parse_json(concat('[', {col}, ',\"end of body\"]'))"
    return F.expr(f"if(try_variant_get({whole}, '$[1]', 'string') = 'end of body',"
                  f" variant_get({whole}, '$[0]', 'variant'), null)")


def body_is_object(v: str = BODY) -> Column:
    return F.coalesce(F.startswith(F.expr(f"schema_of_variant({v})"), F.lit("OBJECT")), F.lit(False))


def extract_fields(df: DataFrame, fields, v: str = BODY) -> DataFrame:
    """Add, per field, its JSON type (_t_f: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID for null, OBJECT<...>, ARRAY<...>; null when missing), its value
    as a decimal (_n_f) and as text (_s_f)."""
    cols = []
    for f in fields:
        cols += [
            F.expr(f"schema_of_variant(variant_get({v}, '$.{f}'))").alias(f"_t_{f}"),
            F.expr(f"try_variant_get({v}, '$.{f}', 'decimal(38,18)')").alias(f"_n_{f}"),
            F.expr(f"try_variant_get({v}, '$.{f}', 'string')").alias(f"_s_{f}"),
        ]
    return df.select("*", *cols)


def whole_number(type_col: Column, number: Column, low: int, high: int) -> Column:
    """A JSON integer, or a number or numeric text of integer value, within
    [low, high]; null otherwise (fractions, words, booleans, objects, null)."""
    plain = (type_col.isin(*INTEGER_TYPES) | type_col.startswith("DECIMAL") | (type_col == "DOUBLE")
             | (type_col == "FLOAT") | (type_col == "STRING"))
    ok = plain & number.isNotNull() & (number == F.floor(number)) & (number >= low) & (number <= F.lit(high))
    return F.when(ok, number.cast("decimal(38,0)"))


def integer_value(name: str, low: int = -LONG_MAX, high: int = LONG_MAX) -> Column:
    return whole_number(F.col(f"_t_{name}"), F.col(f"_n_{name}"), low, high).cast("long")


def text_value(name: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(F.col(f"_t_{name}") == "STRING", F.col(f"_s_{name}"))


def is_missing_or_null(name: str) -> Column:
    t = F.col(f"_t_{name}")
    return t.isNull() | (t == "VOID")


def instant_value(text: Column) -> Column:
    """An ISO 8601 text read as an instant in UTC, as a timestamp without zone: an
    offset is subtracted and no offset means UTC. The session time zone plays no part.
    Null when the text is not ISO 8601 or names no real date and time."""
    local = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?)", 1)
    offset = F.regexp_extract(text, r"T[0-9:.]+(Z|[+-]\d{2}(:?\d{2})?)$", 1)
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.when(offset.rlike(r"^[+-]"), F.substring(offset, 2, 2).cast("int")).otherwise(F.lit(0))
    minutes = F.coalesce(F.regexp_extract(offset, r"^[+-]\d{2}:?(\d{2})$", 1).try_cast("int"), F.lit(0))
    shift = F.make_dt_interval(F.lit(0), sign * hours, sign * minutes, F.lit(0))
    return F.when(text.rlike(ISO_INSTANT), local.try_cast("timestamp_ntz") - shift)


def path_integer(col: str = "path_id") -> Column:
    """The id in a request path: an integer, spaces around it allowed; else null."""
    trimmed = F.trim(F.col(col))
    return F.when(trimmed.rlike(r"^-?\d{1,18}$"), trimmed.cast("long"))

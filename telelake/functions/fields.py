"""Reading drifting JSON records held as VARIANT columns.

Sensors disagree on key names and value types. A field is read with the
*reading rule*: among its aliases, in priority order, the first value that is
neither JSON null nor the empty string wins; then a lenient cast is applied,
and a failed cast gives NULL without trying the next alias. All helpers build
JVM-side expressions, so the rule runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StringType, StructField, StructType, VariantType

# Characters Python-style ``strip()`` removes and Spark's ``trim`` keeps.
WHITESPACE = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"

NUMERIC_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def path(key: str) -> str:
    """JSON path of one top-level key; keys may contain dots (``id.orig_h``)."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def member(v: Column, key: str) -> Column:
    """The raw VARIANT under ``key``: SQL NULL when absent, variant null when JSON null."""
    return F.try_variant_get(v, path(key), "variant")


def vtype(x: Column) -> Column:
    """JSON type name of a variant value (BIGINT, DECIMAL(..), STRING, OBJECT<..>, VOID...)."""
    return F.schema_of_variant(x)


def number_type(t: Column) -> Column:
    """True for the type names that numbers of a parsed JSON text can have."""
    return t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL")


def is_number(x: Column) -> Column:
    return number_type(vtype(x))


def is_string(x: Column) -> Column:
    return vtype(x) == F.lit("STRING")


def is_bool(x: Column) -> Column:
    return vtype(x) == F.lit("BOOLEAN")


def is_array(x: Column) -> Column:
    return vtype(x).startswith("ARRAY")


def strip(c: Column) -> Column:
    """Trim white space the way Python's ``str.strip`` does for common characters."""
    return F.trim(c, F.lit(WHITESPACE))


def usable(x: Column) -> Column:
    """True when a member is present, not JSON null and not the empty string."""
    return x.isNotNull() & ~F.is_variant_null(x) & ~(is_string(x) & (F.try_variant_get(x, "$", "string") == F.lit("")))


def pick(v: Column, aliases: Sequence[str]) -> Column:
    """First usable value among ``aliases`` as a VARIANT (the alias step of the rule)."""
    members = [member(v, a) for a in aliases]
    if len(members) == 1:
        return F.when(usable(members[0]), members[0])
    return F.coalesce(*[F.when(usable(m), m) for m in members])


def as_long(x: Column) -> Column:
    """Lenient integer: numbers truncate toward zero, booleans give 1/0, text is NULL."""
    return whole_number(x, vtype(x))


def number(x: Column, t: Column) -> Column:
    """The JSON number ``x`` of type ``t`` as a double; other values give NULL.

    Most numbers are read from their text: Spark plans a cast anew for every variant value that it converts.
    """
    return (F.when((t == F.lit("BIGINT")) | t.startswith("DECIMAL"), F.to_json(x).try_cast("double"))
            .when(t == F.lit("DOUBLE"), F.try_variant_get(x, "$", "double")))


def whole_number(x: Column, t: Column) -> Column:
    """The JSON number ``x`` of type ``t`` truncated toward zero; booleans give 1/0, other values NULL."""
    return (F.when(t == F.lit("BIGINT"), F.to_json(x).try_cast("bigint"))
            .when(number_type(t) | (t == F.lit("BOOLEAN")), F.try_variant_get(x, "$", "bigint")))


def as_double(x: Column) -> Column:
    """Lenient float: JSON numbers only."""
    return number(x, vtype(x))


def as_bool(x: Column) -> Column:
    """Lenient boolean: JSON booleans, or the texts true/1/yes and false/0/no in any case."""
    text = F.lower(strip(F.try_variant_get(x, "$", "string")))
    return (F.when(is_bool(x), F.try_variant_get(x, "$", "boolean"))
            .when(is_string(x) & text.isin("true", "1", "yes"), F.lit(True))
            .when(is_string(x) & text.isin("false", "0", "no"), F.lit(False)))


def as_text(x: Column) -> Column:
    """JSON string, stripped; blank or non-string gives NULL."""
    s = strip(F.when(is_string(x), F.try_variant_get(x, "$", "string")))
    return F.when(s != F.lit(""), s)


def raw_text(x: Column) -> Column:
    """JSON string exactly as written; other types give NULL."""
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))


def read_long(v: Column, aliases: Sequence[str]) -> Column:
    return as_long(pick(v, aliases))


def read_double(v: Column, aliases: Sequence[str]) -> Column:
    return as_double(pick(v, aliases))


def read_bool(v: Column, aliases: Sequence[str]) -> Column:
    return as_bool(pick(v, aliases))


def read_text(v: Column, aliases: Sequence[str]) -> Column:
    return as_text(pick(v, aliases))


def json_bool(v: Column, key: str) -> Column:
    """A member that is a real JSON boolean; anything else (text "true" too) is NULL."""
    x = member(v, key)
    return F.when(is_bool(x), F.try_variant_get(x, "$", "boolean"))


def value_as_text(x: Column) -> Column:
    """Any JSON value as text: strings unquoted, other values as compact JSON."""
    return F.when(is_string(x), F.try_variant_get(x, "$", "string")).otherwise(F.to_json(x))


def evaluated_once(df: DataFrame, *columns: Column, keep: Sequence[str] = ("*",)) -> DataFrame:
    """``keep`` with more columns whose expressions run once per row.

    Spark moves a filter on a computed column below its projection and repeats the expression there, once for each
    mention. It doesn't move filters below a generator on that generator's columns, so a costly parse stays a single one.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that it mentions often and that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


# --- staged reading ----------------------------------------------------------------------
#
# Reading many fields in one projection repeats the alias and type tests inside
# every cast, which makes generated code large and slow to compile. The staged
# reader picks each field's value once, tags its JSON type once, and casts in a
# third projection; Spark keeps the stages apart because their expressions are
# referenced more than once.

def _cast(kind: str, x: Column, t: Column) -> Column:
    if kind == "long":
        return whole_number(x, t)
    if kind == "double":
        return number(x, t)
    if kind == "bool":
        text = F.lower(strip(F.try_variant_get(x, "$", "string")))
        return (F.when(t == F.lit("BOOLEAN"), F.try_variant_get(x, "$", "boolean"))
                .when((t == F.lit("STRING")) & text.isin("true", "1", "yes"), F.lit(True))
                .when((t == F.lit("STRING")) & text.isin("false", "0", "no"), F.lit(False)))
    if kind == "jbool":
        return F.when(t == F.lit("BOOLEAN"), F.try_variant_get(x, "$", "boolean"))
    if kind == "text":
        s = strip(F.when(t == F.lit("STRING"), F.try_variant_get(x, "$", "string")))
        return F.when(s != F.lit(""), s)
    if kind == "raw":
        return F.when(t == F.lit("STRING"), F.try_variant_get(x, "$", "string"))
    if kind == "variant":
        return x
    raise ValueError(f"unknown field kind {kind!r}")


FIELDS_AT_ONCE = 5


def read_fields(df, line: str, spec: dict[str, tuple[str, list[str] | str]], keep: list[str]):
    """Typed columns read from the JSON text column ``line``.

    ``spec`` maps an output name to ``(kind, aliases)``: a list of aliases uses
    the reading rule (first usable alias); a single key string reads that key
    as it is (present, even when JSON null). Kinds: long, double, bool, jbool
    (JSON booleans only), text (stripped, blank is NULL), raw (string as
    written), variant, seconds (first present time key, in seconds) and
    time_key (that key's name). ``keep`` columns pass through.

    Only the keys the spec names are extracted, each as a VARIANT, in one
    parse of the line (``from_json`` into a struct); absent keys are SQL NULL
    and JSON nulls are variant nulls, so the reading rule stays exact.
    """
    from telelake.functions.times import TIME_KEY_NAMES, time_divisor

    keys: set[str] = set()
    for kind, aliases in spec.values():
        if kind in ("seconds", "time_key"):
            keys |= set(TIME_KEY_NAMES)
        elif isinstance(aliases, str):
            keys.add(aliases)
        else:
            keys |= set(aliases)
    schema = StructType([StructField(k, VariantType()) for k in sorted(keys)])
    stage0 = evaluated_once(df, F.from_json(F.col(line), schema).alias("__rec"), keep=keep)
    rec = F.col("__rec")

    def get(key: str) -> Column:
        return rec.getField(key)

    picked = []
    for name, (kind, aliases) in spec.items():
        if kind in ("seconds", "time_key"):
            value = F.coalesce(*[get(k) for k in TIME_KEY_NAMES])
            key = F.coalesce(*[F.when(get(k).isNotNull(), F.lit(k)) for k in TIME_KEY_NAMES])
            picked.append(key.alias(f"__k_{name}"))
        elif isinstance(aliases, str):
            value = get(aliases)
        else:
            members = [get(a) for a in aliases]
            value = (F.when(usable(members[0]), members[0]) if len(members) == 1
                     else F.coalesce(*[F.when(usable(m), m) for m in members]))
        picked.append(value.alias(f"__v_{name}"))
    stage1 = stage0.select(*keep, *picked)
    stage2 = stage1.select("*", *[vtype(F.col(f"__v_{n}")).alias(f"__t_{n}") for n in spec])
    outputs = []
    for n, (k, _) in spec.items():
        x, t = F.col(f"__v_{n}"), F.col(f"__t_{n}")
        if k == "seconds":
            outputs.append((_cast("double", x, t) / time_divisor(F.col(f"__k_{n}"))).alias(n))
        elif k == "time_key":
            outputs.append(F.col(f"__k_{n}").alias(n))
        else:
            outputs.append(_cast(k, x, t).alias(n))
    # Filters on the typed fields follow in most jobs; they must not repeat the casts. A few fields at a time: Java
    # doesn't compile methods of more than 8,000 bytes, and interprets one that casts many fields for every row.
    names, typed = list(spec), stage2
    for start in range(0, len(names), FIELDS_AT_ONCE):
        end = start + FIELDS_AT_ONCE
        later = [c for c in typed.columns if c.startswith("__") and c[4:] in names[end:]]
        typed = evaluated_once(typed, *outputs[start:end], keep=[*keep, *names[:start], *later])
    return typed


# --- plain records -------------------------------------------------------------------------
#
# Nearly all records hold each key in the type of its field. The JSON reader gives such values at once, without a VARIANT
# and a cast for each, and tells when a value has another type. Those records are read by the rule, value by value.

Spec = dict[str, tuple[str, list[str] | str]]
PLAIN_TYPES = {"long": LongType(), "double": DoubleType(), "bool": BooleanType(), "jbool": BooleanType(), "text": StringType(), "raw": StringType()}
MISFIT = "a value of another type"


def _keys(kind: str, aliases: list[str] | str) -> list[str]:
    """The JSON keys that a field of a spec is read from."""
    from telelake.functions.times import TIME_KEY_NAMES

    if kind in ("seconds", "time_key"):
        return TIME_KEY_NAMES
    return [aliases] if isinstance(aliases, str) else aliases


def typed_record(line: Column, spec: Spec) -> Column:
    """The keys of ``spec`` as a struct of their fields' types, for :func:`is_plain`; keys of other kinds are VARIANTs."""
    types: dict[str, DataType] = {}
    for kind, aliases in spec.values():
        for key in _keys(kind, aliases):
            wanted = PLAIN_TYPES.get(kind, VariantType())
            if types.setdefault(key, wanted) != wanted:
                raise ValueError(f"fields of two types are read from {key!r}")
    schema = StructType([StructField(k, types[k]) for k in sorted(types)] + [StructField(MISFIT, StringType())])
    return F.from_json(line, schema, {"columnNameOfCorruptRecord": MISFIT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


# How the reader writes numbers, booleans and arrays that stand where a text is expected.
MAYBE_TEXT = r"""(?m)^(?:["\[]|(?:-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false)$)"""


def is_plain(line: Column, record: Column, spec: Spec) -> Column:
    """True for a line that is surely one JSON object, and whose :func:`typed_record` surely holds its values.

    An object whose first closing brace ends the line has nothing after it.
    """
    texts = sorted({key for kind, aliases in spec.values() if kind in ("text", "raw") for key in _keys(kind, aliases)})
    known = ~F.concat_ws("\n", *[record.getField(key) for key in texts]).rlike(MAYBE_TEXT) if texts else F.lit(True)
    return line.startswith("{") & (F.instr(line, "}") == F.char_length(line)) & record.getField(MISFIT).isNull() & known


def _read(get: Callable[[str], Column], kind: str, aliases: list[str] | str) -> Column:
    """A field by the reading rule; ``get`` gives a key's VARIANT."""
    from telelake.functions.times import time_divisor

    keys = _keys(kind, aliases)
    first = F.coalesce(*[F.when(get(k).isNotNull(), F.lit(k)) for k in keys])
    if kind == "time_key":
        return first
    if kind == "seconds":
        # Only numbers are written as text that is a number.
        return F.to_json(F.coalesce(*[get(k) for k in keys])).try_cast("double") / time_divisor(first)
    value = get(aliases) if isinstance(aliases, str) else F.coalesce(*[bound(get(k), lambda x: F.when(usable(x), x)) for k in keys])
    return value if kind == "variant" else bound(value, lambda x: bound(vtype(x), lambda t: _cast(kind, x, t)))


def plain_fields(record: Column, spec: Spec) -> Column:
    """The fields of ``spec`` as a struct, from a :func:`typed_record` that holds all values."""
    def read(kind: str, aliases: list[str] | str) -> Column:
        values = [record.getField(k) for k in _keys(kind, aliases)]
        if kind == "variant" and not isinstance(aliases, str):
            return F.coalesce(*[F.when(usable(v), v) for v in values])
        if kind not in PLAIN_TYPES:
            return _read(record.getField, kind, aliases)
        if kind in ("text", "raw") and not isinstance(aliases, str):
            values = [F.nullif(v, F.lit("")) for v in values]
        return F.nullif(strip(F.coalesce(*values)), F.lit("")) if kind == "text" else F.coalesce(*values)

    return F.struct(*[read(*field).alias(name) for name, field in spec.items()])


def fields_by_rule(record: Column, spec: Spec) -> Column:
    """The fields of ``spec`` as a struct, from a record held as a VARIANT."""
    return bound(F.try_variant_get(record, "$", "map<string,variant>"), lambda values: F.struct(
        *[_read(lambda key: F.try_element_at(values, F.lit(key)), *field).alias(name) for name, field in spec.items()]))

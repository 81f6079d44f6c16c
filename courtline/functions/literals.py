"""Decoding of lists written as JSON or as Python literals.

The feed lands each fixture's statistics as the text of a list of objects.
Most of it is Python-literal text (single quotes, ``None``, ``True``,
``False``); some is JSON.  Decoding runs on the JVM:

1. ``None``/``True``/``False`` outside quoted strings are rewritten to their
   JSON spelling with a quote-aware regular expression (the ``\\G`` anchor
   walks the text string by string, so quoted words are never touched);
2. ``from_json`` with schema ``array<string>`` and single quotes allowed
   parses the list, keeping each element as its compact JSON text, so
   objects and non-object elements keep their positions.

Texts the JVM cannot read but Python can (rare literal forms such as
tuples or ``\\x`` escapes) go through an Arrow-batched pandas UDF over
``ast.literal_eval``; it only receives those texts, all other rows send a
null, so the Python side does almost no work.
"""

from __future__ import annotations

import ast
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from courtline.functions.text import col_of

# Spark JSON options that accept Python-style quoting.
LITERAL_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
}

_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""


def _word_outside_quotes(word: str) -> str:
    """Pattern matching ``word`` as a bare token, with everything before it (since the last match) in group 1."""
    head, tail = word[0], word[1:]
    return rf"""\G((?:{_QUOTED}|[^'"{head}]++|{head}(?!{tail}\b))*+){word}\b"""


_PY_WORDS = (("None", "null"), ("True", "true"), ("False", "false"))


def python_words_to_json(c: str | Column) -> Column:
    """Rewrite bare ``None``, ``True`` and ``False`` to ``null``, ``true`` and ``false``.

    Each word is looked for in the original text: looking in the rewritten
    text would work out every earlier rewriting twice.
    """
    text = out = col_of(c)
    for word, json_word in _PY_WORDS:
        out = F.when(
            text.contains(word), F.regexp_replace(out, _word_outside_quotes(word), f"$1{json_word}")
        ).otherwise(out)
    return out


def _trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(" \t\r\n"))


def _from_whole_text(c: Column, schema: str) -> Column:
    """``from_json`` that gives null if anything follows the value.

    Inside an object the parser reads to the end, and inside a list there
    no further field can follow, only a further element, which is counted.
    """
    read = F.from_json(F.concat(F.lit('{"v":['), c, F.lit("]}")), f"v array<{schema}>", LITERAL_JSON_OPTIONS).getField("v")
    # Bound to a variable, so that the text is parsed once.
    return F.get(F.transform(F.array(read), lambda v: F.when(F.size(v) == 1, F.get(v, F.lit(0)))), F.lit(0))


def _looks_like_list(c: Column) -> Column:
    t = _trimmed(c)
    return t.startswith("[") & t.endswith("]")


_FALLBACK_TYPE = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("elements", T.ArrayType(T.StringType()))]
)


@pandas_udf(_FALLBACK_TYPE)
def _literal_eval_list(texts: pd.Series) -> pd.DataFrame:
    """Python reading of texts the JVM parser rejected: kind is list, not_list or unparseable."""
    kinds, elements = [], []
    for text in texts:
        if text is None:
            kinds.append(None)
            elements.append(None)
            continue
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            kinds.append("unparseable")
            elements.append(None)
            continue
        if not isinstance(value, list):
            kinds.append("not_list")
            elements.append(None)
            continue
        kinds.append("list")
        elements.append([_element_json(v) for v in value])
    return pd.DataFrame({"kind": kinds, "elements": elements})


def _element_json(value) -> str:
    if isinstance(value, dict):
        return json.dumps({str(k): _plain(v) for k, v in value.items()}, ensure_ascii=False, separators=(",", ":"))
    return json.dumps(_plain(value), ensure_ascii=False, separators=(",", ":"))


def _plain(value):
    if value is None or isinstance(value, (bool, int, float, str)):
        return value
    if isinstance(value, dict):
        return {str(k): _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    return str(value)


# Ship this module's Python code with the job, so executors need not have the
# package installed for the fallback reader.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_list_jvm(c: str | Column) -> Column:
    """JVM-only reading of list text as ``array<string>``; null when the text is not a readable list."""
    c = col_of(c)
    return F.when(_looks_like_list(c), _from_whole_text(python_words_to_json(c), "array<string>"))


def with_decoded_list(df: DataFrame, text: str, out: str, python_fallback: bool = True) -> DataFrame:
    """Add ``out``: the decoded ``array<string>`` of column ``text`` (element JSON texts), null when not a list.

    The JVM reading is computed once in its own projection; with
    ``python_fallback`` the texts it rejects that still look like a list are
    read by ``ast.literal_eval`` in an Arrow-batched UDF that receives only
    those texts.  A column ``<out>_kind`` tells list, not_list and
    unparseable apart for texts the JVM rejected (null when it read them).
    """
    jvm = df.withColumn(out, decode_list_jvm(text))
    if not python_fallback:
        return jvm.withColumn(f"{out}_kind", F.lit(None).cast("string"))
    rejected = F.col(out).isNull() & F.col(text).isNotNull() & (_trimmed(F.col(text)) != "")
    read = jvm.withColumn("_py", _literal_eval_list(F.when(rejected, F.col(text))))
    return read.withColumn(out, F.coalesce(F.col(out), F.col("_py").getField("elements"))).withColumn(
        f"{out}_kind", F.col("_py").getField("kind")
    ).drop("_py")


def with_decoded_objects(
    df: DataFrame, text: str, out: str, object_schema: str, python_fallback: bool = True
) -> DataFrame:
    """Add ``out``: ``array<object_schema>`` for list text, one element per list element.

    Elements that are not objects (numbers, text, null) are null, so they
    keep their position.  Fast path: one ``from_json`` of the whole list
    straight into ``array<object_schema>`` (a single parser pass, no
    per-element work).  It yields null when the list holds a non-object
    element; only those lists take the per-element path (elements as JSON
    text, objects parsed one by one), and only texts the JVM cannot read at
    all go to Python.  Each stage is its own projection, so no decoding
    runs twice.
    """
    rewritten = python_words_to_json(F.col(text))
    fast = df.withColumn(
        "_fast",
        F.when(_looks_like_list(F.col(text)), _from_whole_text(rewritten, f"array<{object_schema}>")),
    )
    slow = with_decoded_list(
        fast.withColumn("_slow_text", F.when(F.col("_fast").isNull(), F.col(text))), "_slow_text", "_elements", python_fallback
    )
    slow_entries = F.transform(
        "_elements",
        lambda e: F.when(e.startswith("{"), F.from_json(e, object_schema, LITERAL_JSON_OPTIONS)),
    )
    return slow.withColumn(out, F.coalesce(F.col("_fast"), slow_entries)).drop(
        "_fast", "_slow_text", "_elements", "_elements_kind"
    )


def failure_kind(text: Column, decoded: Column, python_kind: Column) -> Column:
    """Why present, non-blank, non-``[]`` list text yields no entries, or null when it yields some.

    ``not_list``: the text decodes to a value that is not a list; ``no_objects``:
    a list without object elements; ``unparseable``: anything else.
    """
    t = _trimmed(text)
    has_object = F.exists(decoded, lambda e: e.startswith("{"))
    jvm_object = F.from_json(python_words_to_json(text), "map<string,string>", LITERAL_JSON_OPTIONS)
    scalar = t.rlike(r"""^([+-]?[0-9][0-9_.eE+-]*|'[^'\\]*'|"[^"\\]*"|None|True|False)\z""")
    not_list = (
        (t.startswith("{") & t.endswith("}") & jvm_object.isNotNull()) | scalar | (python_kind == "not_list")
    )
    present = text.isNotNull() & (t != "") & (t != "[]")
    return (
        F.when(~present, None)
        .when(decoded.isNotNull() & has_object, None)
        .when(decoded.isNotNull(), "no_objects")
        .when(not_list, "not_list")
        .otherwise("unparseable")
    )

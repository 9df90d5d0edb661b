"""The payment feed: JSON Lines files, one attempt per line, no header.

Keys bind by exact name to the fixed nested payment schema (never inferred).
``from_json`` keeps the fields that parse when another field has the wrong
JSON type, so a bad value costs only its own field; a line that is not exactly
one valid JSON object gives a row of NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderpay.functions.parsing import (
    evaluated_once,
    money_from_number,
    parse_timestamp_text,
    without_trailing_cr,
)
from orderpay.schemas import PAYMENT_COLUMNS
from orderpay.sources.landed import dated_files_only, read_landed_files, unnumbered_lines
from orderpay.sources.orders_feed import fail_on_reason

TOP_KEYS = PAYMENT_COLUMNS
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
CHECKSUM = "\uffff"  # a key that no line has
NUMBER_MARK = "\uffff"
TEXT_KEYS = ("id_pedido", "forma_pagamento")
NO_STRING = r'"\s*:\s*[-0-9\[{]'  # behind a key: its value is a number, an array or an object
# Reasons for which a line loses data; a key that isn't read loses none.
LOSING = ("malformed", "bad_type")


def _wire_schema(fraud_flag_key: str, fraud_score_key: str) -> str:
    """Schema of a payment line as it travels: amounts as JSON numbers, time as text."""
    return (
        "id_pedido STRING, forma_pagamento STRING, valor_pagamento DOUBLE, status BOOLEAN, "
        "data_processamento STRING, "
        f"avaliacao_fraude STRUCT<`{fraud_flag_key}`: BOOLEAN, `{fraud_score_key}`: DOUBLE>"
    )


def payment_data_lines(lines: DataFrame) -> DataFrame:
    """Lines not empty once a trailing CR is removed, with that text in ``_text``."""
    return lines.withColumn("_text", without_trailing_cr(F.col("line"))).where(F.col("_text") != "")


def _one_object(text: Column, schema: str) -> Column:
    """The text as one JSON object under ``schema``, NULL if it isn't exactly one.

    The parser stops after the first value of a text. As the first element of
    an array that ends with a checksum of the line, it shows whether it is one
    value: a line can't hold its own checksum.
    """
    checksum = F.hex(F.xxhash64(text))
    array = F.concat(F.lit("["), text, F.lit(f',{{"{CHECKSUM}":"'), checksum, F.lit('"}]'))
    parsed = F.from_json(array, f"ARRAY<STRUCT<{schema}, `{CHECKSUM}`: STRING>>", STRICT_JSON)
    return F.transform(F.array(parsed), lambda a: F.when((F.size(a) == 2) & (a[1][CHECKSUM] == checksum), a[0]))[0]


def _with_quoted_numbers(text: Column) -> Column:
    """The JSON text with every number as a marked string, so that the parser keeps its digits."""
    # Control characters, which JSON text may not hold, stand for escaped backslashes and quotes meanwhile.
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\u0001")), F.lit('\\"'), F.lit("\u0002"))
    pieces = F.transform(
        F.split(plain, '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.regexp_replace(piece, "-?[0-9][0-9.eE+-]*", f'"{NUMBER_MARK}$0"')).otherwise(piece),
    )
    joined = F.array_join(pieces, '"')
    return F.replace(F.replace(joined, F.lit("\u0002"), F.lit('\\"')), F.lit("\u0001"), F.lit("\\\\"))


def _with_exact_texts(parsed: Column, text: Column) -> Column:
    """``parsed`` with values that aren't strings as they stand in ``text``, where the schema asks for text.

    The parser reads numbers before it writes them as text, so 1.10 would
    become 1.1, and long ids would become equal. Only lines in which an id or
    a method may be something else than a string are looked at again.
    """
    doubtful = F.contains(text, F.lit("\\"))  # an escape may hide such a key
    for key in TEXT_KEYS:
        doubtful = doubtful | text.rlike(f'"{key}{NO_STRING}')
    again = F.when(doubtful, F.from_json(_with_quoted_numbers(text), ", ".join(f"{k} STRING" for k in TEXT_KEYS), STRICT_JSON))

    def exact(pair: Column) -> Column:
        fields = {k: F.regexp_replace(pair["again"][k], f'"{NUMBER_MARK}([^"]*)"|{NUMBER_MARK}', "$1") for k in TEXT_KEYS}
        changed = pair["parsed"]
        for key, value in fields.items():
            changed = changed.withField(key, value)
        return F.when(pair["parsed"].isNull() | pair["again"].isNull(), pair["parsed"]).otherwise(changed)

    return F.transform(F.array(F.struct(parsed.alias("parsed"), again.alias("again"))), exact)[0]


def parsed_line(text: Column, fraud_flag_key: str, fraud_score_key: str) -> Column:
    """The line under the wire schema, NULL if it isn't exactly one JSON object."""
    return _with_exact_texts(_one_object(text, _wire_schema(fraud_flag_key, fraud_score_key)), text)


def with_parsed_json(data: DataFrame, fraud_flag_key: str = "status_fraude",
                     fraud_score_key: str = "score_fraude") -> DataFrame:
    """Add ``_json``, the line parsed once under the wire schema.

    Kept as its own column so the parse runs once per line, however many
    fields are taken from it (Spark does not inline an expensive expression
    into several references).
    """
    return data.withColumn("_json", parsed_line(F.col("_text"), fraud_flag_key, fraud_score_key))


def typed_payment_columns(fraud_flag_key: str = "status_fraude", fraud_score_key: str = "score_fraude") -> list:
    """Typed payment columns taken from ``_json`` (see :func:`with_parsed_json`)."""
    j = F.col("_json")
    fraud = j.getField("avaliacao_fraude")
    assessment = F.when(
        fraud.isNotNull(),
        F.struct(
            fraud.getField(fraud_flag_key).alias("status_fraude"),
            fraud.getField(fraud_score_key).alias("score_fraude"),
        ),
    )
    return [
        j.getField("id_pedido").alias("id_pedido"),
        j.getField("forma_pagamento").alias("forma_pagamento"),
        money_from_number(j.getField("valor_pagamento")).alias("valor_pagamento"),
        j.getField("status").alias("status"),
        parse_timestamp_text(j.getField("data_processamento")).alias("data_processamento"),
        assessment.alias("avaliacao_fraude"),
    ]


def parse_payment_lines(
    lines: DataFrame,
    fraud_flag_key: str = "status_fraude",
    fraud_score_key: str = "score_fraude",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Typed payments from landed payment lines, one row per non-empty line, repeats kept.

    ``fraud_flag_key`` and ``fraud_score_key`` name the keys inside
    ``avaliacao_fraude`` that carry the flag and the score (the documentation
    calls the flag ``fraude``); the output always uses the schema's names.
    """
    parsed = with_parsed_json(payment_data_lines(lines), fraud_flag_key, fraud_score_key)
    return parsed.select(*keep, *typed_payment_columns(fraud_flag_key, fraud_score_key))


def payment_line_problems(lines: DataFrame, fraud_flag_key: str = "status_fraude",
                          fraud_score_key: str = "score_fraude") -> DataFrame:
    """Every data line with its typed columns and ``reason``: NULL when the line is good.

    The first reason that applies wins: ``malformed`` (not one JSON object),
    ``bad_type`` (a schema key whose value the parser turns into NULL although
    it is not JSON null), ``unknown_key`` (a key outside the schema at the top
    level or inside ``avaliacao_fraude``, where the given names of flag and
    score are the schema). Missing keys are not errors.
    """
    known_fraud_keys = (fraud_flag_key, fraud_score_key)
    text_schema = ", ".join(f"`{k}` STRING" for k in TOP_KEYS)
    fraud_text_schema = ", ".join(f"`{k}` STRING" for k in known_fraud_keys)
    parsed = evaluated_once(
        payment_data_lines(lines),
        parsed_line(F.col("_text"), *known_fraud_keys).alias("_json"),
        F.from_json(F.col("_text"), text_schema).alias("_raw"),
        F.json_object_keys(F.col("_text")).alias("_keys"),
    )
    data = parsed.select("*", *typed_payment_columns(*known_fraud_keys)).withColumn(
        "_raw_fraud", F.from_json(F.col("_raw").getField("avaliacao_fraude"), fraud_text_schema)
    )
    raw = F.col("_raw")
    raw_fraud_text = raw.getField("avaliacao_fraude")
    raw_fraud = F.col("_raw_fraud")
    keys = F.col("_keys")
    fraud_keys = F.json_object_keys(raw_fraud_text)
    typed_fraud = F.col("avaliacao_fraude")

    def lost(raw_value, typed_value):
        return raw_value.isNotNull() & typed_value.isNull()

    bad_type = (
        lost(raw.getField("id_pedido"), F.col("id_pedido"))
        | lost(raw.getField("forma_pagamento"), F.col("forma_pagamento"))
        | lost(raw.getField("valor_pagamento"), F.col("valor_pagamento"))
        | lost(raw.getField("status"), F.col("status"))
        | lost(raw.getField("data_processamento"), F.col("data_processamento"))
        | lost(raw_fraud_text, typed_fraud)
        | (
            typed_fraud.isNotNull()
            & (
                lost(raw_fraud.getField(fraud_flag_key), typed_fraud.getField("status_fraude"))
                | lost(raw_fraud.getField(fraud_score_key), typed_fraud.getField("score_fraude"))
            )
        )
    )
    top_allowed = F.array(*[F.lit(k) for k in TOP_KEYS])
    fraud_allowed = F.array(*[F.lit(k) for k in known_fraud_keys])
    unknown = (F.size(F.array_except(keys, top_allowed)) > 0) | (
        typed_fraud.isNotNull()
        & F.coalesce(F.size(F.array_except(fraud_keys, fraud_allowed)) > 0, F.lit(False))
    )
    reason = (
        F.when(F.col("_json").isNull(), F.lit("malformed"))
        .when(bad_type, F.lit("bad_type"))
        .when(unknown, F.lit("unknown_key"))
    )
    return data.withColumn("reason", reason).drop("_text", "_json", "_raw", "_raw_fraud", "_keys")


def split_payment_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good lines as typed payments, and bad lines as ``file_path, line_number, line, reason``."""
    judged = payment_line_problems(lines)
    good = judged.where(F.col("reason").isNull()).select(*PAYMENT_COLUMNS)
    bad = judged.where(F.col("reason").isNotNull()).select("file_path", "line_number", "line", "reason")
    return good, bad


def read_payments(
    spark,
    path: str,
    fraud_flag_key: str = "status_fraude",
    fraud_score_key: str = "score_fraude",
    mode: str = "PERMISSIVE",
    dated_only: bool = False,
    recursive: bool = True,
    whole_files: bool = True,
) -> DataFrame:
    """Typed payments from every payment file under ``path`` (gzip or plain).

    ``mode`` says what happens to a line that does not fit the schema:
    ``PERMISSIVE`` keeps it (NULL fields, or all NULL when it is not JSON),
    ``DROPMALFORMED`` drops it, ``FAILFAST`` fails the query. A key that isn't
    read never makes a line unfit.
    Lines are read one by one; only ``FAILFAST`` numbers them, to name the bad
    one, and holds whole files in memory unless ``whole_files`` is False. A
    missing path raises before any job runs.
    """
    if mode == "FAILFAST":
        lines = read_landed_files(spark, path, recursive=recursive, whole_files=whole_files)
    else:
        lines = unnumbered_lines(spark.read, path, recursive)
    if dated_only:
        lines = dated_files_only(lines, "pagamentos")
    if mode == "PERMISSIVE":
        return parse_payment_lines(lines, fraud_flag_key, fraud_score_key)
    return parse_in_mode(lines, mode, fraud_flag_key, fraud_score_key)


def parse_in_mode(lines: DataFrame, mode: str, fraud_flag_key: str = "status_fraude",
                  fraud_score_key: str = "score_fraude") -> DataFrame:
    """Typed payments of the lines that fit; others are dropped or fail the query (see :func:`read_payments`)."""
    judged = payment_line_problems(lines, fraud_flag_key, fraud_score_key)
    judged = judged.withColumn("reason", F.when(F.col("reason").isin(*LOSING), F.col("reason")))
    if mode == "DROPMALFORMED":
        return judged.where(F.col("reason").isNull()).select(*PAYMENT_COLUMNS)
    if mode == "FAILFAST":
        return judged.where(fail_on_reason()).select(*PAYMENT_COLUMNS)
    raise ValueError(f"unknown mode {mode}")

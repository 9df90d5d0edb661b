"""Feed lines that only look right. All lines are made up for the tests, deliberately broken ones included."""

import pytest
from pyspark.sql import functions as F

from orderpay.functions.parsing import split_outside_quotes
from orderpay.sources import payments_feed
from tests.feed_rules import split_fields

NOT_ONE_OBJECT = [
    '{"id_pedido":"a","status":false} xyz', '{"id_pedido":"a"}{"id_pedido":"b"}', '{"id_pedido":"a"},{"id_pedido":"b"}',
    "{'id_pedido':'a'}", '{"id_pedido":"a","valor_pagamento":NaN}', '{"id_pedido":"a"', "[1]", "5", "null",
    '{"id_pedido":"a","valor_pagamento":1}, null ] x', '{"id_pedido":"a"}, null',
]
# A value of id_pedido as it stands in a line, and the text that it gives.
ID_VALUES = [
    ("1.10", "1.10"), ("12345678901234567890.55", "12345678901234567890.55"), ("1E5", "1E5"), ("-0", "-0"), ("7", "7"), ("true", "true"),
    ('{"a": 1.10, "b": "2.20 and \\"3\\""}', '{"a":1.10,"b":"2.20 and \\"3\\""}'), ("[1.50, null]", "[1.50,null]"), ("null", None),
    ('"1.10"', "1.10"), ('"a\\\\"', "a\\"), ('"a\\"1: 2"', 'a"1: 2'), ('"\\u00e9 1"', "\u00e9 1"), ('""', ""),
]


def _lines(spark, texts):
    return spark.createDataFrame([("p.json", n, t) for n, t in enumerate(texts)], "file_path string, line_number bigint, line string")


@pytest.mark.parametrize("text", NOT_ONE_OBJECT)
def test_line_that_is_not_one_valid_object_is_malformed(spark, text):
    lines = _lines(spark, [text])
    assert set(payments_feed.parse_payment_lines(lines).first()) == {None}
    assert payments_feed.payment_line_problems(lines).first().reason == "malformed"
    assert payments_feed.parse_in_mode(lines, "DROPMALFORMED").count() == 0
    with pytest.raises(Exception, match="malformed"):
        payments_feed.parse_in_mode(lines, "FAILFAST").collect()


def test_ids_that_are_no_strings_keep_their_text(spark):
    lines = _lines(spark, [f'{{"x":"id_pedido\\\\","id_pedido": {value},"valor_pagamento":1.10}}' for value, _ in ID_VALUES])
    got = payments_feed.parse_payment_lines(lines, keep=("line_number",)).orderBy("line_number").collect()
    assert [r.id_pedido for r in got] == [text for _, text in ID_VALUES]
    assert {str(r.valor_pagamento) for r in got} == {"1.10"}


def test_text_is_no_number(spark):
    lines = _lines(spark, ['{"id_pedido":"a","avaliacao_fraude":{"score_fraude":"NaN"}}'])
    assert payments_feed.parse_payment_lines(lines).first().avaliacao_fraude.score_fraude is None
    assert payments_feed.payment_line_problems(lines).first().reason == "bad_type"


def test_dropping_malformed_lines_follows_the_fraud_key(spark):
    lines = _lines(spark, [
        '{"id_pedido":"kept","avaliacao_fraude":{"fraude":true,"status_fraude":"any"},"parcelas":"x"}',
        '{"id_pedido":"dropped","avaliacao_fraude":{"fraude":"true"}}',
    ])
    got = payments_feed.parse_in_mode(lines, "DROPMALFORMED", fraud_flag_key="fraude").collect()
    assert [(r.id_pedido, r.avaliacao_fraude.status_fraude) for r in got] == [("kept", True)]
    reasons = [r.reason for r in payments_feed.payment_line_problems(lines, "fraude").orderBy("line_number").collect()]
    assert reasons == ["unknown_key", "bad_type"]


@pytest.mark.parametrize("text", ['a;Monitor 24";100.00;2', 'a;"x;y";b', '";";', '""', 'a"b;c"d;e', '"' * 3 + ";"])
def test_unbalanced_quotes_split_like_the_plain_rule(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(split_outside_quotes(F.col("t"))).first()[0]
    assert got == split_fields(text)


def test_very_many_quotes_in_one_line(spark):
    df = spark.range(1).select(F.concat(F.repeat(F.lit('"a;"'), 50_000), F.lit(";b")).alias("t"))
    fields = df.select(split_outside_quotes(F.col("t"))).first()[0]
    assert [len(f) for f in fields] == [100_000, 1]

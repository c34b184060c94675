"""Tests that compare column expressions with Python's string and byte handling."""

import math
import struct

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tests.compare import collect_rows
from tests.tables import EDGE_CASE_BYTES, create_df
from webindex import schemas
from webindex.functions import codecs, links, text, urls

EDGE_DOUBLES = [0.0, -0.0, 0.85, math.inf, -math.inf, math.nextafter(math.inf, 0)] + [
    math.nextafter(2.0**exponent, towards)
    for exponent in range(-1074, 1024)
    for towards in (0, 2.0**exponent, math.inf)
]

fast_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, values, data_type=schemas.STRING):
    df = create_df(
        spark, [(value,) for value in values], schemas.build_schema(value=data_type)
    )
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


@fast_settings
@given(st.lists(st.floats(allow_nan=False), min_size=50))
@example(EDGE_DOUBLES)
def test_double_codec_round_trip_is_bit_exact(spark, numbers):
    packed = [struct.pack(">d", number) for number in numbers]
    assert evaluate(spark, codecs.encode_double, numbers, schemas.DOUBLE) == packed
    decoded = evaluate(spark, codecs.decode_double, packed, BinaryType())
    assert [struct.pack(">d", number) for number in decoded] == packed


@fast_settings
@given(st.lists(st.integers(-(2**31), 2**31 - 1), min_size=50))
@example([0, 2, -1, 2**31 - 1, -(2**31)])
def test_int_codec_is_signed_and_big_endian(spark, numbers):
    packed = [struct.pack(">i", number) for number in numbers]
    assert evaluate(spark, codecs.encode_int, numbers, schemas.INT) == packed
    assert evaluate(spark, codecs.decode_int, packed, BinaryType()) == numbers


@fast_settings
@given(st.lists(st.binary(max_size=8), min_size=50))
@example(EDGE_CASE_BYTES)
def test_decode_text_replaces_invalid_utf8_as_unicode_recommends(spark, values):
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, codecs.decode_text, values, BinaryType()) == expected


@pytest.mark.parametrize("decode", [codecs.decode_int, codecs.decode_double])
def test_numeric_decoders_return_null_for_invalid_byte_length(spark, decode):
    assert (
        evaluate(spark, decode, [None, b"", bytes(5), bytes(9)], BinaryType())
        == [None] * 4
    )


def test_double_codec_preserves_null_and_nan(spark):
    encoded = evaluate(spark, codecs.encode_double, [None, math.nan], schemas.DOUBLE)
    decoded_null, decoded_nan = evaluate(
        spark, codecs.decode_double, encoded, BinaryType()
    )
    assert encoded[0] is None and decoded_null is None and math.isnan(decoded_nan)


def test_payload_ranks_have_six_decimals_and_no_exponent(spark):
    expected = {
        0.0: "0.000000##x",
        1e-4: "0.000100##x",
        0.1535625: "0.153563##x",
        0.9999996: "1.000000##x",
        12345678.5: "12345678.500000##x",
        1e15: "1000000000000000.000000##x",
    }
    actual = evaluate(
        spark,
        lambda rank: codecs.posting_payload(rank, F.lit("x")),
        expected,
        schemas.DOUBLE,
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.trim_keyword,
            {"\x00\t a  b\r\n": "a  b", "\xa0a　": "\xa0a　", None: None},
        ),
        (text.normal_anchor, {" ЖУК ": "жук", "\t": None, None: None}),
        (text.terms, {"Red_fox 2½ ٣": ["red", "fox", "2", "٣"], "🙂": [], None: []}),
        (
            urls.host_of,
            {
                "HTTP://A.test:80/x": "a.test",
                "a://b?c://d": "b",
                "file:///x": None,
                "#top": None,
            },
        ),
        (
            urls.address_of,
            {
                "HTTPS://A.test:80/Path//#x": "a.test:80/Path",
                "http://A.test?Q": "a.test?Q",
                "file:///x": "/x",
                "file:///": None,
                "#a://b": None,
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate(spark, function, cases) == list(cases.values())


def test_term_positions_handles_very_long_text(spark):
    words = [f"w{i % 50_000}" for i in range(200_000)]
    texts = [" ".join(words), ""]
    long_result, empty_result = evaluate(
        spark, lambda value: text.term_positions(text.terms(value)), texts
    )
    assert len(long_result) == 50_000 and empty_result == []
    assert long_result[0] == {"term": "w0", "positions": [1, 50_001, 100_001, 150_001]}


def test_first_inlink_and_anchor_use_utf8_order(spark):
    link_maps = [
        {"🙂": "smile", "～": None, "": ""},
        {"": "own", "a": "other"},
        {"": None},
        {},
        None,
    ]
    first_urls = evaluate(spark, links.first_inlink, link_maps, schemas.LINK_MAP)
    first_anchors = evaluate(spark, links.first_anchor, link_maps, schemas.LINK_MAP)
    assert first_urls == ["～", "a", None, None, None]
    assert first_anchors == ["smile", "own", None, None, None]

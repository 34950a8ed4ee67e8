import json

from pyspark.sql.functions import col, lit

from tilltune.functions.strict_json import is_json, json_extract

BODY = '{"items": [{"id": "a\\u00e9\\n"}, null], "other": [1.5e3, {"deep": [true]}], "next": null}'

# Synthetic, deliberately corrupted inputs: every prefix, every single-character deletion, and other edge cases.
TEXTS = [
    *(BODY[:end] for end in range(len(BODY) + 1)),
    *(BODY[:index] + BODY[index + 1 :] for index in range(len(BODY))),
    *(
        BODY + suffix
        for suffix in (" \n", " x", "}", "]", "]}", ",", ",1", BODY, f",{BODY}")
    ),
    *(
        "null",
        "3",
        '"text"',
        "[]",
        f"[{BODY}]",
        "{}",
        "<html>",
        "{'items': []}",
        '{"items": [],}',
    ),
    *(
        '{"items": [], "x": NaN}',
        '{"items": [], "x": 01}',
        '{"items": [], "x": "a\tb"}',
        '{"items": [] /**/}',
    ),
    *(
        '{"items": "none"}',
        '{"items": {}}',
        '{"Items": []}',
        '{"items": [], "next": "x", "other": {}}',
    ),
    *(
        BODY + suffix
        for suffix in (
            '],"x":[1',
            '],"ended":true} junk',
            '],"value":[{}',
            ',"x":1',
            ',{}],"x":[1',
        )
    ),
    *(f'1],"{name}":[{BODY}' for name in ("value", "skipped")),
]


def try_parse_json(text):
    try:
        return True, json.loads(text, parse_constant=int)
    except ValueError:
        return False, None


def test_validation_and_extraction_match_python_json_parser(spark):
    texts_df = spark.createDataFrame([(text,) for text in TEXTS], "text STRING")
    text_col = col("text")
    ids = json_extract(
        text_col,
        "STRUCT<items: ARRAY<STRUCT<id: STRING>>, next: STRING>",
        "items",
        "id",
    )
    for raw_text, is_valid, actual_ids in texts_df.select(
        text_col, is_json(text_col), ids
    ).collect():
        should_be_valid, parsed = try_parse_json(raw_text)
        items = parsed.get("items") if isinstance(parsed, dict) else None
        expected_ids = (
            [item and item.get("id") for item in items]
            if isinstance(items, list)
            else None
        )
        assert (is_valid, actual_ids) == (should_be_valid, expected_ids), raw_text


def test_parses_valid_json_exceeding_default_parser_limits(spark):
    oversized_values = [
        "[" * 20_000 + "]" * 20_000,
        '{"a":' * 1100 + "1" + "}" * 1100,
        "9" * 1100,
        "0." + "9" * 1100,
    ]
    bodies = [
        f'{{"unused": {value}, "id": "x", "total": {total}}}'
        for value in oversized_values
        for total in (1, '"many"')
    ]
    texts_df = spark.createDataFrame([(body,) for body in bodies], "text STRING")
    text_col = col("text")
    result_df = texts_df.select(
        is_json(text_col),
        json_extract(text_col, "STRUCT<total: BIGINT, id: STRING>", "id"),
    )
    assert result_df.collect() == [(True, "x")] * len(bodies)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    parsed = json_extract(
        lit('{"total": "many", "id": "x"}'), "STRUCT<total: BIGINT, id: STRING>"
    )
    assert spark.range(1).select(parsed, is_json(lit(None).cast("string"))).first() == (
        (None, "x"),
        False,
    )

from datetime import date

import pytest

from tilltune.functions import text

CASES = {
    text.strip_newlines: {
        "one\ntwo\n": "onetwo",
        "a\r\nb": "a\rb",
        "a\\nb": "a\\nb",
        "": "",
        None: None,
    },
    text.words: {"Año 2, ¡OLÉ!": ["año", "2", "olé"], "--": []},
    text.written_date: {
        "2024-02-29T23:59:59Z": date(2024, 2, 29),
        "1970-01-01T00:00:00Z": date(1970, 1, 1),
        "2023-02-29T00:00:00Z": None,
        "2023-01-31T24:00:00Z": None,
        "2023-01-31T08:00:00Z\n": None,
        "2023-01-31": None,
    },
    text.page_cursor: {
        "https://api.example/x?offset=100&limit=50": (100, 50),
        "?limit=2&tz_offset=9&offset=007&offset=0#top": (7, 2),
        "no scheme|x?q={a b}&offset=999999999&limit=0": (999_999_999, 0),
        "?offset=1000000000&limit=2": None,
        "?offset=&offset=2&limit=2": None,
        "?offset=-2&limit=2": None,
        "?offset=٢&limit=2": None,
        "?limit=2&offset=2\n": None,
        "?offset=2#&limit=2": None,
        "x&offset=2&limit=2": None,
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES)
def test_text_function(spark, function):
    df = spark.createDataFrame([(value,) for value in CASES[function]], "value STRING")
    assert dict(df.select("value", function("value")).collect()) == CASES[function]

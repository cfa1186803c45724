import html
import re
from bisect import bisect_right
from urllib.parse import quote, unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from tagwarden.functions import disguise
from tagwarden.functions.lexical import LEXICAL_NAMES
from tagwarden.plans import detector, features


def test_encodings_equal_python(spark):
    # Texts made up for the test, some of them deliberately broken.
    texts = ["<b>", "", "a b+c*~-._%7E%", "é😀\n\t\0", "%253C+x", "a&b", "x#y&z", "%E2%82x%ff%F0%9F%98", "%F0%9F%98%80 %zz %4", "%ED%A0%80%C0%AF", "é%C3+%A9"]
    t = F.col("t")
    rows = spark.createDataFrame([(x,) for x in texts], "t string").select(
        t, disguise.percent_encoded(t).alias("percent"), disguise.entity_encoded(t).alias("entity"), disguise.first_form_value(t).alias("seen"))
    for r in rows.collect():
        assert r.percent == quote(r.t, safe="-._~")
        assert r.entity == "".join(c if re.fullmatch("[A-Za-z0-9]", c) else f"&#{ord(c)};" for c in r.t)
        if "\0" not in r.t:
            assert html.unescape(r.entity) == r.t
        assert r.seen == unquote_to_bytes(re.match("[^&#]*", r.t)[0].replace("+", " ")).decode("utf-8", "replace")


@pytest.fixture(scope="module")
def model(spark, sf001):
    return detector.ensure_detector(spark, sf001)

"""Random keys of several alphabets against names and rulers. All keys are made up for the tests."""

from __future__ import annotations

import random
import string

from quarry.llm import secrets

LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits


def found(spark, runs):
    table = spark.createDataFrame([(i, f"blob {r} end") for i, r in enumerate(runs)], "doc_id long, text string")
    return {r.doc_id for r in secrets.find_secrets(table).collect() if any(s.kind == "entropy" for s in r.secrets)}


def test_random_keys_of_every_alphabet_are_found(spark):
    rng = random.Random(8)
    for alphabet, length in ((LOWER + DIGITS, 24), (LOWER + UPPER, 24), (LOWER + UPPER + DIGITS + "-_", 43),
                             (LOWER + UPPER + DIGITS + "+/", 1600)):
        keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(300 if length < 100 else 20)]
        assert len(found(spark, keys)) >= 0.98 * len(keys)


def test_allow_list_takes_out_only_what_it_matches(spark):
    key = "Zq8rT4vLm2Kp0Ws9XyB7nEaQ"
    assert found(spark, [f"{key}--{key}", f"{key}//", f"example_{key}"]) == {0, 1, 2}
    plain = ["-" * 40, "Heading--------------------Text", "//github/apache/spark/blob/master/Readme", LOWER + UPPER + DIGITS,
             "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "some_long_name/of-several/plain_words", "your_api_key_goes_right_here"]
    assert found(spark, plain) == set()

"""Values of every written form are replaced and restored; all values here are made up."""

import re
import time

import pytest

from agora.llm.pseudonyms import pseudonymise, pseudonymise_documents

VALUES = [
    "Password: hunter2abc",
    "PASSWORD=hunter2abc",
    "db_password=hunter2abc",
    "api-key: 12ab34cd56",
    "AWS_SECRET_ACCESS_KEY=wJalrXUtnFEMI/K7MDENG",
    "password = p@ssw0rd!x",
    "password        = hunter2abc",
    'token: "me@mail.example.com"',
    "Authorization: Bearer abcdef0123456789.xyz",
    "201 555 0123",
    "03/04/85",
    "12/31/99",
    "March 4, 1985",
    "14 March 1985",
    "Mar 4 1985",
    "May 4, 1985",
    "2001:db8:85a3::8a2e:370:7334",
    "FE80:0:0:0:202:B3FF:FE1E:8329",
]


@pytest.mark.parametrize("value", VALUES)
def test_values_are_replaced_and_restored(value):
    for key in (b"made up", b"for this", b"test"):
        new, count = pseudonymise(f"see {value} there", key)
        assert count == 1 and value not in new
        assert pseudonymise(new, key, back=True) == (f"see {value} there", 1)


@pytest.mark.parametrize(
    "text",
    ["at 12:30:45 sharp", "std::vector<a::b> x;", "In March 40 people came", "3/4/5 and 1.2.33", "100 200 3000", "the secret of it: none", "token_count: 7", "99/99/99"],
)
def test_other_texts_stay(text):
    assert pseudonymise(text, b"made up") == (text, 0)


def test_time_grows_with_the_text():
    def seconds(n):
        text = " ".join(f"a{k}@mail.example.com" for k in range(n))
        start = time.process_time()
        assert pseudonymise(text, b"made up")[1] == n
        return time.process_time() - start

    seconds(1000)
    # Ten times the values take about ten times as long, not a hundred times.
    assert seconds(50_000) < 30 * seconds(5000)


def test_tables_without_rows_and_with_other_columns(spark):
    schema = "doc_id long, text string, n_replaced string, key string"
    assert pseudonymise_documents(spark.createDataFrame([], schema), b"made up").count() == 0
    rows = [(1, "on 03/04/85 " + "word " * 200_000, "x", "y"), (None, None, None, None), (1, "", "x", "y")]
    got = pseudonymise_documents(spark.createDataFrame(rows, schema), b"made up").collect()
    assert sorted((r["n_replaced"], re.sub(r"\d", "9", r["text"] or "-")[:11]) for r in got) == [(0, "-"), (0, "-"), (1, "on 99/99/99")]

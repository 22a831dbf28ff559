"""CSV export and import keep arbitrary text, generated at random, unchanged."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from acctlens.sources.csv_io import read_csv, write_csv

ALPHABET = st.sampled_from(list('ab ,"\'\n\r\t;|\\') + ["é", "한", "😀", " "])
# A value that is exactly one NUL character is the documented exception of the reader.
TEXT = st.one_of(st.none(), st.text(ALPHABET, max_size=12))
_counter = itertools.count()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=40))
def test_random_text_round_trips(spark, tmp_path, rows):
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, a string, b string")
    path = str(tmp_path / f"t{next(_counter)}")
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv(spark, path, df.schema).collect())
    assert back == sorted(data)

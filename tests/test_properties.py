"""Property tests of the column rules against their plain-Python statements."""

from hypothesis import given, settings, strategies as st
from flowlake.functions import text as T

# Made-up quantity text: digits, signs, commas, dots, markers, white space and junk.
quantity_text = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "--", "N/A", "1,234", "-5", "+7", "12.7", "-3.9", ".5", "1_000", "１２", "abc"]),
    st.text(alphabet="0123456789,.-+ ", max_size=12),
)


hexish = st.text(alphabet="0123456789ABCDEFabcdef", min_size=0, max_size=20)
code = st.one_of(hexish, st.text(max_size=8), st.builds(lambda s: "00" + s, hexish))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" 　 \tab中", max_size=10), min_size=1, max_size=30))
def test_squash_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r[0] for r in df.select(T.squash_ws("v")).collect()]
    assert once == [" ".join(v.replace("\xa0", " ").split()) for v in values]
    twice = spark.createDataFrame([(v,) for v in once], "v string").select(T.squash_ws("v")).collect()
    assert [r[0] for r in twice] == once

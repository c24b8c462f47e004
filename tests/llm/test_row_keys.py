import pytest

from fitloom.llm.common.columns import full_row_key


@pytest.mark.parametrize(
    "extra",
    [
        "timestamp_micros(id)",
        "cast(timestamp_micros(id) AS timestamp_ntz)",
        "array(NULL, '', 'null')[id]",
        "array(NULL, array(), array(cast(NULL AS int)))[id]",
        "array(NULL, double('NaN'), double('inf'))[id]",
    ],
)
def test_row_key_distinguishes_similar_values_in_extra_column(spark, extra):
    df = spark.range(3).selectExpr(
        "7L AS doc_id", "'one text' AS text", f"{extra} AS extra"
    )
    assert len(set(df.select(full_row_key()).collect())) == 3

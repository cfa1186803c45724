from pyspark.sql import functions as F


def test_missing_score_is_rejected(spark):
    from tagwarden.operators.gate import gate_status

    df = spark.createDataFrame(
        [(None, 0.1), (None, 0.35), (None, None), (None, float("nan")), ("missing_field", None), (None, 0.3499)],
        "reason string, p double",
    )
    got = [r.s for r in df.select(gate_status(F.col("reason"), F.col("p")).alias("s")).collect()]
    assert got == [204, 400, 400, 400, 422, 204]

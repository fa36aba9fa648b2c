import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.functions import vectors
from tablefit.functions.dates import to_utc_date
from tablefit.functions.metrics import accuracy, average_precision, binary_auc_metrics
from tablefit.functions.sampling import assign_split
from tablefit.functions.text import as_integer, as_number, is_finite, trim_text
from tablefit.functions.vectors import vector_literal


def evaluate(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_trim_text_strips_control_characters_but_not_unicode_spaces(spark):
    assert evaluate(spark, trim_text(F.lit("\0\t a\tb \r\n"))) == ["a\tb "]


def test_integer_parsing_is_strict_and_preserves_precision(spark):
    texts = ["+007", "-1", "9" * 18, "9" * 19, "1.0", " 1", "1\n", "", "٣"]
    expected = [7, -1, 10**18 - 1, *[None] * 6]
    assert evaluate(spark, *(as_integer(F.lit(text)) for text in texts)) == expected


def test_number_parsing_is_strict(spark):
    valid = ["3", ".5", "2.", "-1.5E-02"]
    invalid = ["NaN", "inf", "1e999", "1,5", "1f", ".", "1e", " 1"]
    assert evaluate(spark, *(as_number(F.lit(text)) for text in valid)) == [
        3,
        0.5,
        2,
        -0.015,
    ]
    assert not any(
        evaluate(spark, *(is_finite(as_number(F.lit(text))) for text in invalid))
    )


@pytest.mark.parametrize("values", [[], [0.1, -1e-320, 1 / 3, 1e308, math.inf]])
def test_vector_literal_round_trips(spark, values):
    assert evaluate(spark, vector_literal(values)) == [values]


def test_cosine_is_null_for_a_zero_vector(spark):
    others = ([1, 1], [0, 1], [0, 0], [-3, 0])
    actual = evaluate(
        spark,
        *(vectors.cosine(vector_literal([1, 0]), vector_literal(v)) for v in others),
    )
    assert actual == [pytest.approx(math.sqrt(0.5)), 0, None, -1]


def test_to_utc_date_ignores_session_time_zone(spark):
    tokyo_session = spark.newSession()
    tokyo_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    days = evaluate(
        tokyo_session,
        *(to_utc_date(F.timestamp_seconds(F.lit(s))) for s in (-1, 86_399)),
    )
    assert [str(day) for day in days] == ["1969-12-31", "1970-01-01"]


@pytest.mark.parametrize(
    ("counts", "start", "expected"),
    [
        ((3, 2, 1, 4), None, (0.7, 0.575, 17 / 24)),
        ((3, 2, 1, 4), 1.0, (0.7, 0.725, 17 / 24)),
        ((0, 0, 4, 6), None, (0.6, 0.4, 0.5)),
        ((0, 0, 4, 6), 1.0, (0.6, 0.7, 0.5)),
        ((3, 0, 1, 0), None, (0.75, None, None)),
        ((0, 2, 0, 2), None, (0.5, None, None)),
        ((0, 0, 0, 0), None, (None, None, None)),
    ],
)
def test_binary_classification_metrics(spark, counts, start, expected):
    confusion_df = spark.createDataFrame([counts], "tp long, fp long, fn long, tn long")
    actual = confusion_df.select(accuracy(), *binary_auc_metrics(start)).first()
    assert tuple(actual) == pytest.approx(expected)


def test_average_precision_requires_positive_k(spark):
    with pytest.raises(ValueError, match="at least 1"):
        average_precision(F.array(), F.lit(1), 0)


def test_split_depends_on_seed_but_not_partitioning(spark):
    def get_train_ids(df, seed):
        train_df = df.filter(assign_split(F.col("id"), seed=seed) == "train")
        return np.sort(train_df.toArrow()["id"])

    df = spark.range(20_000)
    train_ids = get_train_ids(df, 123)
    assert len(train_ids) == pytest.approx(12_000, abs=4 * math.sqrt(0.24 * 20_000))
    assert np.array_equal(train_ids, get_train_ids(df.repartition(5), 123))
    assert len(np.intersect1d(train_ids, get_train_ids(df, 124))) == pytest.approx(
        7_200, abs=300
    )

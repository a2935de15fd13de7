"""Verify that large feature exports are compressed, using synthetic leagues."""

import gzip

from tests.support import assert_same_rows
from tests.test_task_sizes import make_leagues
from touchline.jobs.reports import export_features
from touchline.sources.tables import read_csv


def test_large_export_is_compressed_with_identical_content(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.touchline.plainExportBytes", 1000)
    export_features(make_leagues(spark, [10] * 10), f"{tmp_path}/small")
    features_df = export_features(make_leagues(session, [10] * 10), f"{tmp_path}/large")
    uncompressed = [
        file.read_bytes() for file in sorted(tmp_path.glob("small/features_csv/*.csv"))
    ]
    compressed = [
        file.read_bytes() for file in sorted(tmp_path.glob("large/features_csv/part-*"))
    ]
    assert 3 * sum(map(len, compressed)) < sum(map(len, uncompressed))
    assert list(map(gzip.decompress, compressed)) == uncompressed
    assert_same_rows(
        read_csv(session, f"{tmp_path}/large/features_csv", features_df.schema),
        features_df,
    )
